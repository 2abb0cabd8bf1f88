-- dispensing_trend: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
pay AS (
  SELECT Practice_Code, Metric_Value, Contract_Type, Dispensing_Practice, Practice_Rurality FROM (
    SELECT *, row_number() OVER (PARTITION BY Practice_Code ORDER BY Effective_Snapshot_Date DESC, Metric_Value DESC NULLS LAST,
           Contract_Type ASC NULLS FIRST, Dispensing_Practice ASC NULLS FIRST, Practice_Rurality ASC NULLS FIRST) AS rn
    FROM practice_payments WHERE Metric = 'Average payments per registered patient') t
  WHERE rn = 1
),
t AS (SELECT Dispensing_Practice AS seg, Period, CAST(SUM(Total_Size) AS BIGINT) AS v FROM (SELECT p.*, y.Dispensing_Practice FROM panel p LEFT JOIN pay y ON p.GP_Practice_Code = y.Practice_Code) x WHERE Dispensing_Practice IS NOT NULL GROUP BY Dispensing_Practice, Period)
SELECT seg AS Dispensing_Practice, Period, v AS Total_Patients FROM t
