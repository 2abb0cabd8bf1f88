-- enriched_panel: written straight from the definition, for comparison with the Spark job.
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
geo AS (
  SELECT Practice_Code, Region, regexp_replace(ICB_Name, 'ICB.*$', 'ICB') AS ICB_Name FROM (
    SELECT *, row_number() OVER (PARTITION BY Practice_Code ORDER BY Region ASC NULLS LAST, ICB_Name ASC) AS rn
    FROM practice_geography) t
  WHERE rn = 1
)
SELECT p.GP_Practice_Code, p.Period, p.Total_Size, y.Metric_Value, y.Contract_Type, y.Dispensing_Practice, y.Practice_Rurality, g.Region, g.ICB_Name
FROM panel p LEFT JOIN pay y ON p.GP_Practice_Code = y.Practice_Code LEFT JOIN geo g ON p.GP_Practice_Code = g.Practice_Code
