-- contract_change: written straight from the definition, for comparison with the Spark job.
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
t AS (SELECT Contract_Type AS seg, Period, CAST(SUM(Total_Size) AS BIGINT) AS v FROM (SELECT p.*, y.Contract_Type FROM panel p LEFT JOIN pay y ON p.GP_Practice_Code = y.Practice_Code) x WHERE Contract_Type IS NOT NULL GROUP BY Contract_Type, Period)
SELECT seg AS Contract_Type, s AS start_value, e AS end_value, e - s AS number_change,
       CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change
FROM (
  SELECT seg, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN v END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN v END) AS BIGINT) AS e
  FROM t WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY seg
) c
