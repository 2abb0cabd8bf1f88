-- practice_change: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
t AS (SELECT GP_Practice_Code AS seg, Period, Total_Size AS v FROM panel),
c2 AS (
SELECT seg AS GP_Practice_Code, s AS start_value, e AS end_value, e - s AS number_change,
       CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change
FROM (
  SELECT seg, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN v END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN v END) AS BIGINT) AS e
  FROM t WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY seg
) c
)
SELECT GP_Practice_Code, start_value, end_value, number_change AS Size_Change,
       CAST(row_number() OVER (ORDER BY number_change ASC NULLS LAST, GP_Practice_Code ASC) AS INTEGER) AS position FROM c2
