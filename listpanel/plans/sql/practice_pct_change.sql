-- practice_pct_change: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
c AS (
  SELECT GP_Practice_Code, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN Total_Size END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN Total_Size END) AS BIGINT) AS e
  FROM panel WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY GP_Practice_Code
),
d AS (
  SELECT GP_Practice_Code, s AS start_value, e AS end_value, e - s AS number_change,
         CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change,
         CASE WHEN s IS NULL THEN NULL WHEN s <= 5000 THEN '0-5,000' WHEN s <= 10000 THEN '5,001-10,000'
              WHEN s <= 15000 THEN '10,001-15,000' WHEN s <= 20000 THEN '15,001-20,000' ELSE '20,000+' END AS Size_Band
  FROM c
)
SELECT *, CAST(row_number() OVER (ORDER BY pct_change ASC NULLS LAST, GP_Practice_Code) AS INTEGER) AS position FROM d
