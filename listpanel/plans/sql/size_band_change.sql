-- size_band_change: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
band AS (
  SELECT GP_Practice_Code, CASE WHEN Total_Size <= 5000 THEN '0-5,000' WHEN Total_Size <= 10000 THEN '5,001-10,000'
         WHEN Total_Size <= 15000 THEN '10,001-15,000' WHEN Total_Size <= 20000 THEN '15,001-20,000' ELSE '20,000+' END AS Size_Band
  FROM panel WHERE Period = DATE '2025-10-01'
),
t AS (SELECT Size_Band AS seg, Period, CAST(SUM(Total_Size) AS BIGINT) AS v FROM (SELECT p.*, b.Size_Band FROM panel p LEFT JOIN band b ON p.GP_Practice_Code = b.GP_Practice_Code) x WHERE Size_Band IS NOT NULL GROUP BY Size_Band, Period)
, c2 AS (
SELECT seg AS Size_Band, s AS start_value, e AS end_value, e - s AS number_change,
       CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change
FROM (
  SELECT seg, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN v END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN v END) AS BIGINT) AS e
  FROM t WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY seg
) c
)
SELECT *, CAST(row_number() OVER (ORDER BY Size_Band) AS INTEGER) AS position FROM c2
