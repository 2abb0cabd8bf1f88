-- board_change: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
geo AS (
  SELECT Practice_Code, Region, regexp_replace(ICB_Name, 'ICB.*$', 'ICB') AS ICB_Name FROM (
    SELECT *, row_number() OVER (PARTITION BY Practice_Code ORDER BY Region ASC NULLS LAST, ICB_Name ASC) AS rn
    FROM practice_geography) t
  WHERE rn = 1
),
t AS (SELECT ICB_Name AS seg, Period, CAST(SUM(Total_Size) AS BIGINT) AS v FROM (SELECT p.*, g.ICB_Name FROM panel p LEFT JOIN geo g ON p.GP_Practice_Code = g.Practice_Code) x WHERE ICB_Name IS NOT NULL GROUP BY ICB_Name, Period)
, c2 AS (
SELECT seg AS ICB_Name, s AS start_value, e AS end_value, e - s AS number_change,
       CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change
FROM (
  SELECT seg, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN v END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN v END) AS BIGINT) AS e
  FROM t WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY seg
) c
)
SELECT *, CAST(row_number() OVER (ORDER BY number_change DESC NULLS LAST, ICB_Name ASC) AS INTEGER) AS position FROM c2
