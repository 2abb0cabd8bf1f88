-- over65_quintile: written straight from the definition, for comparison with the Spark job.
WITH per AS (
  SELECT GP_Practice_Code AS PRACTICE_CODE,
         CAST(SUM(CASE WHEN (CASE WHEN Age = '95+' THEN 95 WHEN regexp_full_match(Age, '[0-9]+') THEN TRY_CAST(Age AS INTEGER) END) >= 65 THEN Size ELSE 0 END) AS DOUBLE) * 100.0
           / NULLIF(CAST(SUM(Size) AS DOUBLE), 0) AS Pct_Over_65
  FROM patient_list WHERE Effective_Snapshot_Date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
  GROUP BY GP_Practice_Code
)
SELECT PRACTICE_CODE, '2023/24' AS Period, 2023 AS YEAR, Pct_Over_65,
       CASE WHEN Pct_Over_65 IS NOT NULL THEN CAST(ntile(5) OVER (PARTITION BY Pct_Over_65 IS NULL ORDER BY Pct_Over_65, PRACTICE_CODE) AS INTEGER) END AS Over65_quintile
FROM per
