-- overall_financial_year_percentages: written straight from the definition, for comparison with the Spark job.
WITH base AS (
  SELECT CASE WHEN month(Effective_Snapshot_Date) >= 4 THEN CAST(year(Effective_Snapshot_Date) AS VARCHAR) || '/' || right(CAST(year(Effective_Snapshot_Date) + 1 AS VARCHAR), 2) ELSE CAST(year(Effective_Snapshot_Date) - 1 AS VARCHAR) || '/' || right(CAST(year(Effective_Snapshot_Date) AS VARCHAR), 2) END AS Period,
         CASE WHEN Age = '95+' THEN 95 WHEN regexp_full_match(Age, '[0-9]+') THEN TRY_CAST(Age AS INTEGER) END AS a,
         upper(rtrim(SEX)) AS s, Size
  FROM patient_list 
),
counts AS (
  SELECT Period,
    CAST(COALESCE(SUM(Size), 0) AS BIGINT) AS Total_Size,
    CAST(COALESCE(SUM(CASE WHEN s = 'MALE' THEN Size ELSE 0 END), 0) AS BIGINT) AS Male_Count,
    CAST(COALESCE(SUM(CASE WHEN s = 'FEMALE' THEN Size ELSE 0 END), 0) AS BIGINT) AS Female_Count,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 0 AND 9 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_0_9,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 10 AND 19 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_10_19,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 20 AND 29 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_20_29,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 30 AND 39 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_30_39,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 40 AND 49 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_40_49,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 50 AND 59 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_50_59,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 60 AND 69 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_60_69,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 70 AND 79 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_70_79,
    CAST(COALESCE(SUM(CASE WHEN a BETWEEN 80 AND 89 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_80_89,
    CAST(COALESCE(SUM(CASE WHEN a >= 90 THEN Size ELSE 0 END), 0) AS BIGINT) AS Age_90_plus
  FROM base GROUP BY Period
)
SELECT Period, Total_Size,
  CAST(Male_Count AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Male,
  CAST(Female_Count AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Female,
  CAST(Age_0_9 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_0_9,
  CAST(Age_10_19 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_10_19,
  CAST(Age_20_29 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_20_29,
  CAST(Age_30_39 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_30_39,
  CAST(Age_40_49 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_40_49,
  CAST(Age_50_59 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_50_59,
  CAST(Age_60_69 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_60_69,
  CAST(Age_70_79 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_70_79,
  CAST(Age_80_89 AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_80_89,
  CAST(Age_90_plus AS DOUBLE) * 100.0 / NULLIF(CAST(Total_Size AS DOUBLE), 0) AS Pct_Age_90_plus
FROM counts
ORDER BY Period
