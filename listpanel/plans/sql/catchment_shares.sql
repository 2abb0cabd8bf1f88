-- catchment_shares: written straight from the definition, for comparison with the Spark job.
WITH shares AS (
  SELECT YEAR, PRACTICE_CODE, LSOA_CODE, GP_POP, total_pat_in_practice,
         CAST(GP_POP AS DOUBLE) / NULLIF(CAST(total_pat_in_practice AS DOUBLE), 0) AS pc, 2021 AS LSOA_DATE
  FROM (
    SELECT CAST(year(Effective_Snapshot_Date) AS INTEGER) AS YEAR, GP_Practice_Code AS PRACTICE_CODE, LSOA_Code AS LSOA_CODE, Size AS GP_POP,
           CAST(SUM(Size) OVER (PARTITION BY GP_Practice_Code, year(Effective_Snapshot_Date)) AS BIGINT) AS total_pat_in_practice
    FROM practice_catchment WHERE year(Effective_Snapshot_Date) >= 2017 AND month(Effective_Snapshot_Date) = 10) x
)
SELECT * FROM shares
