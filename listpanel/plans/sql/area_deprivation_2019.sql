-- area_deprivation_2019: written straight from the definition, for comparison with the Spark job.
WITH s2019 AS (
  SELECT LSOA_CODE, IMD_Score AS IMD_SCORE, Health_Deprivation_And_Disability_Score AS IMD_HEALTH,
         CAST(CASE WHEN IMD_Decile BETWEEN 1 AND 10 THEN ceil(IMD_Decile / 2.0) END AS INTEGER) AS IMD_QUINTILE
  FROM area_deprivation WHERE year(Effective_Snapshot_Date) = 2019
)
SELECT * FROM s2019
