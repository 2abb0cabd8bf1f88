-- deprivation_all_vintages: written straight from the definition, for comparison with the Spark job.
WITH s2019 AS (
  SELECT LSOA_CODE, IMD_Score AS IMD_SCORE, Health_Deprivation_And_Disability_Score AS IMD_HEALTH,
         CAST(CASE WHEN IMD_Decile BETWEEN 1 AND 10 THEN ceil(IMD_Decile / 2.0) END AS INTEGER) AS IMD_QUINTILE
  FROM area_deprivation WHERE year(Effective_Snapshot_Date) = 2019
),
cw AS (
  SELECT c.*, CASE WHEN CHGIND IN ('U', 'S') THEN 1.0
              ELSE 1.0 / NULLIF((SELECT COUNT(*) FROM area_crosswalk m WHERE m.LSOA21CD = c.LSOA21CD AND m.CHGIND IN ('M', 'X')), 0) END AS WEIGHT
  FROM area_crosswalk c
),
reb AS (
  SELECT LSOA_CODE, IMD_SCORE, IMD_HEALTH,
         CAST(ntile(5) OVER (ORDER BY round(IMD_SCORE, 9) DESC, LSOA_CODE) AS INTEGER) AS IMD_QUINTILE, 2021 AS LSOA_DATE
  FROM (
    SELECT cw.LSOA21CD AS LSOA_CODE, COALESCE(SUM(s.IMD_SCORE * cw.WEIGHT), 0.0) AS IMD_SCORE,
           COALESCE(SUM(s.IMD_HEALTH * cw.WEIGHT), 0.0) AS IMD_HEALTH
    FROM cw LEFT JOIN s2019 s ON cw.LSOA11CD = s.LSOA_CODE GROUP BY cw.LSOA21CD) m
)
SELECT *, CAST(NULL AS INTEGER) AS LSOA_DATE FROM s2019 UNION ALL SELECT * FROM reb
