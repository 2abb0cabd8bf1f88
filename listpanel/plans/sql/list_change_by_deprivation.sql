-- list_change_by_deprivation: written straight from the definition, for comparison with the Spark job.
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
),
clean AS (
  SELECT Area_Code, Effective_Snapshot_Date, CAST(year(Effective_Snapshot_Date) AS INTEGER) AS YEAR,
         CASE WHEN upper(Sex) IN ('M', 'MALE', 'MAL', 'MAL.', 'MALES') THEN 'MALE'
              WHEN upper(Sex) IN ('F', 'FEMALE', 'FEM', 'FEMALES') THEN 'FEMALE' ELSE Sex END AS Sex,
         CAST(trunc(TRY_CAST(trim(regexp_replace(Age, '^([^+]*)\+', '\1')) AS DOUBLE)) AS INTEGER) AS Age,
         Size,
         CASE WHEN year(Effective_Snapshot_Date) <= 2020 THEN 2011 ELSE 2021 END AS LSOA_DATE
  FROM area_population WHERE year(Effective_Snapshot_Date) >= 2017
),
pop AS (
  SELECT LSOA_CODE, YEAR, SEX, AGE_GROUP, CAST(COALESCE(SUM(Size), 0) AS BIGINT) AS TOTAL_POP FROM (
    SELECT Area_Code AS LSOA_CODE, YEAR, Sex AS SEX, Size,
           CASE WHEN Age BETWEEN 0 AND 4 THEN '0_4' WHEN Age BETWEEN 5 AND 14 THEN '5_14' WHEN Age BETWEEN 15 AND 44 THEN '15_44'
                WHEN Age BETWEEN 45 AND 64 THEN '45_64' WHEN Age BETWEEN 65 AND 74 THEN '65_74' WHEN Age BETWEEN 75 AND 84 THEN '75_84'
                WHEN Age >= 85 THEN '85_PLUS' END AS AGE_GROUP
    FROM clean) b
  WHERE AGE_GROUP IS NOT NULL GROUP BY 1, 2, 3, 4
),
shares AS (
  SELECT YEAR, PRACTICE_CODE, LSOA_CODE, GP_POP, total_pat_in_practice,
         CAST(GP_POP AS DOUBLE) / NULLIF(CAST(total_pat_in_practice AS DOUBLE), 0) AS pc, 2021 AS LSOA_DATE
  FROM (
    SELECT CAST(year(Effective_Snapshot_Date) AS INTEGER) AS YEAR, GP_Practice_Code AS PRACTICE_CODE, LSOA_Code AS LSOA_CODE, Size AS GP_POP,
           CAST(SUM(Size) OVER (PARTITION BY GP_Practice_Code, year(Effective_Snapshot_Date)) AS BIGINT) AS total_pat_in_practice
    FROM practice_catchment WHERE year(Effective_Snapshot_Date) >= 2017 AND month(Effective_Snapshot_Date) = 10) x
),
pd AS (
  SELECT sh.YEAR, sh.PRACTICE_CODE,
         COALESCE(SUM(sh.pc * p.TOTAL_POP * r.IMD_SCORE), 0) / NULLIF(COALESCE(SUM(sh.pc * p.TOTAL_POP), 0), 0) AS IMD_SCORE,
         CAST(COALESCE(SUM(sh.pc * p.TOTAL_POP), 0) AS DOUBLE) AS total_weighted_pop,
         MAX(sh.total_pat_in_practice) AS total_pat_in_practice
  FROM shares sh JOIN reb r ON sh.LSOA_CODE = r.LSOA_CODE AND sh.LSOA_DATE = r.LSOA_DATE
  JOIN pop p ON sh.LSOA_CODE = p.LSOA_CODE AND sh.YEAR = p.YEAR
  GROUP BY sh.YEAR, sh.PRACTICE_CODE
),
rk AS (
  SELECT *, SUM(total_weighted_pop) OVER (PARTITION BY YEAR ORDER BY round(IMD_SCORE, 9) DESC NULLS LAST, PRACTICE_CODE
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CUM_POP
  FROM pd
),
rp AS (SELECT *, CUM_POP / NULLIF(MAX(CUM_POP) OVER (PARTITION BY YEAR), 0) AS PROP FROM rk),
q AS (
  SELECT *, CASE WHEN PROP IS NOT NULL THEN CAST(ntile(5) OVER (PARTITION BY YEAR, PROP IS NULL
                 ORDER BY round(IMD_SCORE, 9) DESC NULLS LAST, PRACTICE_CODE) AS INTEGER) END AS IMD_QUINTILE,
         MIN(PROP) OVER (PARTITION BY YEAR) AS lo, MAX(PROP) OVER (PARTITION BY YEAR) AS hi
  FROM rp
),
panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
t AS (
  SELECT q.IMD_QUINTILE AS seg, p.Period, CAST(SUM(p.Total_Size) AS BIGINT) AS v
  FROM panel p JOIN q ON p.GP_Practice_Code = q.PRACTICE_CODE
  WHERE q.YEAR = (SELECT MAX(YEAR) FROM q) AND q.IMD_QUINTILE IS NOT NULL
  GROUP BY q.IMD_QUINTILE, p.Period
)
SELECT seg AS IMD_QUINTILE, s AS start_value, e AS end_value, e - s AS number_change,
       CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change
FROM (
  SELECT seg, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN v END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN v END) AS BIGINT) AS e
  FROM t WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY seg
) c
ORDER BY IMD_QUINTILE
