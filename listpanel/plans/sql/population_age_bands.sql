-- population_age_bands: written straight from the definition, for comparison with the Spark job.
WITH clean AS (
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
)
SELECT * FROM pop
