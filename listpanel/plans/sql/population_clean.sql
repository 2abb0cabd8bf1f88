-- population_clean: written straight from the definition, for comparison with the Spark job.
WITH clean AS (
  SELECT Area_Code, Effective_Snapshot_Date, CAST(year(Effective_Snapshot_Date) AS INTEGER) AS YEAR,
         CASE WHEN upper(Sex) IN ('M', 'MALE', 'MAL', 'MAL.', 'MALES') THEN 'MALE'
              WHEN upper(Sex) IN ('F', 'FEMALE', 'FEM', 'FEMALES') THEN 'FEMALE' ELSE Sex END AS Sex,
         CAST(trunc(TRY_CAST(trim(regexp_replace(Age, '^([^+]*)\+', '\1')) AS DOUBLE)) AS INTEGER) AS Age,
         Size,
         CASE WHEN year(Effective_Snapshot_Date) <= 2020 THEN 2011 ELSE 2021 END AS LSOA_DATE
  FROM area_population WHERE year(Effective_Snapshot_Date) >= 2017
)
SELECT * FROM clean
