-- One row per practice of the panel, with what each source knows of it.
WITH enriched_panel AS (
  WITH panel AS (
    SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
    FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
    GROUP BY GP_Practice_Code, Effective_Snapshot_Date
  ),
  pay AS (
    SELECT Practice_Code, Metric_Value, Contract_Type, Dispensing_Practice, Practice_Rurality FROM (
      SELECT *, row_number() OVER (PARTITION BY Practice_Code ORDER BY Effective_Snapshot_Date DESC, Metric_Value DESC NULLS LAST,
             Contract_Type ASC NULLS FIRST, Dispensing_Practice ASC NULLS FIRST, Practice_Rurality ASC NULLS FIRST) AS rn
      FROM practice_payments WHERE Metric = 'Average payments per registered patient') t
    WHERE rn = 1
  ),
  geo AS (
    SELECT Practice_Code, Region, regexp_replace(ICB_Name, 'ICB.*$', 'ICB') AS ICB_Name FROM (
      SELECT *, row_number() OVER (PARTITION BY Practice_Code ORDER BY Region ASC NULLS LAST, ICB_Name ASC) AS rn
      FROM practice_geography) t
    WHERE rn = 1
  )
  SELECT p.GP_Practice_Code, p.Period, p.Total_Size, y.Metric_Value, y.Contract_Type, y.Dispensing_Practice, y.Practice_Rurality, g.Region, g.ICB_Name
  FROM panel p LEFT JOIN pay y ON p.GP_Practice_Code = y.Practice_Code LEFT JOIN geo g ON p.GP_Practice_Code = g.Practice_Code
),
size_cohorts AS (
  WITH panel AS (
    SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
    FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
    GROUP BY GP_Practice_Code, Effective_Snapshot_Date
  ),
  band AS (
    SELECT GP_Practice_Code, CASE WHEN Total_Size <= 5000 THEN '0-5,000' WHEN Total_Size <= 10000 THEN '5,001-10,000'
           WHEN Total_Size <= 15000 THEN '10,001-15,000' WHEN Total_Size <= 20000 THEN '15,001-20,000' ELSE '20,000+' END AS Size_Band
    FROM panel WHERE Period = DATE '2025-10-01'
  )
  SELECT p.GP_Practice_Code, p.Period, p.Total_Size, b.Size_Band FROM panel p LEFT JOIN band b ON p.GP_Practice_Code = b.GP_Practice_Code
),
registry_best_record AS (
  WITH loc AS (SELECT * FROM care_locations WHERE Is_Latest = 1 AND careHome = 'N'),
  prov AS (SELECT providerId, ownershipType FROM care_providers WHERE Is_Latest = 1),
  j AS (
    SELECT l.*, p.ownershipType, l.registrationStatus = 'Registered' AS keep_registered,
           l.registrationStatus = 'Deregistered' AS keep_deregistered
    FROM loc l JOIN prov p ON l.providerId = p.providerId
    WHERE l.registrationDate <= DATE '2024-03-31'
  ),
  g AS (
    SELECT *, bool_or(keep_registered) OVER (PARTITION BY odsCode) AS any_reg,
           bool_or(registrationStatus IS NULL) OVER (PARTITION BY odsCode) AS any_null
    FROM j
  ),
  k AS (SELECT * FROM g WHERE keep_registered OR (keep_deregistered AND NOT coalesce(any_reg, false) AND NOT any_null)),
  r AS (
    SELECT *, row_number() OVER (PARTITION BY odsCode ORDER BY deregistrationDate DESC NULLS LAST,
           registrationDate DESC NULLS LAST, location_row_id, ownershipType) AS rn
    FROM k
  )
  SELECT location_row_id, locationId, providerId, odsCode, locationName, registrationStatus, registrationDate,
         deregistrationDate, careHome, Is_Latest, ownershipType, keep_registered, keep_deregistered
  FROM r WHERE rn = 1
),
practice_deprivation_quintiles AS (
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
  )
  SELECT YEAR, PRACTICE_CODE, IMD_SCORE, IMD_QUINTILE, total_weighted_pop, total_pat_in_practice FROM q
),
practices AS (
  SELECT GP_Practice_Code, max(Total_Size) FILTER (Period = DATE '2025-10-01') AS start_value,
         max(Total_Size) FILTER (Period = DATE '2026-06-01') AS end_value,
         any_value(Metric_Value) AS Metric_Value, any_value(Contract_Type) AS Contract_Type,
         any_value(Dispensing_Practice) AS Dispensing_Practice, any_value(Practice_Rurality) AS Practice_Rurality,
         any_value(Region) AS Region, any_value(ICB_Name) AS ICB_Name
  FROM enriched_panel GROUP BY ALL
),
bands AS (SELECT DISTINCT GP_Practice_Code, Size_Band FROM size_cohorts),
scores AS (
  SELECT PRACTICE_CODE AS GP_Practice_Code, IMD_SCORE, IMD_QUINTILE FROM practice_deprivation_quintiles
  WHERE YEAR = (SELECT max(YEAR) FROM practice_deprivation_quintiles)
)
SELECT GP_Practice_Code, start_value, end_value, end_value - start_value AS number_change, Size_Band, Metric_Value, Contract_Type,
       Dispensing_Practice, Practice_Rurality, Region, ICB_Name, ownershipType, IMD_SCORE, IMD_QUINTILE
FROM practices JOIN bands USING (GP_Practice_Code)
LEFT JOIN registry_best_record ON odsCode = GP_Practice_Code
LEFT JOIN scores USING (GP_Practice_Code)
