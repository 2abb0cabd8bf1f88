-- Registered patients by area and year beside the residents, for years that both tables hold.
WITH registered AS (
  SELECT LSOA_Code AS LSOA_CODE, year(Effective_Snapshot_Date)::INTEGER AS YEAR, sum(Size) AS registered
  FROM practice_catchment
  WHERE month(Effective_Snapshot_Date) = 10 AND Effective_Snapshot_Date >= DATE '2017-01-01'
  GROUP BY ALL
),
residents AS (
  SELECT Area_Code AS LSOA_CODE, year(Effective_Snapshot_Date)::INTEGER AS YEAR, coalesce(sum(Size), 0) AS residents
  FROM area_population
  WHERE Effective_Snapshot_Date >= DATE '2017-01-01'
    AND TRY_CAST(trim(regexp_replace(Age, '^([^+]*)\+', '\1')) AS DOUBLE) > -1
  GROUP BY ALL
),
cells AS (
  SELECT LSOA_CODE, YEAR, coalesce(registered, 0)::BIGINT AS registered, residents::BIGINT AS residents
  FROM registered FULL JOIN residents USING (LSOA_CODE, YEAR)
  WHERE YEAR IN (SELECT YEAR FROM registered) AND YEAR IN (SELECT YEAR FROM residents)
)
SELECT *, registered - residents AS excess, registered::DOUBLE / nullif(residents, 0) AS ratio FROM cells
