-- region_trend: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
),
geo AS (
  SELECT Practice_Code, Region, regexp_replace(ICB_Name, 'ICB.*$', 'ICB') AS ICB_Name FROM (
    SELECT *, row_number() OVER (PARTITION BY Practice_Code ORDER BY Region ASC NULLS LAST, ICB_Name ASC) AS rn
    FROM practice_geography) t
  WHERE rn = 1
),
t AS (SELECT Region AS seg, Period, CAST(SUM(Total_Size) AS BIGINT) AS v FROM (SELECT p.*, g.Region FROM panel p LEFT JOIN geo g ON p.GP_Practice_Code = g.Practice_Code) x WHERE Region IS NOT NULL GROUP BY Region, Period)
SELECT seg AS Region, Period, v AS Total_Patients FROM t
