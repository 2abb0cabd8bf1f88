-- size_cohorts: written straight from the definition, for comparison with the Spark job.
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
