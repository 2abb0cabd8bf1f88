-- total_from_practices: written straight from the definition, for comparison with the Spark job.
WITH panel AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2025-10-01'
  GROUP BY GP_Practice_Code, Effective_Snapshot_Date
)
SELECT Period, CAST(SUM(Total_Size) AS BIGINT) AS Total_Patients FROM panel WHERE Period <= DATE '2026-06-30' GROUP BY Period ORDER BY Period
