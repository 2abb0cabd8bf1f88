-- gender_trend: written straight from the definition, for comparison with the Spark job.
WITH nat AS (
  SELECT Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size,
         CAST(SUM(CASE WHEN upper(rtrim(SEX)) = 'MALE' THEN Size ELSE 0 END) AS BIGINT) AS Male_Count,
         CAST(SUM(CASE WHEN upper(rtrim(SEX)) = 'FEMALE' THEN Size ELSE 0 END) AS BIGINT) AS Female_Count
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2023-06-01' GROUP BY Effective_Snapshot_Date
)
SELECT Period, 'Male_Count' AS Gender, Male_Count AS Count FROM nat WHERE Period >= DATE '2025-10-01'
UNION ALL
SELECT Period, 'Female_Count', Female_Count FROM nat WHERE Period >= DATE '2025-10-01'
