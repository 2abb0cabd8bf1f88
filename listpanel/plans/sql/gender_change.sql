-- gender_change: written straight from the definition, for comparison with the Spark job.
WITH nat AS (
  SELECT Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS Total_Size,
         CAST(SUM(CASE WHEN upper(rtrim(SEX)) = 'MALE' THEN Size ELSE 0 END) AS BIGINT) AS Male_Count,
         CAST(SUM(CASE WHEN upper(rtrim(SEX)) = 'FEMALE' THEN Size ELSE 0 END) AS BIGINT) AS Female_Count
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2023-06-01' GROUP BY Effective_Snapshot_Date
),
t AS (SELECT Period, 'Male_Count' AS seg, Male_Count AS v FROM nat UNION ALL SELECT Period, 'Female_Count', Female_Count FROM nat)
SELECT seg AS Gender, s AS start_value, e AS end_value, e - s AS number_change,
       CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change
FROM (
  SELECT seg, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN v END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN v END) AS BIGINT) AS e
  FROM t WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY seg
) c
