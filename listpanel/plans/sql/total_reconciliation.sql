-- total_reconciliation: written straight from the definition, for comparison with the Spark job.
WITH rows AS (SELECT * FROM patient_list WHERE Effective_Snapshot_Date BETWEEN DATE '2025-10-01' AND DATE '2026-06-30'),
o AS (SELECT Effective_Snapshot_Date AS Period, CAST(SUM(Size) AS BIGINT) AS overall_total FROM rows GROUP BY 1),
p AS (SELECT Period, CAST(SUM(t) AS BIGINT) AS practice_total FROM (
        SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, SUM(Size) AS t FROM rows GROUP BY 1, 2) x GROUP BY Period)
SELECT o.Period, o.overall_total, p.practice_total, o.overall_total - p.practice_total AS difference
FROM o JOIN p ON o.Period = p.Period
