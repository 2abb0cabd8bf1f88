-- payments_extract: written straight from the definition, for comparison with the Spark job.
SELECT *, CAST(year(Effective_Snapshot_Date) - 1 AS INTEGER) AS YEAR FROM practice_payments WHERE year(Effective_Snapshot_Date) >= 2025
