-- catchment_stream_totals: written straight from the definition, for comparison with the Spark job.
SELECT GP_Practice_Code, Effective_Snapshot_Date, CAST(SUM(Size) AS BIGINT) AS patients, COUNT(*) AS rows, MAX(Load_Ts) AS last_load FROM practice_catchment GROUP BY 1, 2
