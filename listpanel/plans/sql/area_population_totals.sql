-- area_population_totals: written straight from the definition, for comparison with the Spark job.
SELECT Area_Code, Effective_Snapshot_Date, CAST(COALESCE(SUM(Size), 0) AS BIGINT) AS Total_POP FROM area_population WHERE year(Effective_Snapshot_Date) >= 2017 GROUP BY 1, 2
