-- catchment_ingest: written straight from the definition, for comparison with the Spark job.
SELECT GP_Practice_Code, LSOA_Code, Sex, Effective_Snapshot_Date, Size, Load_Ts FROM practice_catchment
WHERE GP_Practice_Code IS NOT NULL AND LSOA_Code IS NOT NULL AND Sex IS NOT NULL AND Effective_Snapshot_Date IS NOT NULL
  AND Size IS NOT NULL AND Load_Ts IS NOT NULL AND Size >= 0
