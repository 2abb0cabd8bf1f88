-- patient_list_ingest: written straight from the definition, for comparison with the Spark job.
SELECT GP_Practice_Code, Effective_Snapshot_Date, Age, SEX, Size, Load_Ts FROM patient_list
WHERE GP_Practice_Code IS NOT NULL AND Effective_Snapshot_Date IS NOT NULL AND SEX IS NOT NULL AND Size IS NOT NULL AND Size >= 0
  AND (Age IS NULL OR Age = '95+' OR (regexp_full_match(Age, '[0-9]+') AND TRY_CAST(Age AS INTEGER) BETWEEN 0 AND 94))
