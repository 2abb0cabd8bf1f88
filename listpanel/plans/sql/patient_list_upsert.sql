-- patient_list_upsert: written straight from the definition, for comparison with the Spark job.
SELECT GP_Practice_Code, Effective_Snapshot_Date, Age, SEX, Size, Load_Ts FROM (
  SELECT *, row_number() OVER (PARTITION BY GP_Practice_Code, Effective_Snapshot_Date, Age, SEX ORDER BY Load_Ts DESC, Size DESC) AS rn
  FROM patient_list) t
WHERE rn = 1
