-- late_delivery_months: written straight from the definition, for comparison with the Spark job.
SELECT * FROM (
  SELECT GP_Practice_Code, Effective_Snapshot_Date, COUNT(*) AS rows, MIN(Load_Ts) AS first_load, MAX(Load_Ts) AS last_load,
         CAST(date_diff('day', Effective_Snapshot_Date, CAST(MAX(Load_Ts) AS DATE)) AS INTEGER) AS lag_days
  FROM patient_list GROUP BY GP_Practice_Code, Effective_Snapshot_Date
) t
WHERE lag_days > 60
