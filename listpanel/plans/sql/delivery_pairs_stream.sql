SELECT GP_Practice_Code, Effective_Snapshot_Date, list_arrived, catchment_arrived, greatest(list_arrived, catchment_arrived) AS ready_at
FROM (SELECT GP_Practice_Code, Effective_Snapshot_Date, min(Load_Ts) AS list_arrived FROM patient_list GROUP BY ALL)
JOIN (SELECT GP_Practice_Code, Effective_Snapshot_Date, min(Load_Ts) AS catchment_arrived FROM practice_catchment GROUP BY ALL)
  USING (GP_Practice_Code, Effective_Snapshot_Date)
