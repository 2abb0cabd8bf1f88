-- Each practice's two totals per snapshot date that both tables hold.
WITH lists AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, sum(Size)::BIGINT AS list_size FROM patient_list GROUP BY ALL
),
catchments AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, sum(Size)::BIGINT AS catchment_size FROM practice_catchment GROUP BY ALL
)
SELECT GP_Practice_Code, Period, list_size, catchment_size, list_size - catchment_size AS difference
FROM lists FULL JOIN catchments USING (GP_Practice_Code, Period)
WHERE Period IN (SELECT Period FROM lists) AND Period IN (SELECT Period FROM catchments)
