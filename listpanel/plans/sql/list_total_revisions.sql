WITH added AS (
  SELECT Effective_Snapshot_Date AS Period, CAST(date_trunc('month', Load_Ts) AS DATE) AS Load_Month, sum(Size) AS added
  FROM patient_list GROUP BY ALL
)
SELECT Period, Load_Month, CAST(added AS BIGINT) AS added,
       CAST((SELECT sum(b.added) FROM added b WHERE b.Period = a.Period AND b.Load_Month <= a.Load_Month) AS BIGINT) AS known_total,
       (SELECT sum(b.added) FROM added b WHERE b.Period = a.Period AND b.Load_Month <= a.Load_Month)::DOUBLE
         / nullif((SELECT sum(b.added) FROM added b WHERE b.Period = a.Period), 0) AS known_share
FROM added a
