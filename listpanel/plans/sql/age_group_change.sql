-- age_group_change: written straight from the definition, for comparison with the Spark job.
WITH ages AS (
  SELECT Effective_Snapshot_Date AS Period, CASE WHEN Age = '95+' THEN 95 WHEN regexp_full_match(Age, '[0-9]+') THEN TRY_CAST(Age AS INTEGER) END AS a, Size
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2023-06-01'
),
bands(Age_Group, age_order, lo, hi) AS (VALUES ('Age_0_9', 1, 0, 9), ('Age_10_19', 2, 10, 19), ('Age_20_29', 3, 20, 29),
  ('Age_30_39', 4, 30, 39), ('Age_40_49', 5, 40, 49), ('Age_50_59', 6, 50, 59), ('Age_60_69', 7, 60, 69),
  ('Age_70_79', 8, 70, 79), ('Age_80_89', 9, 80, 89), ('Age_90_plus', 10, 90, 1000000)),
periods AS (SELECT DISTINCT Period FROM ages),
t0 AS (
  SELECT p.Period, b.Age_Group, b.age_order,
         CAST(COALESCE((SELECT SUM(Size) FROM ages x WHERE x.Period = p.Period AND x.a BETWEEN b.lo AND b.hi), 0) AS BIGINT) AS Count
  FROM periods p, bands b
),
t AS (SELECT Period, Age_Group AS seg, Count AS v FROM t0),
c2 AS (SELECT seg AS Age_Group, s AS start_value, e AS end_value, e - s AS number_change,
       CAST(e - s AS DOUBLE) / NULLIF(CAST(s AS DOUBLE), 0) AS pct_change
FROM (
  SELECT seg, CAST(SUM(CASE WHEN Period = DATE '2025-10-01' THEN v END) AS BIGINT) AS s,
         CAST(SUM(CASE WHEN Period = DATE '2026-06-01' THEN v END) AS BIGINT) AS e
  FROM t WHERE Period IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY seg
) c)
SELECT c2.*, CAST(b.age_order AS INTEGER) AS position FROM c2 JOIN bands b ON c2.Age_Group = b.Age_Group
