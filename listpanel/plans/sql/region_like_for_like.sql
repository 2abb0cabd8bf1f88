-- Change by region, from practices that are present at both dates, only at the end and only at the start.
WITH sizes AS (
  SELECT GP_Practice_Code AS code, sum(Size) FILTER (Effective_Snapshot_Date = DATE '2025-10-01') AS s,
         sum(Size) FILTER (Effective_Snapshot_Date = DATE '2026-06-01') AS e
  FROM patient_list WHERE Effective_Snapshot_Date IN (DATE '2025-10-01', DATE '2026-06-01') GROUP BY ALL
),
regions AS (SELECT Practice_Code AS code, min(Region) AS Region FROM practice_geography GROUP BY ALL),
known AS (
  SELECT Region, s, e, coalesce(e, 0) - coalesce(s, 0) AS change, s IS NOT NULL AND e IS NOT NULL AS continuing
  FROM sizes JOIN regions USING (code) WHERE Region IS NOT NULL
)
SELECT Region, coalesce(sum(s), 0)::BIGINT AS start_value, coalesce(sum(e), 0)::BIGINT AS end_value, sum(change)::BIGINT AS number_change,
       coalesce(sum(change) FILTER (continuing), 0)::BIGINT AS continuing_change,
       coalesce(sum(change) FILTER (s IS NULL), 0)::BIGINT AS opened_change,
       coalesce(sum(change) FILTER (e IS NULL), 0)::BIGINT AS closed_change,
       (sum(change) FILTER (continuing))::DOUBLE / nullif(sum(s) FILTER (continuing), 0) AS continuing_pct,
       count(*) FILTER (continuing) AS continuing_practices,
       count(*) FILTER (s IS NULL) AS opened_practices,
       count(*) FILTER (e IS NULL) AS closed_practices
FROM known GROUP BY Region
