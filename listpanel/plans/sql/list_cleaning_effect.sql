-- The least-squares line through each practice's sizes up to October 2025, read at June 2026.
WITH sizes AS (
  SELECT GP_Practice_Code, Effective_Snapshot_Date AS Period, sum(Size) AS size,
         date_diff('month', DATE '2023-06-01', Effective_Snapshot_Date) AS n
  FROM patient_list WHERE Effective_Snapshot_Date >= DATE '2023-06-01' GROUP BY ALL
),
lines AS (
  SELECT GP_Practice_Code, count(*) FILTER (Period <= DATE '2025-10-01') AS baseline_months,
         count(DISTINCT n) FILTER (Period <= DATE '2025-10-01') AS different,
         regr_slope(size, n) FILTER (Period <= DATE '2025-10-01') AS slope,
         regr_intercept(size, n) FILTER (Period <= DATE '2025-10-01') AS start,
         sum(size) FILTER (Period = DATE '2026-06-01')::BIGINT AS actual_size
  FROM sizes GROUP BY ALL
),
expected AS (SELECT *, CASE WHEN different > 1 THEN start + slope * 36 END AS expected FROM lines)
SELECT GP_Practice_Code, baseline_months, round(expected, 6) AS expected_size, actual_size, round(actual_size - expected, 6) AS gap
FROM expected
