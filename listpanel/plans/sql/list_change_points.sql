-- Every split of each practice's months into two parts of three or more, with a least-squares line through each part.
WITH sizes AS (
  SELECT GP_Practice_Code, date_trunc('month', Effective_Snapshot_Date)::DATE AS month, sum(Size)::DOUBLE AS size,
         date_diff('month', DATE '2000-01-01', Effective_Snapshot_Date)::DOUBLE AS n
  FROM patient_list GROUP BY ALL
),
practices AS (
  SELECT GP_Practice_Code, count(*) AS months,
         regr_syy(size, n) - regr_sxy(size, n) ** 2 / nullif(regr_sxx(size, n), 0) > 1e-6 AS bent
  FROM sizes GROUP BY ALL
),
halves AS (
  SELECT a.GP_Practice_Code, b.month, b.n AS at, a.n < b.n AS earlier, count(*) AS months,
         regr_slope(a.size, a.n) AS slope, regr_intercept(a.size, a.n) AS start,
         regr_syy(a.size, a.n) - regr_sxy(a.size, a.n) ** 2 / nullif(regr_sxx(a.size, a.n), 0) AS off
  FROM sizes a JOIN sizes b USING (GP_Practice_Code) GROUP BY ALL HAVING count(*) >= 3
),
splits AS (
  SELECT x.GP_Practice_Code, x.month, x.slope AS before, y.slope AS after,
         y.start + y.slope * x.at - x.start - x.slope * x.at AS jump, x.off + y.off AS off
  FROM halves x JOIN halves y ON x.GP_Practice_Code = y.GP_Practice_Code AND x.month = y.month AND x.earlier AND NOT y.earlier
),
best AS (
  SELECT * FROM splits SEMI JOIN (FROM practices WHERE bent) USING (GP_Practice_Code)
  QUALIFY row_number() OVER (PARTITION BY GP_Practice_Code ORDER BY round(off, 6), month) = 1
)
SELECT GP_Practice_Code, months, month AS change_month, round(before, 6) AS slope_before, round(after, 6) AS slope_after, round(jump, 6) AS jump
FROM practices LEFT JOIN best USING (GP_Practice_Code)
