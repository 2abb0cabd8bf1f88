WITH sizes AS (
  SELECT GP_Practice_Code AS practice, LSOA_Code AS area, Effective_Snapshot_Date AS day, sum(Size) AS size
  FROM (SELECT DISTINCT * FROM practice_catchment) GROUP BY ALL
),
closed AS (
  SELECT practice, max(day) AS last_day, (SELECT min(o.day) FROM sizes o WHERE o.day > max(s.day)) AS next_day
  FROM sizes s GROUP BY practice HAVING max(day) < (SELECT max(day) FROM sizes)
),
steps AS (SELECT DISTINCT last_day, next_day FROM closed),
gains AS (
  SELECT s.practice, s.area, p.last_day, sum(CASE WHEN s.day = p.next_day THEN s.size ELSE -s.size END) AS gain
  FROM sizes s JOIN steps p ON s.day IN (p.last_day, p.next_day) GROUP BY ALL HAVING gain > 0
),
leaving AS (SELECT c.practice, s.area, c.last_day, s.size FROM closed c JOIN sizes s ON s.practice = c.practice AND s.day = c.last_day),
freed AS (SELECT area, last_day, sum(size) AS c FROM leaving GROUP BY ALL),
gained AS (SELECT area, last_day, sum(gain) AS g FROM gains GROUP BY ALL),
passed AS (
  SELECT l.practice, g.practice AS successor, l.size::DOUBLE * g.gain / greatest(f.c, t.g) AS patients
  FROM leaving l JOIN gains g USING (area, last_day) JOIN freed f USING (area, last_day) JOIN gained t USING (area, last_day)
),
totals AS (SELECT practice, last_day, sum(size) AS last_size FROM leaving GROUP BY ALL),
rest AS (
  SELECT t.practice, 'none' AS successor, t.last_size - coalesce((SELECT sum(patients) FROM passed p WHERE p.practice = t.practice), 0) AS patients
  FROM totals t
)
SELECT t.practice AS closed_practice, p.successor, t.last_day AS last_date, CAST(t.last_size AS BIGINT) AS last_size,
       round(sum(p.patients), 6) + 0.0 AS patients
FROM (SELECT * FROM passed UNION ALL SELECT * FROM rest) p JOIN totals t USING (practice)
GROUP BY ALL
