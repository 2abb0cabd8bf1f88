WITH people AS (
  SELECT Effective_Snapshot_Date AS day, upper(rtrim(SEX)) AS Sex,
         CASE WHEN Age = '95+' THEN 95 ELSE TRY_CAST(Age AS INTEGER) END AS age, Size
  FROM patient_list WHERE Age IS NOT NULL
),
cohorts AS (
  SELECT s.Sex, CAST(a.Age AS INTEGER) AS Age,
    (SELECT coalesce(sum(Size), 0) FROM people p WHERE p.Sex = s.Sex AND least(p.age, 94) = a.Age AND day = DATE '2025-06-01') AS start_size,
    (SELECT coalesce(sum(Size), 0) FROM people p WHERE p.Sex = s.Sex AND p.age = a.Age + 1 AND day = DATE '2026-06-01') AS end_size,
    (SELECT coalesce(sum(Size), 0) FROM people p WHERE p.Sex = s.Sex AND least(p.age, 94) = a.Age AND day = DATE '2024-06-01') AS then_size,
    (SELECT coalesce(sum(Size), 0) FROM people p WHERE p.Sex = s.Sex AND p.age = a.Age + 1 AND day = DATE '2025-06-01') AS later_size
  FROM (VALUES ('MALE'), ('FEMALE')) s(Sex), range(95) a(Age)
)
SELECT Sex, Age, CAST(start_size AS BIGINT) AS start_size, CAST(end_size AS BIGINT) AS end_size,
       later_size::DOUBLE / nullif(then_size, 0) AS usual_retention,
       round(start_size * (later_size::DOUBLE / nullif(then_size, 0)), 6) AS expected_size,
       round(end_size - start_size * (later_size::DOUBLE / nullif(then_size, 0)), 6) AS gap
FROM cohorts
