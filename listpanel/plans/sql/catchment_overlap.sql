WITH used AS (
  SELECT GP_Practice_Code AS practice, LSOA_Code AS area, Size
  FROM practice_catchment
  WHERE month(Effective_Snapshot_Date) = 10
    AND year(Effective_Snapshot_Date) = (
      SELECT max(year(Effective_Snapshot_Date)) FROM practice_catchment
      WHERE month(Effective_Snapshot_Date) = 10 AND Effective_Snapshot_Date >= DATE '2017-01-01')
),
totals AS (SELECT practice, sum(Size) AS total FROM used GROUP BY ALL),
shares AS (
  SELECT practice, area, sum(Size)::DOUBLE / any_value(total) AS share
  FROM used JOIN totals USING (practice) GROUP BY ALL HAVING sum(Size) > 0
)
SELECT a.practice AS practice_a, b.practice AS practice_b, count(*) AS shared_areas, sum(least(a.share, b.share)) AS overlap
FROM shares a JOIN shares b ON a.area = b.area AND a.practice < b.practice
GROUP BY ALL
