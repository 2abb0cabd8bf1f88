-- crosswalk_weights: written straight from the definition, for comparison with the Spark job.
WITH cw AS (
  SELECT c.*, CASE WHEN CHGIND IN ('U', 'S') THEN 1.0
              ELSE 1.0 / NULLIF((SELECT COUNT(*) FROM area_crosswalk m WHERE m.LSOA21CD = c.LSOA21CD AND m.CHGIND IN ('M', 'X')), 0) END AS WEIGHT
  FROM area_crosswalk c
)
SELECT LSOA11CD, LSOA21CD, LSOA21NM, CHGIND, CAST(WEIGHT AS DOUBLE) AS WEIGHT FROM cw
