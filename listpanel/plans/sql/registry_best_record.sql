-- registry_best_record: written straight from the definition, for comparison with the Spark job.
WITH loc AS (SELECT * FROM care_locations WHERE Is_Latest = 1 AND careHome = 'N'),
prov AS (SELECT providerId, ownershipType FROM care_providers WHERE Is_Latest = 1),
j AS (
  SELECT l.*, p.ownershipType, l.registrationStatus = 'Registered' AS keep_registered,
         l.registrationStatus = 'Deregistered' AS keep_deregistered
  FROM loc l JOIN prov p ON l.providerId = p.providerId
  WHERE l.registrationDate <= DATE '2024-03-31'
),
g AS (
  SELECT *, bool_or(keep_registered) OVER (PARTITION BY odsCode) AS any_reg,
         bool_or(registrationStatus IS NULL) OVER (PARTITION BY odsCode) AS any_null
  FROM j
),
k AS (SELECT * FROM g WHERE keep_registered OR (keep_deregistered AND NOT coalesce(any_reg, false) AND NOT any_null)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY odsCode ORDER BY deregistrationDate DESC NULLS LAST,
         registrationDate DESC NULLS LAST, location_row_id, ownershipType) AS rn
  FROM k
)
SELECT location_row_id, locationId, providerId, odsCode, locationName, registrationStatus, registrationDate,
       deregistrationDate, careHome, Is_Latest, ownershipType, keep_registered, keep_deregistered
FROM r WHERE rn = 1
