-- current_locations: written straight from the definition, for comparison with the Spark job.
SELECT * FROM care_locations WHERE Is_Latest = 1 AND careHome = 'N'
