-- crosswalk_csv_load: written straight from the definition, for comparison with the Spark job.
SELECT CASE WHEN LSOA11CD IN ('', 'NA') THEN NULL ELSE LSOA11CD END AS LSOA11CD, CASE WHEN LSOA21CD IN ('', 'NA') THEN NULL ELSE LSOA21CD END AS LSOA21CD, CASE WHEN LSOA21NM IN ('', 'NA') THEN NULL ELSE LSOA21NM END AS LSOA21NM, CASE WHEN CHGIND IN ('', 'NA') THEN NULL ELSE CHGIND END AS CHGIND FROM area_crosswalk
