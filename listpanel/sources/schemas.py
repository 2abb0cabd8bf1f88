"""Declared schemas of the input tables.

Each schema lists the columns a job needs and their Spark types.  Inputs may
carry extra columns; they pass through untouched.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PATIENT_LIST = _schema(
    ("GP_Practice_Code", StringType()),
    ("Effective_Snapshot_Date", DateType()),
    ("Age", StringType()),
    ("SEX", StringType()),
    ("Size", LongType()),
    ("Load_Ts", TimestampNTZType()),
)

PRACTICE_CATCHMENT = _schema(
    ("GP_Practice_Code", StringType()),
    ("LSOA_Code", StringType()),
    ("Sex", StringType()),
    ("Effective_Snapshot_Date", DateType()),
    ("Size", LongType()),
    ("Load_Ts", TimestampNTZType()),
)

AREA_POPULATION = _schema(
    ("Area_Code", StringType()),
    ("Effective_Snapshot_Date", DateType()),
    ("Sex", StringType()),
    ("Age", StringType()),
    ("Size", LongType()),
)

AREA_DEPRIVATION = _schema(
    ("LSOA_CODE", StringType()),
    ("Effective_Snapshot_Date", DateType()),
    ("IMD_Score", DoubleType()),
    ("IMD_Decile", IntegerType()),
    ("Health_Deprivation_And_Disability_Score", DoubleType()),
)

AREA_CROSSWALK = _schema(
    ("LSOA11CD", StringType()),
    ("LSOA21CD", StringType()),
    ("LSOA21NM", StringType()),
    ("CHGIND", StringType()),
)

PRACTICE_GEOGRAPHY = _schema(
    ("Practice_Code", StringType()),
    ("Region", StringType()),
    ("ICB_Name", StringType()),
)

PRACTICE_PAYMENTS = _schema(
    ("Practice_Code", StringType()),
    ("Effective_Snapshot_Date", DateType()),
    ("Metric", StringType()),
    ("Metric_Value", DoubleType()),
    ("Contract_Type", StringType()),
    ("Dispensing_Practice", StringType()),
    ("Practice_Rurality", StringType()),
)

CARE_LOCATIONS = _schema(
    ("location_row_id", LongType()),
    ("locationId", StringType()),
    ("providerId", StringType()),
    ("odsCode", StringType()),
    ("locationName", StringType()),
    ("registrationStatus", StringType()),
    ("registrationDate", DateType()),
    ("deregistrationDate", DateType()),
    ("careHome", StringType()),
    ("Is_Latest", IntegerType()),
)

CARE_PROVIDERS = _schema(
    ("provider_row_id", LongType()),
    ("providerId", StringType()),
    ("odsCode", StringType()),
    ("providerName", StringType()),
    ("ownershipType", StringType()),
    ("Is_Latest", IntegerType()),
)

TABLES = {
    "patient_list": PATIENT_LIST,
    "practice_catchment": PRACTICE_CATCHMENT,
    "area_population": AREA_POPULATION,
    "area_deprivation": AREA_DEPRIVATION,
    "area_crosswalk": AREA_CROSSWALK,
    "practice_geography": PRACTICE_GEOGRAPHY,
    "practice_payments": PRACTICE_PAYMENTS,
    "care_locations": CARE_LOCATIONS,
    "care_providers": CARE_PROVIDERS,
}

