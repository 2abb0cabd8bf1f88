"""One best regulator record per practice code.

Current, non-care-home locations are joined to current providers and cut to
those registered by the cutoff.  Then, per practice code, registered rows
are preferred; a code with none falls back to deregistered rows, unless one
of its rows has no status (then the code is left out, because "is any row
registered?" is unknown).  The winner is the latest deregistration, then the
latest registration (missing dates after real ones), then the smallest row id.

The choice is one aggregation per code with partial (map-side) combining, so
a code holding many rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.operators.best import key_part
from listpanel.sources.schemas import CARE_LOCATIONS
from listpanel.sources.tables import read_table

CUTOFF = "2024-03-31"
LOCATION_COLUMNS = [f.name for f in CARE_LOCATIONS.fields]


def current_rows(locations: DataFrame) -> DataFrame:
    """Current-version locations that are not care homes (flags compared exactly)."""
    return locations.where((F.col("Is_Latest") == 1) & (F.col("careHome") == F.lit("N")))


def best_record(locations: DataFrame, providers: DataFrame, cutoff=CUTOFF) -> DataFrame:
    cut = dt.date.fromisoformat(str(cutoff))
    loc = current_rows(locations).select(*LOCATION_COLUMNS)
    prov = providers.where(F.col("Is_Latest") == 1).select(F.col("providerId").alias("_pid"), "ownershipType")
    joined = loc.join(prov, loc["providerId"] == prov["_pid"], "inner").drop("_pid")
    rows = joined.where(F.col("registrationDate") <= F.lit(cut))
    status = F.col("registrationStatus")
    rows = rows.withColumns(
        {
            "keep_registered": status == F.lit("Registered"),
            "keep_deregistered": status == F.lit("Deregistered"),
        }
    )
    order = (
        key_part(rows, "deregistrationDate", descending=True)
        + key_part(rows, "registrationDate", descending=True)
        + [F.col("location_row_id"), F.col("ownershipType")]
    )
    payload = [c for c in rows.columns if c != "odsCode"]
    candidate = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], F.struct(*payload).alias("row"))
    grouped = rows.groupBy("odsCode").agg(
        F.bool_or(F.coalesce(F.col("keep_registered"), F.lit(False))).alias("_any_registered"),
        F.bool_or(status.isNull()).alias("_any_unknown"),
        F.min(F.when(F.col("keep_registered"), candidate)).alias("_best_registered"),
        F.min(F.when(F.col("keep_deregistered"), candidate)).alias("_best_deregistered"),
    )
    chosen = (
        F.when(F.col("_any_registered"), F.col("_best_registered.row"))
        .when(~F.col("_any_unknown"), F.col("_best_deregistered.row"))
    )
    picked = grouped.select("odsCode", chosen.alias("_row")).where(F.col("_row").isNotNull())
    out_cols = LOCATION_COLUMNS + ["ownershipType", "keep_registered", "keep_deregistered"]
    return picked.select(
        *[F.col("odsCode") if c == "odsCode" else F.col("_row").getField(c).alias(c) for c in out_cols]
    )


def registry_best_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_record(read_table(spark, tables_dir, "care_locations"), read_table(spark, tables_dir, "care_providers"))


def current_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rows(read_table(spark, tables_dir, "care_locations")).select(*LOCATION_COLUMNS)
