"""Delivery quality of the patient list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.sources.tables import read_table

LATE_AFTER_DAYS = 60


def late_months(patients: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Practice-months whose latest row arrived more than ``after_days`` after the snapshot.

    Such months were published, then changed by a late delivery, so their
    first-published figures differ from the current ones.  One partial
    aggregation per practice-month.
    """
    d = F.col("Effective_Snapshot_Date")
    per = patients.groupBy("GP_Practice_Code", "Effective_Snapshot_Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("Load_Ts").alias("first_load"),
        F.max("Load_Ts").alias("last_load"),
    )
    lag = F.datediff(F.to_date(F.col("last_load")), d)
    return per.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > after_days)


def late_delivery_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_months(read_table(spark, tables_dir, "patient_list"))
