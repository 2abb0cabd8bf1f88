"""The practice-month panel behind the report, its attributes and cohorts.

The panel is the per-practice monthly list size from the panel start.  Each
practice gets one payment row and one geography row (fixed over time, joined
by practice code so the row count never changes), a list-size band fixed at
a baseline month, and a payment-per-patient decile fixed at the panel's
first paid month.  Lookup tables are reduced to one row per practice with a
partial aggregation before the join, so the join is one-to-one and the
runtime planner can broadcast the small side when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.functions.bands import board_name, size_band
from listpanel.functions.periods import as_date, year_from
from listpanel.functions.text import range_label
from listpanel.operators.best import best_per_key
from listpanel.operators.ranking import ntile_rows
from listpanel.plans.demographics import PANEL_START, period_stats
from listpanel.session import pin
from listpanel.sources.tables import read_table

# The payment metric that describes a practice in the report.
PAYMENT_METRIC = "Average payments per registered patient"
SIZE_BASELINE = "2025-10-01"
ENTITY = "GP_Practice_Code"
PAYMENT_ATTRIBUTES = ["Metric_Value", "Contract_Type", "Dispensing_Practice", "Practice_Rurality"]


def payments_since(payments: DataFrame, year: int = 2025) -> DataFrame:
    """Payment rows from snapshots in ``year`` or later, with ``YEAR`` one less than the snapshot year."""
    rows = payments.where(year_from(F.col("Effective_Snapshot_Date"), year))
    return rows.withColumn("YEAR", (F.year("Effective_Snapshot_Date") - 1).cast("int"))


def payments_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments_since(read_table(spark, tables_dir, "practice_payments"))


def practice_panel(patients: DataFrame, start=PANEL_START) -> DataFrame:
    """One row per practice and month from ``start``: ``GP_Practice_Code, Period, Total_Size``."""
    return period_stats(patients, "monthly", "practice", "counts", start=start).select(ENTITY, "Period", "Total_Size")


def latest_payment(payments: DataFrame, metric: str = PAYMENT_METRIC) -> DataFrame:
    """One row of ``metric`` per practice: latest snapshot, then larger value, missing values last."""
    rows = payments.where(F.col("Metric") == F.lit(metric)).select("Practice_Code", "Effective_Snapshot_Date", *PAYMENT_ATTRIBUTES)
    best = best_per_key(rows, ["Practice_Code"], [("Effective_Snapshot_Date", True), ("Metric_Value", True)])
    return best.select("Practice_Code", *PAYMENT_ATTRIBUTES)


def practice_place(geography: DataFrame) -> DataFrame:
    """One geography row per practice: smallest region (missing last), then smallest board name."""
    best = best_per_key(geography.select("Practice_Code", "Region", "ICB_Name"), ["Practice_Code"], [("Region", False), ("ICB_Name", False)])
    return best.select("Practice_Code", "Region", board_name(F.col("ICB_Name")).alias("ICB_Name"))


def with_payments(panel: DataFrame, payments: DataFrame, found_col: str | None = None) -> DataFrame:
    pay = latest_payment(payments)
    if found_col:
        pay = pay.withColumn(found_col, F.lit(True))
    joined = panel.join(pay, panel[ENTITY] == pay["Practice_Code"], "left").drop(pay["Practice_Code"])
    if found_col:
        joined = joined.withColumn(found_col, F.coalesce(F.col(found_col), F.lit(False)))
    return joined


def with_geography(panel: DataFrame, geography: DataFrame) -> DataFrame:
    geo = practice_place(geography)
    return panel.join(geo, panel[ENTITY] == geo["Practice_Code"], "left").drop(geo["Practice_Code"])


def enrich(panel: DataFrame, payments: DataFrame, geography: DataFrame, found_col: str | None = None) -> DataFrame:
    """Attach one payment row and one geography row per practice; the row count is unchanged."""
    return with_geography(with_payments(panel, payments, found_col), geography)


def enriched_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = practice_panel(read_table(spark, tables_dir, "patient_list"))
    out = enrich(panel, read_table(spark, tables_dir, "practice_payments"), read_table(spark, tables_dir, "practice_geography"))
    return out.select(ENTITY, "Period", "Total_Size", *PAYMENT_ATTRIBUTES, "Region", "ICB_Name")


def band_cohorts(panel: DataFrame, at=SIZE_BASELINE, size_col: str = "Total_Size") -> DataFrame:
    """Fix each practice's list-size band at ``at`` and carry it to all its months."""
    base = panel.where(F.col("Period") == F.lit(as_date(at))).select(
        F.col(ENTITY).alias("_code"), size_band(F.col(size_col)).alias("Size_Band")
    )
    return panel.join(base, panel[ENTITY] == base["_code"], "left").drop("_code")


def size_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = practice_panel(read_table(spark, tables_dir, "patient_list"))
    return band_cohorts(panel).select(ENTITY, "Period", "Total_Size", "Size_Band")


def baseline_payments(panel: DataFrame, found_col: str = "_paid", value_col: str = "Metric_Value") -> DataFrame:
    """Mean payment per practice at the earliest period whose payment row was found.

    The baseline is a scalar subquery, so no row reaches the driver.
    """
    baseline = panel.where(F.col(found_col)).select(F.min("Period")).scalar()
    rows = panel.where(F.col("Period") == baseline)
    return rows.groupBy(ENTITY).agg(F.avg(value_col).alias("Payment"))


def quantile_cohorts(panel: DataFrame, found_col: str = "_paid", buckets: int = 10) -> DataFrame:
    """Ascending payment deciles of practices at the baseline, labelled with each decile's range."""
    pay = baseline_payments(panel, found_col)
    ranked = ntile_rows(
        pay,
        [F.col("Payment").asc(), F.col(ENTITY).asc()],
        buckets,
        "Payment_Decile",
        counted=F.col("Payment").isNotNull(),
    )
    # At most ``buckets`` rows: one per decile.
    ranges = ranked.where(F.col("Payment_Decile").isNotNull()).groupBy("Payment_Decile").agg(
        F.min("Payment").alias("_lo"), F.max("Payment").alias("_hi")
    )
    labels = ranges.select(
        "Payment_Decile", range_label("D", F.col("Payment_Decile"), F.col("_lo"), F.col("_hi")).alias("Decile_Label")
    )
    return ranked.join(F.broadcast(labels), "Payment_Decile", "left").select(ENTITY, "Payment", "Payment_Decile", "Decile_Label")


def payment_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched panel with a flag for practices whose payment row was found."""
    panel = practice_panel(read_table(spark, tables_dir, "patient_list"))
    return enrich(
        panel, read_table(spark, tables_dir, "practice_payments"), read_table(spark, tables_dir, "practice_geography"), "_paid"
    )


def pinned_payment_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List sizes and payments per practice and month, materialised once in the shared folder.

    Payment deciles read the panel three times (the baseline month, the
    ranking input and the final join); pinning what they use of it aggregates
    the patient list once instead of three times.
    """
    panel = with_payments(practice_panel(read_table(spark, tables_dir, "patient_list")), read_table(spark, tables_dir, "practice_payments"), "_paid")
    return pin(panel.select(ENTITY, "Period", "Total_Size", "Metric_Value", "_paid"))


def attach_cohorts(panel: DataFrame, cohorts: DataFrame) -> DataFrame:
    c = cohorts.withColumnRenamed(ENTITY, "_code")
    return panel.join(c, panel[ENTITY] == c["_code"], "left").drop("_code")


def payment_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = pinned_payment_panel(spark, tables_dir)
    out = attach_cohorts(panel, quantile_cohorts(panel))
    return out.select(ENTITY, "Period", "Total_Size", "Payment", "Payment_Decile", "Decile_Label")


def approx_decile_bounds(values: DataFrame, value_col: str = "Payment", buckets: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate cut points ``k/buckets`` (k = 1..buckets-1) of ``value_col``.

    One ``percentile_approx`` aggregation (a mergeable sketch per task), so
    the cost is one pass with no sort; the rank error is at most ``N / accuracy``.
    """
    probs = [k / buckets for k in range(1, buckets)]
    cuts = values.where(F.col(value_col).isNotNull()).agg(
        F.percentile_approx(value_col, probs, accuracy).alias("_cuts")
    )
    exploded = cuts.select(F.posexplode("_cuts").alias("_pos", "cut_value"))
    return exploded.select((F.col("_pos") + 1).cast("int").alias("k"), F.col("cut_value").cast("double"))


def payment_decile_bounds_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut points of the payment deciles; of the patient list, only who was there when is read."""
    d = F.col("Effective_Snapshot_Date")
    months = read_table(spark, tables_dir, "patient_list").where(d >= F.lit(as_date(PANEL_START))).select(ENTITY, d.alias("Period")).distinct()
    return approx_decile_bounds(baseline_payments(with_payments(months, read_table(spark, tables_dir, "practice_payments"), "_paid")))
