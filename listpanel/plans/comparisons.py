"""Jobs that set one source or period against another: lists against residents, catchment or their own trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.functions.bands import size_band
from listpanel.functions.periods import as_date, year_from
from listpanel.operators.change import DEFAULT_END, DEFAULT_START
from listpanel.plans.attribution import SHARES_MONTH, SHARES_SINCE, practice_score_table, rank_by_score
from listpanel.plans.demographics import period_stats, population_by_band
from listpanel.plans.panel import ENTITY, PAYMENT_ATTRIBUTES, practice_panel, with_geography, with_payments
from listpanel.plans.registry import registry_best_record
from listpanel.sources.tables import read_table

TREND_START = dt.date(2023, 6, 1)


def side_by_side(left: DataFrame, right: DataFrame, keys: list[str], common: str) -> DataFrame:
    """Sums of ``left``'s and ``right``'s last column per key, null where a side has no row for it.

    Only values of the key ``common`` that both sides hold are kept.  Both
    sides go through one aggregation, so missing keys match each other.
    """
    a, b = left.columns[-1], right.columns[-1]
    rows = left.select(*keys, F.coalesce(a, F.lit(0)).alias(a), F.lit(None).cast("long").alias(b)).unionByName(
        right.select(*keys, F.lit(None).cast("long").alias(a), F.coalesce(b, F.lit(0)).alias(b))
    )
    sums = rows.groupBy(*keys).agg(F.sum(a).alias(a), F.sum(b).alias(b))
    both = sums.groupBy(F.col(common).alias("_common")).agg(F.count(a).alias("_a"), F.count(b).alias("_b")).where("_a > 0 and _b > 0")
    return sums.join(both, F.col(common) == F.col("_common"), "left_semi")


def over_registration(catchment: DataFrame, population: DataFrame) -> DataFrame:
    """Patients registered from each area against its residents, for the years that both tables hold."""
    d = F.col("Effective_Snapshot_Date")
    october = catchment.where(year_from(d, SHARES_SINCE) & (F.month(d) == SHARES_MONTH) & F.col("GP_Practice_Code").isNotNull())
    registered = october.select(F.col("LSOA_Code").alias("LSOA_CODE"), F.year(d).alias("YEAR"), F.col("Size").alias("registered"))
    residents = population_by_band(population).select("LSOA_CODE", "YEAR", F.col("TOTAL_POP").alias("residents"))
    both = side_by_side(registered, residents, ["LSOA_CODE", "YEAR"], "YEAR").withColumn("registered", F.coalesce("registered", F.lit(0).cast("long")))
    ratio = F.try_divide(F.col("registered").cast("double"), F.col("residents").cast("double"))
    return both.select("LSOA_CODE", "YEAR", "registered", "residents", (F.col("registered") - F.col("residents")).alias("excess"), ratio.alias("ratio"))


def area_over_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return over_registration(read_table(spark, tables_dir, "practice_catchment"), read_table(spark, tables_dir, "area_population"))


def source_differences(patients: DataFrame, catchment: DataFrame) -> DataFrame:
    """Each practice's total in the patient list beside the catchment's, for the months that both hold."""

    def sizes(table: DataFrame, name: str) -> DataFrame:
        return table.select(ENTITY, F.col("Effective_Snapshot_Date").alias("Period"), F.col("Size").alias(name))

    both = side_by_side(sizes(patients, "list_size"), sizes(catchment, "catchment_size"), [ENTITY, "Period"], "Period")
    return both.withColumn("difference", F.col("list_size") - F.col("catchment_size"))


def list_catchment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_differences(read_table(spark, tables_dir, "patient_list"), read_table(spark, tables_dir, "practice_catchment"))


def _month_number(d: Column) -> Column:
    return (F.year(d) - TREND_START.year) * 12 + F.month(d) - TREND_START.month


def gap_to_trend(patients: DataFrame, until=DEFAULT_START, at=DEFAULT_END) -> DataFrame:
    """Each practice's size at ``at`` against the straight line through its sizes up to ``until``."""
    until, at = as_date(until), as_date(at)
    sizes = period_stats(patients, "monthly", "practice", "counts", start=TREND_START)
    base = F.col("Period") <= F.lit(until)
    x, y = _month_number(F.col("Period")).cast("double"), F.col("Total_Size").cast("double")

    def total(value: Column, name: str) -> Column:
        return F.sum(F.when(base, value)).alias(name)

    sums = sizes.groupBy(ENTITY).agg(
        F.count(F.when(base, 1)).alias("baseline_months"), total(x, "x"), total(y, "y"), total(x * x, "xx"), total(x * y, "xy"),
        F.sum(F.when(F.col("Period") == F.lit(at), F.col("Total_Size"))).alias("actual_size"),
    )
    n = F.col("baseline_months")
    slope = F.try_divide(n * F.col("xy") - F.col("x") * F.col("y"), n * F.col("xx") - F.col("x") * F.col("x"))
    ahead = (at.year - TREND_START.year) * 12 + at.month - TREND_START.month
    line = F.try_divide(F.col("y") + slope * (n * F.lit(float(ahead)) - F.col("x")), n.cast("double"))
    return sums.select(ENTITY, "baseline_months", F.round(line, 6).alias("expected_size"), "actual_size", F.round(F.col("actual_size") - line, 6).alias("gap"))


def list_cleaning_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_to_trend(read_table(spark, tables_dir, "patient_list"))


def _two_dates(panel: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per practice of a practice-month panel: its size at both dates, null where absent."""
    sizes = [F.sum(F.when(F.col("Period") == F.lit(as_date(d)), F.col("Total_Size"))).alias(n) for d, n in ((start, "start_value"), (end, "end_value"))]
    return panel.groupBy(ENTITY).agg(*sizes)


def like_for_like(patients: DataFrame, geography: DataFrame) -> DataFrame:
    """Per region, the change in list sizes split into practices that continue, open and close."""
    practices = with_geography(_two_dates(practice_panel(patients)), geography).where(F.col("Region").isNotNull())
    start, end = F.col("start_value"), F.col("end_value")
    kinds = {"continuing": start.isNotNull() & end.isNotNull(), "opened": start.isNull() & end.isNotNull(), "closed": start.isNotNull() & end.isNull()}
    s, e = (F.coalesce(v, F.lit(0).cast("long")) for v in (start, end))

    def total(value: Column, kind: str | None = None) -> Column:
        return F.coalesce(F.sum(F.when(kinds[kind], value) if kind else value), F.lit(0).cast("long"))

    sums = practices.where(start.isNotNull() | end.isNotNull()).groupBy("Region").agg(
        total(s).alias("start_value"),
        total(e).alias("end_value"),
        total(e - s).alias("number_change"),
        *[total(e - s, k).alias(f"{k}_change") for k in kinds],
        total(s, "continuing").alias("_continuing_start"),
        *[F.count(F.when(is_kind, 1)).alias(f"{k}_practices") for k, is_kind in kinds.items()],
    )
    share = F.try_divide(F.col("continuing_change").cast("double"), F.col("_continuing_start").cast("double")).alias("continuing_pct")
    return sums.select(
        "Region", "start_value", "end_value", "number_change", *[f"{k}_change" for k in kinds], share, *[f"{k}_practices" for k in kinds]
    )


def region_like_for_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    return like_for_like(read_table(spark, tables_dir, "patient_list"), read_table(spark, tables_dir, "practice_geography"))


def practice_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per practice: list change, size band, payments, geography, ownership and latest deprivation."""
    practices = _two_dates(practice_panel(read_table(spark, tables_dir, "patient_list")))
    practices = with_geography(with_payments(practices, read_table(spark, tables_dir, "practice_payments")), read_table(spark, tables_dir, "practice_geography"))
    owners = registry_best_record(spark, tables_dir).select(F.col("odsCode").alias("_ods"), "ownershipType")
    scores = practice_score_table(spark, tables_dir)
    latest = scores.where(F.col("YEAR") == scores.select(F.max("YEAR")).scalar())
    ranked = rank_by_score(latest, materialized=True).select(F.col("PRACTICE_CODE").alias("_code"), "IMD_SCORE", "IMD_QUINTILE")
    joined = practices.join(owners, practices[ENTITY] == owners["_ods"], "left").join(ranked, practices[ENTITY] == ranked["_code"], "left")
    band = F.when(F.col("start_value").isNotNull(), size_band(F.col("start_value"))).alias("Size_Band")
    return joined.select(
        ENTITY, "start_value", "end_value", (F.col("end_value") - F.col("start_value")).alias("number_change"), band,
        *PAYMENT_ATTRIBUTES, "Region", "ICB_Name", "ownershipType", "IMD_SCORE", "IMD_QUINTILE",
    )
