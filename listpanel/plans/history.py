"""Jobs that follow lists over time: what was known when, late deliveries, breaks in trends, and ageing cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.functions.ages import age_strict
from listpanel.functions.sex import sex_is
from listpanel.operators.as_of import with_latest_known
from listpanel.operators.best import best_per_key
from listpanel.plans.panel import ENTITY, PAYMENT_ATTRIBUTES, PAYMENT_METRIC
from listpanel.sources.tables import read_table

PERIOD = "Effective_Snapshot_Date"


def payments_known_then(patients: DataFrame, payments: DataFrame, metric: str = PAYMENT_METRIC) -> DataFrame:
    """Each practice-month's list size with the payment row that was the latest at that date.

    Later payment rows never reach back, so past months keep their figures
    when new payments are published.
    """
    sizes = patients.groupBy(ENTITY, F.col(PERIOD).alias("Period")).agg(F.sum("Size").alias("Total_Size"))
    rows = payments.where(F.col("Metric") == metric).select(F.col("Practice_Code").alias(ENTITY), F.col(PERIOD).alias("payment_date"), *PAYMENT_ATTRIBUTES)
    order = [("Metric_Value", True), *((c, False) for c in PAYMENT_ATTRIBUTES[1:])]
    return with_latest_known(sizes, best_per_key(rows, [ENTITY, "payment_date"], order), ENTITY, "Period", "payment_date")


def payments_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments_known_then(read_table(spark, tables_dir, "patient_list"), read_table(spark, tables_dir, "practice_payments"))


def totals_by_arrival(patients: DataFrame) -> DataFrame:
    """National list size of each month as known at the end of every month in which rows for it arrived."""
    arrived = F.trunc(F.col("Load_Ts").cast("date"), "month").alias("Load_Month")
    added = patients.groupBy(F.col(PERIOD).alias("Period"), arrived).agg(F.sum("Size").alias("added"))
    known = F.sum("added").over(Window.partitionBy("Period").orderBy("Load_Month").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("added").over(Window.partitionBy("Period"))
    share = F.try_divide(known.cast("double"), total.cast("double"))
    return added.select("*", known.alias("known_total"), share.alias("known_share"))


def list_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals_by_arrival(read_table(spark, tables_dir, "patient_list"))


def _line(n: Column, sums: dict[str, Column]) -> tuple[Column, Column, Column]:
    """Squared deviations from the least-squares line, as an exact numerator and its denominator, and the line's slope."""
    width = n * sums["xx"] - sums["x"] * sums["x"]
    slope = n * sums["xy"] - sums["x"] * sums["y"]
    height = n * sums["yy"] - sums["y"] * sums["y"]
    return height * width - slope * slope, n * width, F.try_divide(slope.cast("double"), width.cast("double"))


def trend_breaks(patients: DataFrame, least_months: int = 3) -> DataFrame:
    """The month from which each practice's list follows another straight line than before.

    Every split into an earlier and a later part of ``least_months`` or more is
    judged by the squared deviations from a least-squares line through each
    part; the smallest sum wins, the earliest of equal ones.  Sums up to each
    month give all splits in one pass.  They are whole numbers and kept exact,
    so a straight series is recognised as such and has no break.
    """
    month = F.trunc(PERIOD, "month")
    sizes = patients.groupBy(ENTITY, month.alias("month")).agg(F.sum("Size").alias("size"))
    whole = "decimal(38,0)"
    x, y = (F.year("month") * 12 + F.month("month") - 12 * 2000).cast(whole), F.col("size").cast(whole)
    terms = {"n": F.lit(1).cast(whole), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    practice = Window.partitionBy(ENTITY)
    earlier = practice.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    summed = sizes.select(
        ENTITY, "month", x.alias("at"),
        *[F.coalesce(F.sum(t.cast(whole)).over(earlier), F.lit(0)).cast(whole).alias(f"before_{k}") for k, t in terms.items()],
        *[F.sum(t.cast(whole)).over(practice).alias(f"all_{k}") for k, t in terms.items()],
    )
    before = {k: F.col(f"before_{k}") for k in terms}
    whole_series = {k: F.col(f"all_{k}") for k in terms}
    after = {k: (whole_series[k] - before[k]).cast(whole) for k in terms}
    (e1, d1, slope1), (e2, d2, slope2), (e, _, _) = (_line(s["n"], s) for s in (before, after, whole_series))

    def at_break(sums: dict[str, Column], slope: Column) -> Column:
        return (sums["y"].cast("double") + slope * (sums["n"] * F.col("at") - sums["x"]).cast("double")) / sums["n"].cast("double")

    allowed = (before["n"] >= least_months) & (after["n"] >= least_months) & (e != 0)
    cost = F.when(allowed, e1.cast("double") / d1.cast("double") + e2.cast("double") / d2.cast("double"))
    found = F.when(allowed, F.struct(F.col("month"), slope1.alias("before"), slope2.alias("after"), (at_break(after, slope2) - at_break(before, slope1)).alias("jump")))
    splits = summed.select(ENTITY, cost.alias("cost"), found.alias("found")).withColumn("least", F.min("cost").over(practice))
    # Equal sums of fractions may differ in the last digits as doubles.
    best = F.min(F.when(F.col("cost") <= F.col("least") * (1 + 1e-12), F.col("found")))
    out = splits.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("months"), best.alias("best"))
    figures = [(F.round(f"best.{c}", 6) + 0.0).alias(n) for c, n in (("before", "slope_before"), ("after", "slope_after"), ("jump", "jump"))]
    return out.select(ENTITY, "months", F.col("best.month").alias("change_month"), *figures)


def list_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_breaks(read_table(spark, tables_dir, "patient_list"))


OLDEST = 94


def ageing_gaps(patients: DataFrame, end: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Patients missing at ``end``, by sex and their age a year before, against how that age came through the year before that.

    Ages above 94 are one group in the list, so the oldest cohort is everyone
    of 94 and over, who are all above 94 a year later.
    """
    last, year_ago, before = (end.replace(year=end.year - k) for k in range(3))
    known = age_strict(F.col("Age"))
    age = F.when(known > OLDEST, OLDEST + 1).otherwise(known)
    sex = F.when(sex_is(F.col("SEX"), "MALE"), "MALE").when(sex_is(F.col("SEX"), "FEMALE"), "FEMALE")
    rows = patients.where(F.col(PERIOD).isin(last, year_ago, before)).select(PERIOD, sex.alias("Sex"), age.alias("age"), "Size").where("Sex is not null and age is not null")
    counts = rows.groupBy(PERIOD, "Sex", "age").agg(F.sum("Size").alias("size"))
    # A count is the start of one cohort's year and the end of the next younger one's.
    roles = F.array(F.struct(F.least("age", F.lit(OLDEST)).alias("Age"), F.lit(True).alias("starts")), F.struct((F.col("age") - 1).alias("Age"), F.lit(False).alias("starts")))
    cohorts = counts.select(PERIOD, "Sex", "size", F.explode(roles).alias("role")).select(PERIOD, "Sex", "size", "role.*")

    def total(date: dt.date, starts: bool) -> Column:
        return F.coalesce(F.sum(F.when((F.col(PERIOD) == F.lit(date)) & (F.col("starts") == starts), F.col("size"))), F.lit(0).cast("long"))

    spark = patients.sparkSession
    grid = spark.range(OLDEST + 1).select(F.explode(F.array(F.lit("MALE"), F.lit("FEMALE"))).alias("Sex"), F.col("id").cast("int").alias("Age"))
    # Every cohort has a row, also where no one is counted.
    all_rows = cohorts.unionByName(grid.select(F.lit(None).cast("date").alias(PERIOD), "Sex", F.lit(0).cast("long").alias("size"), "Age", F.lit(True).alias("starts"))).where("Age >= 0")
    sums = all_rows.groupBy("Sex", "Age").agg(
        total(year_ago, True).alias("start_size"), total(last, False).alias("end_size"), total(before, True).alias("_then"), total(year_ago, False).alias("_later")
    )
    usual = F.try_divide(F.col("_later").cast("double"), F.col("_then").cast("double"))
    expected = F.col("start_size") * usual
    return sums.select("Sex", "Age", "start_size", "end_size", usual.alias("usual_retention"), F.round(expected, 6).alias("expected_size"), F.round(F.col("end_size") - expected, 6).alias("gap"))


def cohort_cleaning_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ageing_gaps(read_table(spark, tables_dir, "patient_list"))
