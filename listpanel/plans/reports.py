"""Report datasets: trends and start-to-end change by segment, and national series.

Each breakdown is a small aggregate over the practice panel: drop rows with
no segment, sum list size per segment and month, then compare two months
with conditional sums.  Breakdowns include practices that open or close, so
they are not like-for-like and need not add up to the national total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.functions.ages import DECADE_BANDS
from listpanel.functions.periods import as_date, date_between, month_label
from listpanel.functions.text import leading_number
from listpanel.operators.change import DEFAULT_END, DEFAULT_START, two_period_change
from listpanel.operators.ranking import position_by, report_position
from listpanel.plans import panel as P
from listpanel.plans.demographics import NATIONAL_START, PANEL_START, period_stats
from listpanel.sources.tables import read_table

ENTITY = "GP_Practice_Code"
SEGMENTS = ("Contract_Type", "Dispensing_Practice", "Practice_Rurality", "Region", "ICB_Name", "Size_Band", "Decile_Label")
AGE_GROUPS = [name for name, _, _ in DECADE_BANDS]
GENDERS = ["Male_Count", "Female_Count"]


def trend(panel: DataFrame, by: str, value: str = "Total_Size", out: str = "Total_Patients") -> DataFrame:
    """Total of ``value`` per segment value and period; rows with no segment are dropped."""
    return panel.where(F.col(by).isNotNull()).groupBy(by, "Period").agg(F.sum(value).alias(out))


def change(trend_df: DataFrame, by: str, value: str = "Total_Patients", start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return two_period_change(trend_df, by, "Period", value, start, end)


# --- panels per breakdown --------------------------------------------------

def _patients(spark, tables_dir):
    return read_table(spark, tables_dir, "patient_list")


def _panel(spark, tables_dir):
    return P.practice_panel(_patients(spark, tables_dir))


def _paid_panel(spark, tables_dir):
    return P.with_payments(_panel(spark, tables_dir), read_table(spark, tables_dir, "practice_payments"))


def _place_panel(spark, tables_dir):
    return P.with_geography(_panel(spark, tables_dir), read_table(spark, tables_dir, "practice_geography"))


def _band_panel(spark, tables_dir):
    return P.band_cohorts(_panel(spark, tables_dir))


def _decile_panel(spark, tables_dir):
    panel = P.pinned_payment_panel(spark, tables_dir)
    return P.attach_cohorts(panel, P.quantile_cohorts(panel))


def with_cohorts(paid_panel: DataFrame) -> DataFrame:
    """The enriched panel (with its ``_paid`` flag) plus both cohorts: every segment column."""
    panel = P.band_cohorts(paid_panel)
    return P.attach_cohorts(panel, P.quantile_cohorts(panel)).drop("_paid")


def report_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched panel with both cohorts: every segment column in one table."""
    return with_cohorts(P.payment_panel(spark, tables_dir))


def _segment_panel(spark, tables_dir, segment):
    if segment in ("Contract_Type", "Dispensing_Practice", "Practice_Rurality"):
        return _paid_panel(spark, tables_dir)
    if segment in ("Region", "ICB_Name"):
        return _place_panel(spark, tables_dir)
    if segment == "Size_Band":
        return _band_panel(spark, tables_dir)
    if segment == "Decile_Label":
        return _decile_panel(spark, tables_dir)
    raise ValueError(f"unknown segment {segment!r}; expected one of {', '.join(SEGMENTS)}")


def segment_trend_of(spark: SparkSession, tables_dir: str, segment: str = "Region") -> DataFrame:
    """Total list size per value of one segment column and month, as ``segment, Period, Total_Patients``."""
    t = trend(_segment_panel(spark, tables_dir, segment), segment)
    return t.select(F.col(segment).cast("string").alias("segment"), "Period", "Total_Patients")


def segment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_trend_of(spark, tables_dir, "Region")


def two_period_change_of(spark: SparkSession, tables_dir: str, segment: str = "Region", start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return change(segment_trend_of(spark, tables_dir, segment), "segment", start=start, end=end)


def two_period_change_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_period_change_of(spark, tables_dir)


def _segment_trend(spark, tables_dir, segment):
    return trend(_segment_panel(spark, tables_dir, segment), segment)


def size_band_trend(spark, tables_dir):
    return _segment_trend(spark, tables_dir, "Size_Band")


def contract_trend(spark, tables_dir):
    return _segment_trend(spark, tables_dir, "Contract_Type")


def dispensing_trend(spark, tables_dir):
    return _segment_trend(spark, tables_dir, "Dispensing_Practice")


def rurality_trend(spark, tables_dir):
    return _segment_trend(spark, tables_dir, "Practice_Rurality")


def region_trend(spark, tables_dir):
    return _segment_trend(spark, tables_dir, "Region")


def board_trend(spark, tables_dir):
    return _segment_trend(spark, tables_dir, "ICB_Name")


def payment_decile_trend(spark, tables_dir):
    return _segment_trend(spark, tables_dir, "Decile_Label")


def by_text(changes: DataFrame, by: str) -> DataFrame:
    """Position in ascending text order of the segment."""
    return report_position(changes, [F.col(by).asc()])


def by_signed_change(changes: DataFrame, by: str) -> DataFrame:
    """Position by change, largest rise first, missing changes last, then segment."""
    return report_position(changes, [F.col("number_change").desc_nulls_last(), F.col(by).asc()])


def by_decile(changes: DataFrame, by: str = "Decile_Label") -> DataFrame:
    """Position by the decile number in the label, not by its text."""
    return report_position(changes, [leading_number(F.col(by)).asc_nulls_last(), F.col(by).asc()])


def size_band_change(spark, tables_dir):
    return by_text(change(size_band_trend(spark, tables_dir), "Size_Band"), "Size_Band")


def contract_change(spark, tables_dir):
    return change(contract_trend(spark, tables_dir), "Contract_Type")


def dispensing_change(spark, tables_dir):
    return change(dispensing_trend(spark, tables_dir), "Dispensing_Practice")


def rurality_change(spark, tables_dir):
    return change(rurality_trend(spark, tables_dir), "Practice_Rurality")


def region_change(spark, tables_dir):
    return by_signed_change(change(region_trend(spark, tables_dir), "Region"), "Region")


def board_change(spark, tables_dir):
    return by_signed_change(change(board_trend(spark, tables_dir), "ICB_Name"), "ICB_Name")


def payment_decile_change(spark, tables_dir):
    return by_decile(change(payment_decile_trend(spark, tables_dir), "Decile_Label"))


# --- practice and national series -------------------------------------------

def practice_size_change(panel: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Change in each practice's list size between two months, largest fall first."""
    ch = two_period_change(panel, ENTITY, "Period", "Total_Size", start, end)
    ch = ch.select(ENTITY, "start_value", "end_value", F.col("number_change").alias("Size_Change"))
    return position_by(ch, [F.col("Size_Change").asc_nulls_last(), F.col(ENTITY).asc()])


def practice_change(spark, tables_dir):
    return practice_size_change(_panel(spark, tables_dir))


def national_series(patients: DataFrame, start=NATIONAL_START) -> DataFrame:
    return period_stats(patients, "monthly", "overall", "counts", start=start)


def month_on_month_change(overall: DataFrame) -> DataFrame:
    """Number and fractional change from the previous month present; the first has none.

    The input is the national series, one row per month, so the ordered
    window runs over a table whose size is the number of months.
    """
    w = Window.orderBy("Period")
    prev = F.lag("Total_Size").over(w)
    out = overall.select("Period", "Total_Size", prev.alias("_prev"))
    return out.select(
        "Period",
        month_label(F.col("Period")).alias("Month_Label"),
        "Total_Size",
        (F.col("Total_Size") - F.col("_prev")).alias("number_change"),
        F.try_divide((F.col("Total_Size") - F.col("_prev")).cast("double"), F.col("_prev").cast("double")).alias("pct_change"),
    )


def month_on_month(spark, tables_dir):
    return month_on_month_change(national_series(_patients(spark, tables_dir)))


def practices_total(panel: DataFrame, start="2025-10-01", end="2026-06-30") -> DataFrame:
    rows = panel.where(date_between(F.col("Period"), start, end))
    return rows.groupBy("Period").agg(F.sum("Total_Size").alias("Total_Patients")).orderBy("Period")


def total_from_practices(spark, tables_dir):
    return practices_total(_panel(spark, tables_dir))


def long_measures(overall: DataFrame, measures, name: str, value: str = "Count") -> DataFrame:
    """Turn measure columns into ``(Period, name, value)`` rows; nulls are kept."""
    return overall.unpivot(["Period"], list(measures), name, value)


def gender_series(overall: DataFrame) -> DataFrame:
    return long_measures(overall, GENDERS, "Gender")


def gender_trend(spark, tables_dir):
    overall = national_series(_patients(spark, tables_dir), start=PANEL_START)
    return gender_series(overall).select("Period", "Gender", "Count")


def gender_change(spark, tables_dir):
    return change(gender_series(national_series(_patients(spark, tables_dir))), "Gender", value="Count")


def age_order(group: Column) -> Column:
    """Position of a ten-year band in age order (1 for ``Age_0_9``); unlisted names get 0."""
    return F.array_position(F.array(*[F.lit(a) for a in AGE_GROUPS]), group).cast("int")


def age_series(overall: DataFrame) -> DataFrame:
    long = long_measures(overall, AGE_GROUPS, "Age_Group")
    return long.select("Period", "Age_Group", age_order(F.col("Age_Group")).alias("age_order"), "Count")


def age_group_trend(spark, tables_dir):
    return age_series(national_series(_patients(spark, tables_dir)))


def age_group_change(spark, tables_dir):
    ch = change(age_series(national_series(_patients(spark, tables_dir))), "Age_Group", value="Count")
    return ch.withColumn("position", age_order(F.col("Age_Group")))



def change_by_deprivation(panel: DataFrame, quintiles: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """List-size change by the practice deprivation quintile of the latest scored year.

    The latest year is a scalar subquery over the score table; practices with
    no score in that year are left out, as any missing segment is.
    """
    latest = quintiles.select(F.max("YEAR")).scalar()
    q = quintiles.where((F.col("YEAR") == latest) & F.col("IMD_QUINTILE").isNotNull()).select(
        F.col("PRACTICE_CODE").alias("_code"), "IMD_QUINTILE"
    )
    scored = panel.join(q, panel[ENTITY] == q["_code"], "inner").drop("_code")
    t = trend(scored, "IMD_QUINTILE")
    return change(t, "IMD_QUINTILE", start=start, end=end).orderBy("IMD_QUINTILE")


def list_change_by_deprivation(spark, tables_dir):
    from listpanel.plans.attribution import practice_deprivation_quintiles

    return change_by_deprivation(_panel(spark, tables_dir), practice_deprivation_quintiles(spark, tables_dir))


def format_change_table(changes: DataFrame, by: str, start=DEFAULT_START, end=DEFAULT_END, decimals: int = 1) -> DataFrame:
    """Presentation form of a change table: every value as text, month-named columns.

    Counts get thousands separators and the fraction becomes a percentage
    rounded half to even; missing values stay missing.  Extra columns such
    as ``position`` pass through so the display order is kept.
    """
    from listpanel.functions.text import format_comma, format_percent

    s_name = as_date(start).strftime("%b %Y")
    e_name = as_date(end).strftime("%b %Y")
    extra = [c for c in changes.columns if c not in (by, "start_value", "end_value", "number_change", "pct_change")]
    return changes.select(
        F.col(by),
        format_comma(F.col("start_value")).alias(s_name),
        format_comma(F.col("end_value")).alias(e_name),
        format_comma(F.col("number_change")).alias("Number change"),
        format_percent(F.col("pct_change"), decimals).alias("% change"),
        *extra,
    )


def size_band_change_table(spark, tables_dir):
    return format_change_table(size_band_change(spark, tables_dir), "Size_Band")


def contract_change_table(spark, tables_dir):
    return format_change_table(contract_change(spark, tables_dir), "Contract_Type")


def dispensing_change_table(spark, tables_dir):
    return format_change_table(dispensing_change(spark, tables_dir), "Dispensing_Practice")


def rurality_change_table(spark, tables_dir):
    return format_change_table(rurality_change(spark, tables_dir), "Practice_Rurality")


def region_change_table(spark, tables_dir):
    return format_change_table(region_change(spark, tables_dir), "Region")


def board_change_table(spark, tables_dir):
    return format_change_table(board_change(spark, tables_dir), "ICB_Name")


def payment_decile_change_table(spark, tables_dir):
    return format_change_table(payment_decile_change(spark, tables_dir), "Decile_Label")


def gender_change_table(spark, tables_dir):
    return format_change_table(gender_change(spark, tables_dir), "Gender")


def age_group_change_table(spark, tables_dir):
    return format_change_table(age_group_change(spark, tables_dir), "Age_Group")


def format_month_on_month(changes: DataFrame, decimals: int = 2) -> DataFrame:
    """Presentation form of the month-on-month series, one row per month.

    ``Period`` stays a date so the table sorts by month; the other columns
    are text: the month name, counts with thousands separators, and the
    change as a percentage to ``decimals`` places (null for the first month).
    """
    from listpanel.functions.text import format_comma, format_percent

    return changes.select(
        "Period",
        F.col("Month_Label").alias("Month"),
        format_comma(F.col("Total_Size")).alias("Total list size"),
        format_comma(F.col("number_change")).alias("Number change"),
        format_percent(F.col("pct_change"), decimals).alias("% change"),
    )


def month_on_month_table(spark, tables_dir):
    return format_month_on_month(month_on_month(spark, tables_dir))


def practice_relative_change(panel: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per-practice change with its fraction and baseline size band, largest relative fall first.

    Practices seen at only one date stay, with null change; they sort last.
    """
    from listpanel.functions.bands import size_band

    ch = two_period_change(panel, ENTITY, "Period", "Total_Size", start, end)
    ch = ch.withColumn("Size_Band", F.when(F.col("start_value").isNotNull(), size_band(F.col("start_value"))))
    return position_by(ch, [F.col("pct_change").asc_nulls_last(), F.col(ENTITY).asc()])


def practice_pct_change(spark, tables_dir):
    return practice_relative_change(_panel(spark, tables_dir))
