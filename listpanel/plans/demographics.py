"""List size by period, sex and age band, and resident-population tables.

``period_stats`` is the one parameterised query behind every period table:
pick a grain (the snapshot date, its calendar year or its April-to-March
financial year), a level (per practice or national) and an output (counts or
percentages).  Everything is one scan, one partial aggregation and one
shuffle on the period key; the age is parsed once per row and each measure
is a conditional sum.

Yearly and financial periods add up every monthly snapshot they contain, so
on monthly data they measure patient-months rather than patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.functions.ages import DECADE_BANDS, SEVEN_BANDS, age_lenient, age_strict, band_of, in_band
from listpanel.functions.bands import boundary_vintage
from listpanel.functions.periods import PERIODS, date_between, period_key, year_from
from listpanel.functions.sex import normalise_sex, sex_is
from listpanel.sources.sinks import read_written, write_table
from listpanel.sources.tables import read_table
from listpanel.session import work_path

LEVELS = ("practice", "overall")
OUTPUTS = ("counts", "percentages")
ENTITY = "GP_Practice_Code"

COUNT_COLUMNS = ["Male_Count", "Female_Count"] + [name for name, _, _ in DECADE_BANDS]
PERCENT_COLUMNS = ["Pct_Male", "Pct_Female"] + [f"Pct_{name}" for name, _, _ in DECADE_BANDS]

# Default start dates of the national series and of the practice panel.
NATIONAL_START = "2023-06-01"
PANEL_START = "2025-10-01"


def _check(option: str, value: str, allowed) -> None:
    if value not in allowed:
        raise ValueError(f"unknown {option} {value!r}; expected one of {', '.join(allowed)}")


def period_stats(
    patients: DataFrame,
    period: str = "monthly",
    level: str = "practice",
    output: str = "counts",
    start=None,
    end=None,
) -> DataFrame:
    """List size, sex totals and ten age-band totals (or shares) per period.

    Every input row counts, repeated rows each time.  Sex is matched ignoring
    case and trailing spaces; other sexes count only in the total.  Age
    ``'95+'`` is 95 and a missing age falls in no band.  Counts are 0, never
    null, when nothing matches; percentages are ``100 * count / total`` and
    null when the total is 0.  ``start`` and ``end`` are inclusive bounds on
    the snapshot date.
    """
    _check("period", period, PERIODS)
    _check("level", level, LEVELS)
    _check("output type", output, OUTPUTS)
    d = F.col("Effective_Snapshot_Date")
    rows = patients
    bounds = date_between(d, start, end)
    if bounds is not None:
        rows = rows.where(bounds)
    base = rows.select(
        *([F.col(ENTITY)] if level == "practice" else []),
        period_key(d, period).alias("Period"),
        age_strict(F.col("Age")).alias("_age"),
        F.col("SEX"),
        F.col("Size"),
    )
    size = F.col("Size")
    zero = F.lit(0).cast("long")
    measures = [
        F.coalesce(F.sum(size), zero).alias("Total_Size"),
        F.coalesce(F.sum(F.when(sex_is(F.col("SEX"), "MALE"), size).otherwise(zero)), zero).alias("Male_Count"),
        F.coalesce(F.sum(F.when(sex_is(F.col("SEX"), "FEMALE"), size).otherwise(zero)), zero).alias("Female_Count"),
    ]
    for name, lo, hi in DECADE_BANDS:
        test = F.coalesce(in_band(F.col("_age"), lo, hi), F.lit(False))
        measures.append(F.coalesce(F.sum(F.when(test, size).otherwise(zero)), zero).alias(name))
    keys = ([ENTITY] if level == "practice" else []) + ["Period"]
    counts = base.groupBy(*keys).agg(*measures)
    if output == "counts":
        return counts
    total = F.col("Total_Size").cast("double")
    shares = [
        F.try_divide(F.col(c).cast("double") * F.lit(100.0), total).alias(p)
        for c, p in zip(COUNT_COLUMNS, PERCENT_COLUMNS)
    ]
    return counts.select(*keys, "Total_Size", *shares)



def _patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_list")


def practice_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per practice and month from 2025-10-01, published partitioned by Period."""
    stats = period_stats(_patients(spark, tables_dir), "monthly", "practice", "counts", start=PANEL_START)
    path = work_path(spark, "practice_monthly_stats")
    write_table(stats, path, partition_by=["Period"])
    return read_written(spark, path, stats.schema)


def overall_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "monthly", "overall", "counts", start=NATIONAL_START)


def overall_monthly_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "monthly", "overall", "percentages", start=NATIONAL_START)


def practice_monthly_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "monthly", "practice", "percentages", start=PANEL_START)


def overall_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "yearly", "overall", "counts")


def overall_yearly_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "yearly", "overall", "percentages")


def practice_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "yearly", "practice", "counts")


def overall_financial_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "financial", "overall", "counts")


def overall_financial_year_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "financial", "overall", "percentages")


def practice_financial_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_stats(_patients(spark, tables_dir), "financial", "practice", "counts")


def reconcile_totals(patients: DataFrame, start="2025-10-01", end="2026-06-30") -> DataFrame:
    """National total per month beside the total re-summed from practices.

    One scan feeds a rollup over (Period, practice): the Period-only grouping
    set gives the national total straight from the rows, the finer set gives
    each practice's total, and those are summed per month apart from it.  The
    two sides share no aggregation, so a non-zero difference means a
    practice-month was lost or doubled on the way.
    """
    d = F.col("Effective_Snapshot_Date")
    rows = patients.where(date_between(d, start, end)).select(d.alias("Period"), F.col(ENTITY), F.col("Size"))
    zero = F.lit(0).cast("long")
    # grouping_id: 0 for (Period, practice), 1 for (Period) alone, 3 for the grand total.
    sets = rows.rollup("Period", ENTITY).agg(
        F.coalesce(F.sum("Size"), zero).alias("_total"), F.grouping_id().alias("_set")
    )
    per_month = sets.where(F.col("_set") < 3).groupBy("Period").agg(
        F.coalesce(F.sum(F.when(F.col("_set") == 1, F.col("_total"))), zero).alias("overall_total"),
        F.coalesce(F.sum(F.when(F.col("_set") == 0, F.col("_total"))), zero).alias("practice_total"),
    )
    return per_month.select(
        "Period", "overall_total", "practice_total", (F.col("overall_total") - F.col("practice_total")).alias("difference")
    )


def total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_totals(_patients(spark, tables_dir))


# --- resident population ---------------------------------------------------

POPULATION_SINCE = 2017


def population_totals(population: DataFrame, since: int = POPULATION_SINCE) -> DataFrame:
    """Residents per area and snapshot from ``since`` on, before any cleaning.

    Every row counts, junk and ``Persons``/``All Ages`` total rows included;
    missing sizes are skipped and an all-missing group gives 0.
    """
    rows = population.where(year_from(F.col("Effective_Snapshot_Date"), since))
    return rows.groupBy("Area_Code", "Effective_Snapshot_Date").agg(
        F.coalesce(F.sum("Size"), F.lit(0).cast("long")).alias("Total_POP")
    )


def clean_population(population: DataFrame, since: int = POPULATION_SINCE) -> DataFrame:
    """Rows from ``since`` with age parsed leniently, sex unified, year and vintage derived."""
    rows = population.where(year_from(F.col("Effective_Snapshot_Date"), since))
    year = F.year("Effective_Snapshot_Date")
    return rows.select(
        "Area_Code",
        "Effective_Snapshot_Date",
        year.alias("YEAR"),
        normalise_sex(F.col("Sex")).alias("Sex"),
        age_lenient(F.col("Age")).alias("Age"),
        "Size",
        boundary_vintage(year).alias("LSOA_DATE"),
    )


def population_by_band(population: DataFrame, since: int = POPULATION_SINCE) -> DataFrame:
    """Residents per area, year, cleaned sex and seven-band age; unbanded ages drop."""
    # Filter on the parsed age, not on the band label: a filter is pushed
    # below the projection that parses the age, and the band label refers to
    # the age fourteen times, so filtering on it would parse each age again
    # for each use.  Every age of 0 or more has a band (the top one is open).
    clean = clean_population(population, since).where(F.col("Age") >= 0)
    banded = clean.select(
        F.col("Area_Code").alias("LSOA_CODE"),
        "YEAR",
        F.col("Sex").alias("SEX"),
        band_of(F.col("Age"), SEVEN_BANDS).alias("AGE_GROUP"),
        "Size",
    )
    return banded.groupBy("LSOA_CODE", "YEAR", "SEX", "AGE_GROUP").agg(
        F.coalesce(F.sum("Size"), F.lit(0).cast("long")).alias("TOTAL_POP")
    )


def area_population_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_totals(read_table(spark, tables_dir, "area_population"))


def population_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_population(read_table(spark, tables_dir, "area_population"))


def population_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_by_band(read_table(spark, tables_dir, "area_population"))

