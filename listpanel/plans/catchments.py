"""Jobs on where practices draw their patients from: successors of closed practices, overlaps, and patients by area and age."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.functions.ages import SEVEN_BANDS, age_strict, band_of
from listpanel.functions.periods import in_year, year_from
from listpanel.plans.attribution import SHARES_MONTH, SHARES_SINCE, shares_of
from listpanel.plans.demographics import population_by_band
from listpanel.plans.panel import ENTITY
from listpanel.session import pin
from listpanel.sources.tables import read_table

DATE = "Effective_Snapshot_Date"
NOBODY = "none"


def successors_of_closed(catchment: DataFrame) -> DataFrame:
    """Patients that each practice took over from each closed one, judged by who grew in its areas at the next snapshot.

    A practice is closed if later snapshots no longer hold it.  In each of its
    areas, the patients of all practices that closed then are shared among the
    growing ones by their growth.  Patients beyond the growth of all others
    went to nobody (successor ``none``).  Exact copies of a row count once, as
    a row that was sent again would look like growth.
    """
    days = catchment.select(F.col(DATE).alias("day")).distinct()
    # One row per snapshot date, so one task orders them.
    following = days.withColumn("next_day", F.lead("day").over(Window.orderBy("day")))
    closed = catchment.groupBy(ENTITY).agg(F.max(DATE).alias("day")).join(following.where("next_day is not null"), "day")
    closed = pin(closed.select(F.col(ENTITY).alias("closed_practice"), "day", "next_day"))
    steps = closed.select("day", "next_day").distinct()
    # Patients at the last day count against a practice's growth, those at the next day for it.
    sides = steps.select(F.explode(F.array(F.struct(F.col("day").alias("on"), F.col("day"), F.lit(-1).alias("sign")), F.struct(F.col("next_day").alias("on"), F.col("day"), F.lit(1).alias("sign")))).alias("s")).select("s.*")
    rows = catchment.join(F.broadcast(sides.select("on").distinct()), F.col(DATE) == F.col("on"), "left_semi").distinct()
    sizes = rows.groupBy(F.col(ENTITY).alias("practice"), F.col("LSOA_Code").alias("area"), F.col(DATE).alias("on")).agg(F.sum("Size").alias("size"))
    moves = sizes.join(F.broadcast(sides), "on").groupBy("practice", "area", "day").agg(
        F.sum(F.when(F.col("sign") < 0, F.col("size")).otherwise(0)).alias("before"), F.sum(F.col("size") * F.col("sign")).alias("gain")
    )
    leaving = closed.select(F.col("closed_practice").alias("practice"), "day", F.lit(True).alias("leaves"))
    moves = pin(moves.join(leaving, ["practice", "day"], "left"))
    left = moves.where("leaves").select(F.col("practice").alias("closed_practice"), "area", "day", "before")
    gains = moves.where("gain > 0").select(F.col("practice").alias("successor"), "area", "day", "gain")
    totals = moves.groupBy("area", "day").agg(F.sum(F.when(F.col("leaves"), F.col("before"))).alias("freed"), F.sum(F.greatest("gain", F.lit(0))).alias("gained"))
    totals = totals.where("freed is not null").withColumn("shared", F.greatest("freed", "gained"))
    rest = totals.select(F.lit(NOBODY).alias("successor"), "area", "day", (F.col("shared") - F.col("gained")).alias("gain"))
    passed = left.join(totals.select("area", "day", "shared"), ["area", "day"]).join(gains.unionByName(rest), ["area", "day"])
    patients = F.coalesce(F.try_divide(F.col("before").cast("double") * F.col("gain"), F.col("shared").cast("double")), F.lit(0.0))
    taken = passed.groupBy("closed_practice", "successor").agg(F.sum(patients).alias("patients"))
    sizes = left.groupBy(F.col("closed_practice").alias("_c"), F.col("day").alias("last_date")).agg(F.sum("before").alias("last_size"))
    return taken.join(sizes, F.col("closed_practice") == F.col("_c")).select("closed_practice", "successor", "last_date", "last_size", F.round("patients", 6).alias("patients"))


def practice_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return successors_of_closed(read_table(spark, tables_dir, "practice_catchment"))


def overlapping_catchments(catchment: DataFrame) -> DataFrame:
    """Practices that share areas in the latest year of catchment shares, with the part of their patients that lives alike.

    The overlap is the sum of the smaller of the two practices' shares over
    their common areas.  Rows are reduced to one per practice and area, so an
    area yields one pair for each two practices in it, as the result asks.
    """
    d = F.col(DATE)
    used = catchment.where(year_from(d, SHARES_SINCE) & (F.month(d) == SHARES_MONTH))
    # Found first, so that the year is a plain date range that the scan can use.
    latest = used.agg(F.max(F.year(d))).first()[0] or SHARES_SINCE
    shares = shares_of(catchment.where(in_year(d, latest)))
    per_area = pin(shares.groupBy("PRACTICE_CODE", "LSOA_CODE").agg(F.sum("pc").alias("share")).where("share > 0"))
    a, b = (per_area.select(F.col("PRACTICE_CODE").alias(f"practice_{k}"), "LSOA_CODE", F.col("share").alias(f"share_{k}")) for k in "ab")
    pairs = a.join(b, "LSOA_CODE").where("practice_a < practice_b")
    return pairs.groupBy("practice_a", "practice_b").agg(F.count(F.lit(1)).alias("shared_areas"), F.sum(F.least("share_a", "share_b")).alias("overlap"))


def catchment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_catchments(read_table(spark, tables_dir, "practice_catchment"))


BANDS = [label for label, _, _ in SEVEN_BANDS]
ESTIMATES_AT = dt.date(2026, 6, 1)


def fitted(seed: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Scale the rows and columns of a positive matrix until its sums are ``rows`` and, in proportion, ``columns``.

    Rows and columns are scaled in turn until the columns move by less than
    one part in 10**12.
    """
    columns = columns * (rows.sum() / columns.sum())
    factors, wanted = np.ones(len(columns)), columns > 0
    factors[~wanted] = 0
    while True:
        areas = rows / (seed @ factors)
        step = columns[wanted] / (factors * (areas @ seed))[wanted]
        factors[wanted] *= step
        if np.abs(step - 1).max() < 1e-12:
            return seed * areas[:, None] * factors


def _by_band(value: str) -> list:
    return [F.coalesce(F.sum(F.when(F.col("AGE_GROUP") == band, F.col(value))), F.lit(0).cast("long")) for band in BANDS]


def registrations_by_age(catchment: DataFrame, patients: DataFrame, population: DataFrame, at: dt.date = ESTIMATES_AT) -> DataFrame:
    """Estimated patients by home area and age band beside the residents.

    The catchment knows each practice's patients by area, the patient list by
    age.  Each practice's estimates meet both totals and otherwise follow the
    residents' ages.  A practice is fitted by one task, which holds a number
    for each area that it draws from and age band.
    """
    d = F.col(DATE)
    areas = catchment.where(d == F.lit(at)).groupBy(F.col(ENTITY).alias("practice"), F.col("LSOA_Code").alias("area")).agg(F.sum("Size").alias("size"))
    ages = patients.where(d == F.lit(at)).select(F.col(ENTITY).alias("listed"), band_of(age_strict(F.col("Age")), SEVEN_BANDS).alias("AGE_GROUP"), "Size")
    ages = ages.where("AGE_GROUP is not null").groupBy("listed").agg(F.array(*_by_band("Size")).alias("ages")).where(F.aggregate("ages", F.lit(0).cast("long"), lambda t, x: t + x) > 0)
    latest = population.where(year_from(d, SHARES_SINCE)).agg(F.max(F.year(d))).first()[0] or SHARES_SINCE
    bands = population_by_band(population.where(in_year(d, latest)))
    residents = pin(bands.groupBy(F.col("LSOA_CODE").alias("home")).agg(F.array(*_by_band("TOTAL_POP")).alias("residents")))
    known = areas.join(ages, F.col("practice") == F.col("listed")).join(residents, F.col("area") == F.col("home"), "left")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["size"].to_numpy(np.float64)
        if sizes.sum() <= 0:
            return pd.DataFrame({"area": [], "fitted": []})
        seed = np.array([np.ones(len(BANDS)) if r is None else np.asarray(r, np.float64) + 1 for r in rows["residents"]])
        found = fitted(seed, sizes, np.asarray(rows["ages"].iloc[0], np.float64))
        return pd.DataFrame({"area": rows["area"], "fitted": list(found)})

    estimates = known.select("practice", "area", "size", "ages", "residents").groupBy("practice").applyInPandas(fit, "area string, fitted array<double>")
    sums = estimates.groupBy("area").agg(F.array(*[F.sum(F.col("fitted")[i]) for i in range(len(BANDS))]).alias("fitted"))
    both = sums.join(residents, F.col("area") == F.col("home"), "left")
    cells = F.explode(F.arrays_zip(F.array(*map(F.lit, BANDS)).alias("band"), "fitted", F.coalesce("residents", F.array_repeat(F.lit(None).cast("long"), len(BANDS))).alias("residents")))
    out = both.select(F.col("area").alias("LSOA_CODE"), cells.alias("cell"))
    ratio = F.try_divide(F.col("cell.fitted"), F.col("cell.residents").cast("double"))
    return out.select("LSOA_CODE", F.col("cell.band").alias("AGE_GROUP"), F.col("cell.fitted").alias("patients"), F.col("cell.residents").alias("residents"), ratio.alias("ratio"))


def area_age_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, t) for t in ("practice_catchment", "patient_list", "area_population"))
    return registrations_by_age(*tables)
