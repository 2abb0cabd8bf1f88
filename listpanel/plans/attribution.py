"""Area deprivation moved to 2021 boundaries, then attributed to practices.

1. Scores of the 2019 edition per 2011 area, with deciles paired into quintiles.
2. Crosswalk weights: 1 for unchanged or split areas, ``1/n`` for the ``n``
   merged or irregular rows that feed one 2021 area.
3. Rebased scores: weighted sums per 2021 area (an area with no score adds
   0, so a partly scored merger is pulled down and an unscored area ranks
   least deprived), re-cut into five equal-count quintiles.
4. Catchment shares: each October catchment row's share of its practice's
   yearly total.
5. Practice score: the mean area score weighted by share times resident
   population.  Both sides are reduced before the join (shares to
   practice-area-year in one scan, population to area-year), which gives the same sums
   as joining every band-and-sex row, without the fan-out.  The practice
   scores are written as a table, and every ranking reads that table.
6. Ranking per year: running population proportion, equal-width deciles of
   it, and equal-count quintiles of practices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.functions.bands import decile_to_quintile
from listpanel.operators.ranking import equal_width_bin, ntile_of, ntile_rows, rank_rows
from listpanel.plans.demographics import population_by_band
from listpanel.functions.periods import in_year, year_from
from listpanel.session import work_path
from listpanel.sources.sinks import read_written, write_table
from listpanel.sources.tables import read_table

SCORE_EDITION = 2019
SHARES_SINCE = 2017
SHARES_MONTH = 10
SCORE_DIGITS = 9


def area_scores(deprivation: DataFrame, year: int = SCORE_EDITION) -> DataFrame:
    """Score, health score and quintile per 2011 area of the ``year`` edition."""
    rows = deprivation.where(in_year(F.col("Effective_Snapshot_Date"), year))
    return rows.select(
        "LSOA_CODE",
        F.col("IMD_Score").alias("IMD_SCORE"),
        F.col("Health_Deprivation_And_Disability_Score").alias("IMD_HEALTH"),
        decile_to_quintile(F.col("IMD_Decile")).alias("IMD_QUINTILE"),
    )


def crosswalk_weights(crosswalk: DataFrame) -> DataFrame:
    """Add ``WEIGHT`` to every crosswalk row (change codes compared exactly)."""
    merged = F.coalesce(F.col("CHGIND").isin("M", "X"), F.lit(False))
    kept = F.coalesce(F.col("CHGIND").isin("U", "S"), F.lit(False))
    counts = crosswalk.where(merged).groupBy(F.col("LSOA21CD").alias("_target")).agg(F.count(F.lit(1)).alias("_n"))
    joined = crosswalk.join(counts, crosswalk["LSOA21CD"] == counts["_target"], "left")
    weight = F.when(kept, F.lit(1.0)).otherwise(F.try_divide(F.lit(1.0), F.col("_n").cast("double")))
    return joined.select(*crosswalk.columns, weight.alias("WEIGHT"))


def rebased_sums(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """2011-area scores summed onto 2021 areas by weight (an unscored source adds 0)."""
    s = scores.select(F.col("LSOA_CODE").alias("_src"), "IMD_SCORE", "IMD_HEALTH")
    j = weights.join(s, weights["LSOA11CD"] == s["_src"], "left")
    zero = F.lit(0.0)
    moved = j.groupBy(F.col("LSOA21CD").alias("LSOA_CODE")).agg(
        F.coalesce(F.sum(F.col("IMD_SCORE") * F.col("WEIGHT")), zero).alias("IMD_SCORE"),
        F.coalesce(F.sum(F.col("IMD_HEALTH") * F.col("WEIGHT")), zero).alias("IMD_HEALTH"),
    )
    return moved.withColumn("LSOA_DATE", F.lit(2021))


def rebase_scores(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """2011-area scores summed onto 2021 areas by weight, with quintiles re-ranked."""
    ranked = ntile_rows(
        rebased_sums(scores, weights),
        [F.round("IMD_SCORE", SCORE_DIGITS).desc_nulls_last(), F.col("LSOA_CODE").asc()],
        5,
        "IMD_QUINTILE",
    )
    return ranked.select("LSOA_CODE", "IMD_SCORE", "IMD_HEALTH", "IMD_QUINTILE", "LSOA_DATE")


def _weights(spark, tables_dir):
    return crosswalk_weights(read_table(spark, tables_dir, "area_crosswalk"))


def _rebased(spark, tables_dir):
    return rebase_scores(area_scores(read_table(spark, tables_dir, "area_deprivation")), _weights(spark, tables_dir))


def area_deprivation_2019(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_scores(read_table(spark, tables_dir, "area_deprivation"))


def crosswalk_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosswalk_weights(read_table(spark, tables_dir, "area_crosswalk"))


def deprivation_rebased_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebased(spark, tables_dir)


def all_vintages(scores_2011: DataFrame, rebased_2021: DataFrame) -> DataFrame:
    """Append 2011-area and 2021-area scores by column name; 2011 rows have no ``LSOA_DATE``."""
    return scores_2011.unionByName(rebased_2021, allowMissingColumns=True).select(
        "LSOA_CODE", "IMD_SCORE", "IMD_HEALTH", "IMD_QUINTILE", F.col("LSOA_DATE").cast("int")
    )


def deprivation_all_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = area_scores(read_table(spark, tables_dir, "area_deprivation"))
    return all_vintages(scores, rebase_scores(scores, _weights(spark, tables_dir)))


def shares_of(catchment: DataFrame, since: int = SHARES_SINCE, month: int = SHARES_MONTH) -> DataFrame:
    """Each catchment row of ``month`` from ``since`` on, with its share of the practice-year total.

    The practice-year totals are a partial aggregation joined back, so the
    largest practice does not gather its rows into one task.
    """
    d = F.col("Effective_Snapshot_Date")
    rows = catchment.where(year_from(d, since) & (F.month(d) == month)).select(
        F.year(d).alias("YEAR"),
        F.col("GP_Practice_Code").alias("PRACTICE_CODE"),
        F.col("LSOA_Code").alias("LSOA_CODE"),
        F.col("Size").alias("GP_POP"),
    )
    totals = rows.groupBy(F.col("YEAR").alias("_y"), F.col("PRACTICE_CODE").alias("_p")).agg(
        F.coalesce(F.sum("GP_POP"), F.lit(0).cast("long")).alias("total_pat_in_practice")
    )
    j = rows.join(totals, (rows["YEAR"] == totals["_y"]) & (rows["PRACTICE_CODE"] == totals["_p"]), "inner")
    return j.select(
        "YEAR",
        "PRACTICE_CODE",
        "LSOA_CODE",
        "GP_POP",
        "total_pat_in_practice",
        F.try_divide(F.col("GP_POP").cast("double"), F.col("total_pat_in_practice").cast("double")).alias("pc"),
        F.lit(2021).alias("LSOA_DATE"),
    )


def catchment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares_of(read_table(spark, tables_dir, "practice_catchment"))


def area_patients(catchment: DataFrame, since: int = SHARES_SINCE, month: int = SHARES_MONTH) -> DataFrame:
    """Patients per practice, year and home area (``GP_POP``), from the snapshots that ``shares_of`` uses."""
    d = F.col("Effective_Snapshot_Date")
    rows = catchment.where(year_from(d, since) & (F.month(d) == month))
    return rows.groupBy(
        F.year(d).alias("YEAR"), F.col("GP_Practice_Code").alias("PRACTICE_CODE"), F.col("LSOA_Code").alias("LSOA_CODE")
    ).agg(F.sum("Size").alias("GP_POP"))


def attribute_scores(patients: DataFrame, rebased: DataFrame, population_bands: DataFrame) -> DataFrame:
    """Per practice and year, the area score weighted by share of patients times residents.

    ``patients`` holds ``YEAR, PRACTICE_CODE, LSOA_CODE, GP_POP``.  Scores and
    residents are joined into one small table of areas first, so the practice
    rows, the largest table here, are joined once.  A practice's total counts
    all its areas; practices without any scored area are left out, and one
    without patients has a null score.
    """
    residents = population_bands.groupBy(F.col("LSOA_CODE").alias("_a"), F.col("YEAR").alias("_y")).agg(
        F.sum("TOTAL_POP").cast("double").alias("_pop")
    )
    scores = rebased.where(F.col("LSOA_DATE") == 2021).select(F.col("LSOA_CODE").alias("_s"), "IMD_SCORE")
    areas = residents.join(scores, F.col("_a") == F.col("_s")).drop("_s")
    j = patients.select("YEAR", "PRACTICE_CODE", "LSOA_CODE", "GP_POP").join(
        areas, (F.col("LSOA_CODE") == F.col("_a")) & (F.col("YEAR") == F.col("_y")), "left"
    )
    w = F.col("GP_POP") * F.col("_pop")
    per = j.groupBy("YEAR", "PRACTICE_CODE").agg(
        F.sum(w * F.col("IMD_SCORE")).alias("_num"),
        F.sum(w).alias("_den"),
        F.coalesce(F.sum("GP_POP"), F.lit(0).cast("long")).alias("total_pat_in_practice"),
        F.count("_a").alias("_matched"),
    )
    return per.where("_matched > 0").select(
        "YEAR",
        "PRACTICE_CODE",
        F.try_divide(F.coalesce("_num", F.lit(0.0)), F.col("_den")).alias("IMD_SCORE"),
        F.coalesce(F.try_divide(F.col("_den"), F.col("total_pat_in_practice").cast("double")), F.lit(0.0)).alias("total_weighted_pop"),
        "total_pat_in_practice",
    )


def _practice_scores(spark, tables_dir):
    # Attribution uses only the rebased scores, not their area quintiles.
    rebased = rebased_sums(area_scores(read_table(spark, tables_dir, "area_deprivation")), _weights(spark, tables_dir))
    patients = area_patients(read_table(spark, tables_dir, "practice_catchment"))
    bands = population_by_band(read_table(spark, tables_dir, "area_population"))
    return attribute_scores(patients, rebased, bands)


def practice_deprivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _practice_scores(spark, tables_dir)


def practice_score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The practice scores, written as a table partitioned by ``YEAR`` and read back.

    Rankings and counts start from this table: the attribution joins run
    once, a lost executor re-reads written files instead of redoing them, and
    later readers of one year prune the others.
    """
    scores = _practice_scores(spark, tables_dir)
    path = work_path(spark, "practice_scores")
    write_table(scores, path, partition_by=["YEAR"])
    return read_written(spark, path, scores.schema)


def rank_by_score(scores: DataFrame, with_deciles: bool = False, materialized: bool = False) -> DataFrame:
    """Per year, most deprived first: running weight, its proportion, decile and quintile.

    The quintile cuts practices (not people) into five equal-count groups in
    order of the running proportion; rows with no proportion get none.  Pass
    ``materialized=True`` when ``scores`` is read from a written table.
    """
    order = [F.round("IMD_SCORE", SCORE_DIGITS).desc_nulls_last(), F.col("PRACTICE_CODE").asc()]
    ranked = rank_rows(
        scores, order, group=["YEAR"], weight="total_weighted_pop", cum_col="CUM_POP", total_col="_wt",
        materialized=materialized,
    )
    # One row per year: the largest running sum and the observed proportion range.
    top = ranked.groupBy(F.col("YEAR").alias("_yr")).agg(F.max("CUM_POP").alias("_max_cum"))
    ranked = ranked.join(F.broadcast(top), ranked["YEAR"].eqNullSafe(top["_yr"]), "left").drop("_yr")
    ranked = ranked.withColumn("PROP", F.try_divide(F.col("CUM_POP"), F.col("_max_cum")))
    counted = ranked.where(F.col("PROP").isNotNull()).groupBy(F.col("YEAR").alias("_yr")).agg(
        F.count(F.lit(1)).alias("_np"), F.min("PROP").alias("_lo"), F.max("PROP").alias("_hi")
    )
    ranked = ranked.join(F.broadcast(counted), ranked["YEAR"].eqNullSafe(counted["_yr"]), "left").drop("_yr")
    # Rows with a proportion come first in the order, so their rank among
    # counted rows is their rank in the year.
    quintile = F.when(F.col("PROP").isNotNull(), ntile_of(F.col("_rank"), F.col("_np"), 5))
    out = ranked.withColumn("IMD_QUINTILE", quintile)
    if with_deciles:
        out = out.withColumn("IMD_DECILE", equal_width_bin(F.col("PROP"), F.col("_lo"), F.col("_hi"), 10))
    return out.drop("_rank", "_n", "_wt", "_max_cum", "_np", "_lo", "_hi")


def practice_deprivation_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = rank_by_score(practice_score_table(spark, tables_dir), materialized=True)
    return ranked.select("YEAR", "PRACTICE_CODE", "IMD_SCORE", "IMD_QUINTILE", "total_weighted_pop", "total_pat_in_practice")


def practice_deprivation_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = rank_by_score(practice_score_table(spark, tables_dir), with_deciles=True, materialized=True)
    return ranked.select("YEAR", "PRACTICE_CODE", "IMD_SCORE", "CUM_POP", "PROP", "IMD_DECILE")


def patients_by_year(scores: DataFrame) -> DataFrame:
    return scores.groupBy("YEAR").agg(
        F.coalesce(F.sum("total_pat_in_practice"), F.lit(0).cast("long")).alias("TOTAL_PATIENTS")
    )


def patients_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients_by_year(practice_deprivation(spark, tables_dir))


def practices_by_quintile(ranked: DataFrame) -> DataFrame:
    return (
        ranked.groupBy("YEAR", "IMD_QUINTILE")
        .agg(F.count_distinct("PRACTICE_CODE").alias("N_PRACTICES"))
        .orderBy("YEAR", "IMD_QUINTILE")
    )


def practices_per_quintile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return practices_by_quintile(practice_deprivation_quintiles(spark, tables_dir))


FY_LABEL = "2023/24"


def older_share_quintiles(patients: DataFrame, label: str = FY_LABEL, min_age: int = 65) -> DataFrame:
    """Practices of one financial year in five equal-count groups by share aged ``min_age`` and over."""
    from listpanel.functions.ages import age_strict

    start_year = int(label.split("/")[0])
    start, end = dt.date(start_year, 4, 1), dt.date(start_year + 1, 3, 31)
    d = F.col("Effective_Snapshot_Date")
    rows = patients.where((d >= F.lit(start)) & (d <= F.lit(end)))
    older = F.coalesce(age_strict(F.col("Age")) >= min_age, F.lit(False))
    per = rows.groupBy(F.col("GP_Practice_Code").alias("PRACTICE_CODE")).agg(
        F.sum(F.when(older, F.col("Size")).otherwise(F.lit(0).cast("long"))).alias("_old"),
        F.sum("Size").alias("_all"),
    )
    per = per.select(
        "PRACTICE_CODE",
        F.try_divide(F.col("_old").cast("double") * F.lit(100.0), F.col("_all").cast("double")).alias("Pct_Over_65"),
    )
    ranked = ntile_rows(
        per,
        [F.col("Pct_Over_65").asc(), F.col("PRACTICE_CODE").asc()],
        5,
        "Over65_quintile",
        counted=F.col("Pct_Over_65").isNotNull(),
    )
    return ranked.select(
        "PRACTICE_CODE", F.lit(label).alias("Period"), F.lit(start_year).alias("YEAR"), "Pct_Over_65", "Over65_quintile"
    )


def over65_quintile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return older_share_quintiles(read_table(spark, tables_dir, "patient_list"))
