"""Practices most like each other, as peers to judge a practice's list change against."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.functions.ages import age_strict
from listpanel.operators.nearest import nearest_rows
from listpanel.plans.attribution import practice_score_table
from listpanel.plans.panel import ENTITY
from listpanel.session import pin
from listpanel.sources.tables import read_table

PEERS = 5
MEASURES = ["size", "older", "score"]


def practice_measures(patients: DataFrame, scores: DataFrame, at: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Per practice: logarithm of its list size, share aged 65 and over, and deprivation score, each in standard deviations.

    A measure that all practices share becomes 0 and so decides nothing.
    """
    older = F.coalesce(age_strict(F.col("Age")) >= 65, F.lit(False))
    sizes = patients.where(F.col("Effective_Snapshot_Date") == F.lit(at)).groupBy(ENTITY).agg(
        F.sum("Size").alias("total"), F.sum(F.when(older, F.col("Size")).otherwise(0)).alias("old")
    )
    known = scores.where("IMD_SCORE is not null").select(F.col("PRACTICE_CODE").alias("_code"), F.col("IMD_SCORE").alias("score"))
    rows = sizes.where("total > 0").join(known, F.col(ENTITY) == F.col("_code"))
    rows = pin(rows.select(ENTITY, F.log("total").alias("size"), (F.col("old") / F.col("total")).alias("older"), "score"))
    spread = rows.agg(*[F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(f"_{m}") for m in MEASURES])
    # One row of spreads, so this is no cross join of any size.
    return rows.join(F.broadcast(spread)).select(ENTITY, *[F.coalesce(F.col(m) / F.col(f"_{m}"), F.lit(0.0)).alias(m) for m in MEASURES])


def matched_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = practice_score_table(spark, tables_dir)
    latest = scores.where(F.col("YEAR") == scores.select(F.max("YEAR")).scalar())
    return nearest_rows(practice_measures(read_table(spark, tables_dir, "patient_list"), latest), ENTITY, MEASURES, PEERS)
