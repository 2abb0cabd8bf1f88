"""Jobs that load inputs into published tables and publish the whole report."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.functions.periods import as_date
from listpanel.plans import panel as P
from listpanel.plans import reports as R
from listpanel.plans.demographics import NATIONAL_START, period_stats
from listpanel.session import work_path
from listpanel.sources.ingest import ingest_catchment, ingest_patient_list, read_published
from listpanel.sources.schemas import PATIENT_LIST, PRACTICE_CATCHMENT
from listpanel.sources.sinks import read_written, write_table
from listpanel.sources.tables import read_table


def load_patient_list(spark: SparkSession, tables_dir: str, out_dir: str, delivery: str = "patient_list") -> DataFrame:
    """Load the patient list as one delivery into the table at ``out_dir`` and return its valid rows.

    With the same ``out_dir`` and ``delivery``, a load that was stopped or corrected replaces itself.
    """
    ingest_patient_list(read_table(spark, tables_dir, "patient_list"), out_dir, delivery)
    return read_published(spark, out_dir, PATIENT_LIST)


def load_catchment(spark: SparkSession, tables_dir: str, out_dir: str, delivery: str = "practice_catchment") -> DataFrame:
    """Load the catchment as one delivery, like ``load_patient_list``."""
    ingest_catchment(read_table(spark, tables_dir, "practice_catchment"), out_dir, delivery)
    return read_published(spark, out_dir, PRACTICE_CATCHMENT)


def patient_list_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_patient_list(spark, tables_dir, work_path(spark, "patient_list_ingest"))


def catchment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_catchment(spark, tables_dir, work_path(spark, "catchment_ingest"))


def publish_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the panel, its cohorts, every breakdown and the national series under ``out_dir``.

    The enriched practice-month panel is written first (to the shared
    folder), so the patient list is aggregated once; the cohorts are cut from
    that small table.  The panel with every segment column is then written
    once and each breakdown is aggregated from it.  Returns one row per
    written table with its row count.
    """
    base_path = work_path(spark, "report_base")
    base = P.payment_panel(spark, tables_dir)
    write_table(base, base_path, partition_by=["Period"])
    panel_path = posixpath.join(out_dir, "panel")
    report = R.with_cohorts(read_written(spark, base_path, base.schema))
    write_table(report, panel_path, partition_by=["Period"])
    panel = read_written(spark, panel_path, report.schema)
    tables: dict[str, DataFrame] = {}
    ordered = {"Size_Band": R.by_text, "Region": R.by_signed_change, "ICB_Name": R.by_signed_change,
               "Decile_Label": lambda df, by: R.by_decile(df, by)}
    names = {"Size_Band": "size_band", "Contract_Type": "contract", "Dispensing_Practice": "dispensing",
             "Practice_Rurality": "rurality", "Region": "region", "ICB_Name": "board", "Decile_Label": "payment_decile"}
    for segment, name in names.items():
        trend = R.trend(panel, segment)
        tables[f"{name}_trend"] = trend
        change = R.change(trend, segment)
        tables[f"{name}_change"] = ordered[segment](change, segment) if segment in ordered else change
    tables["practice_change"] = R.practice_size_change(panel)
    tables["total_from_practices"] = R.practices_total(panel)
    overall = period_stats(read_table(spark, tables_dir, "patient_list"), "monthly", "overall", start=NATIONAL_START)
    overall_path = posixpath.join(out_dir, "overall_monthly_stats")
    write_table(overall, overall_path)
    overall = read_written(spark, overall_path, overall.schema)
    tables["month_on_month"] = R.month_on_month_change(overall)
    tables["gender_trend"] = R.gender_series(overall).where(F.col("Period") >= F.lit(as_date(R.PANEL_START)))
    tables["gender_change"] = R.change(R.gender_series(overall), "Gender", value="Count")
    tables["age_group_trend"] = R.age_series(overall)
    age_change = R.change(R.age_series(overall), "Age_Group", value="Count")
    tables["age_group_change"] = age_change.withColumn("position", R.age_order(F.col("Age_Group")))
    # The report's displayed tables: every change table and the national series as text.
    labels = {**{f"{n}_change": s for s, n in names.items()}, "gender_change": "Gender", "age_group_change": "Age_Group"}
    for name, segment in labels.items():
        tables[f"{name}_table"] = R.format_change_table(tables[name], segment)
    tables["month_on_month_table"] = R.format_month_on_month(tables["month_on_month"])
    counts = [spark.read.parquet(panel_path).groupBy().count().select(F.lit("panel").alias("table"), "count"),
              overall.groupBy().count().select(F.lit("overall_monthly_stats").alias("table"), "count")]
    for name, df in tables.items():
        path = posixpath.join(out_dir, name)
        write_table(df, path)
        counts.append(spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table"), "count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table", F.col("count").alias("rows"), F.lit(out_dir).alias("path"))


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_report(spark, tables_dir, work_path(spark, "report_tables"))
