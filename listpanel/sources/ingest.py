"""Loading raw files into validated tables partitioned by snapshot date.

Rows that break a rule are quarantined with the first rule they break; valid
rows are written unchanged (text byte for byte, repeated rows kept, extra
columns passed through).  Both come from one pass over the input.

Every delivery has an id and is a partition of its own.  Loading it again, after
a stop or with corrected rows, replaces that partition alone: rows that other
deliveries brought for the same dates stay, and none is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listpanel.sources.schemas import PATIENT_LIST, PRACTICE_CATCHMENT
from listpanel.sources.sinks import read_deliveries, write_delivery
from listpanel.sources.tables import conform

PARTITION = "Effective_Snapshot_Date"
VALID, REASON = "_valid", "_reason"

Rule = tuple[str, Column]


def not_null_rules(columns: Sequence[str]) -> list[Rule]:
    return [(f"missing {c}", F.col(c).isNull()) for c in columns]


def _age_ok(age: Column) -> Column:
    digits = age.rlike(r"^[0-9]+\z")
    value = age.try_cast("int")
    return age.isNull() | (age == F.lit("95+")) | (digits & value.between(0, 94))


def patient_rules() -> list[Rule]:
    """Rules of the patient list: (reason, test that marks a row invalid)."""
    return not_null_rules(["GP_Practice_Code", "Effective_Snapshot_Date", "SEX", "Size"]) + [
        ("negative Size", F.col("Size") < 0),
        ("unreadable Age", ~F.coalesce(_age_ok(F.col("Age")), F.lit(False))),
    ]


def catchment_rules() -> list[Rule]:
    """Rules of the catchment table: every column present and a size of 0 or more."""
    return not_null_rules(["GP_Practice_Code", "LSOA_Code", "Sex", "Effective_Snapshot_Date", "Size", "Load_Ts"]) + [
        ("negative Size", F.col("Size") < 0)
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Reason of the first broken rule, or null for a valid row."""
    expr = None
    for reason, broken in rules:
        test = F.coalesce(broken, F.lit(False))
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr


def ingest(raw: DataFrame, schema: StructType, rules: Sequence[Rule], path: str, delivery: str, partition: str = PARTITION) -> None:
    """Validate ``raw`` against ``schema`` and ``rules`` and publish it in the table at ``path`` as ``delivery``."""
    checked = conform(raw, schema).withColumn(REASON, first_failure(rules)).withColumn(VALID, F.col(REASON).isNull())
    write_delivery(checked, path, delivery, [VALID, partition])


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The valid rows: declared columns in their order and types, then extra ones."""
    rows = read_deliveries(spark, path)
    return conform(rows.where(F.col(VALID).cast("boolean")).drop(VALID, REASON), schema)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The invalid rows with a ``reason``."""
    return read_deliveries(spark, path).where(~F.col(VALID).cast("boolean")).drop(VALID).withColumnRenamed(REASON, "reason")


def ingest_patient_list(raw: DataFrame, path: str, delivery: str) -> None:
    ingest(raw, PATIENT_LIST, patient_rules(), path, delivery)


def ingest_catchment(raw: DataFrame, path: str, delivery: str) -> None:
    ingest(raw, PRACTICE_CATCHMENT, catchment_rules(), path, delivery)
