"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listpanel.sources.schemas import TABLES


class SchemaError(ValueError):
    """An input lacks a required column or holds it with an unusable type."""


def conform(df: DataFrame, schema: StructType, name: str = "input") -> DataFrame:
    """Check that ``df`` carries every column of ``schema`` and cast to its types.

    Column names are matched exactly (case-sensitive).  Columns whose type
    already matches are left alone so Parquet pushdown keeps working; others
    are cast.  Extra columns pass through after the declared ones.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{name} lacks required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if present[field.name] != field.dataType:
            c = c.cast(field.dataType).alias(field.name)
        cols.append(c)
    declared = {f.name for f in schema.fields}
    cols += [F.col(f"`{n}`") for n in df.columns if n not in declared]
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (``<tables_dir>/<name>.parquet``) and conform it."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    df = spark.read.parquet(table_path(tables_dir, name))
    return conform(df, TABLES[name], name)
