"""Publishing result tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` to ``path`` (Parquet by default, or ``csv`` with a header).

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced, atomically at job commit, so a rerun after a stop converges
    to the same table.  Rows are first gathered by partition, with large
    partitions split, so the number of files follows the amount of data.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(f"`{c}`") for c in partition_by])
    writer = df.write.mode("overwrite")
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_delivery(df: DataFrame, path: str, delivery: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as the partition ``_delivery=<delivery>`` of the table at ``path``, replacing that partition alone.

    A write that stops leaves the partition with its old rows or none until it is run again.
    """
    write_table(df, posixpath.join(path, f"_delivery={quote(delivery, safe='')}"), partition_by=partition_by)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all deliveries under ``path``."""
    return spark.read.parquet(path).drop("_delivery")


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table`` with ``schema``'s column order and types.

    Partition columns come back after the others and with an inferred type,
    so every column is selected in order and cast back.
    """
    table = spark.read.parquet(path)
    return table.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
