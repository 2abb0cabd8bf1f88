"""Headed comma-separated files read with a declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from listpanel.functions.text import stated_number
from listpanel.sources.tables import SchemaError, conform

MISSING_TEXT = "NA"


def repair_name(name: str) -> str:
    """Characters other than letters, digits and underscore become ``_``; case is kept."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def _headers(spark: SparkSession, path: str, options: dict) -> dict[str, tuple]:
    """The first line of every file that has one; no more of a file is read."""
    files = sorted(spark.read.schema("line string").csv(path).inputFiles())

    def header(file: str) -> tuple | None:
        lines = spark.read.options(**options).csv(file)
        first = lines.first() if lines.columns else None
        return first and tuple(first)

    with ThreadPoolExecutor(8) as pool:
        return {file: names for file, names in zip(files, pool.map(header, files)) if names}


def read_headed_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", printed_numbers: Sequence[str] = ()) -> DataFrame:
    """Read headed text files, repair the header names and conform to ``schema``.

    Columns are matched by each file's own header, whatever their order; a
    file that lacks one of the first file's columns fails.  The header is a
    file's first line; a later line with the same text is a row.  Empty fields and
    the text ``NA`` are missing; other values are kept as given, without
    trimming.  Quoted fields may hold separators, line breaks and doubled
    quotes.  Columns in ``printed_numbers`` are written for readers, with
    thousands separators; text that states no number is missing there.

    Files are read once, together with all others that have the same header.
    """
    options = {"sep": sep, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    headers = _headers(spark, path, options)
    if not headers:
        raise SchemaError(f"no file with a header in {path}")
    names = [n for n in next(iter(headers.values())) if n is not None]

    def value(column: str, name: str) -> Column:
        text = F.when(~F.col(column).isin(MISSING_TEXT, ""), F.col(column))
        return (stated_number(text) if repair_name(name) in printed_numbers else text).alias(repair_name(name))

    parts = []
    for header in dict.fromkeys(headers.values()):
        files = [file for file, found in headers.items() if found == header]
        lacking = [n for n in names if n not in header]
        if lacking:
            raise SchemaError(f"no column {', '.join(lacking)} in the header of {files[0]}")
        cells = StructType([StructField(f"c{i}", StringType()) for i in range(len(header))])
        lines = spark.read.options(**options, header=True, enforceSchema=True).schema(cells).csv(files)
        parts.append(lines.select(*[value(f"c{header.index(n)}", n) for n in names]))
    return conform(reduce(DataFrame.unionByName, parts), schema)
