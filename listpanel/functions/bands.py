"""Category expressions: size bands, quintiles, boundary vintages, board names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-inclusive list-size bands and the label for anything larger or missing.
SIZE_BANDS = [
    (5000, "0-5,000"),
    (10000, "5,001-10,000"),
    (15000, "10,001-15,000"),
    (20000, "15,001-20,000"),
]
SIZE_BAND_TOP = "20,000+"


def size_band(size: Column, bands=SIZE_BANDS, top: str = SIZE_BAND_TOP) -> Column:
    expr = None
    for edge, label in bands:
        expr = F.when(size <= edge, F.lit(label)) if expr is None else expr.when(size <= edge, F.lit(label))
    return expr.otherwise(F.lit(top))


def decile_to_quintile(decile: Column) -> Column:
    """Deciles 1-2 give 1, ..., 9-10 give 5; anything else is null."""
    return F.when(decile.between(1, 10), F.ceil(decile / F.lit(2)).cast("int"))


def boundary_vintage(year: Column, last_2011_year: int = 2020) -> Column:
    """2011 boundaries up to ``last_2011_year``, 2021 after; null for a null year."""
    return F.when(year <= last_2011_year, F.lit(2011)).when(year > last_2011_year, F.lit(2021))


def board_name(name: Column, marker: str = "ICB") -> Column:
    """Keep text up to and including the first ``marker``; sub-boards group under their board."""
    return F.regexp_replace(name, f"(?s){marker}.*$", marker)
