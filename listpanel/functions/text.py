"""Presentation text for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_comma(x: Column) -> Column:
    """Whole number with thousands separators; null stays null."""
    return F.when(x.isNotNull(), F.format_number(x, 0))


def format_percent(fraction: Column, decimals: int = 1) -> Column:
    """A fraction as percent text rounded half to even, e.g. ``-10.0%``; null stays null.

    Adding 0.0 after rounding turns a negative zero into ``0.0``.
    """
    scale = 10 ** (decimals + 2)
    pct = F.rint(fraction * F.lit(float(scale))) / F.lit(float(10 ** decimals)) + F.lit(0.0)
    return F.when(fraction.isNotNull(), F.format_string(f"%.{decimals}f%%", pct))


def plain_amount(x: Column) -> Column:
    """Amount with at most two decimals, no trailing zeros or bare point, no grouping."""
    return F.when(x.isNotNull(), F.call_function("format_number", x, F.lit("0.##")))


def range_label(prefix: str, number: Column, lo: Column, hi: Column) -> Column:
    """Label such as ``D1 (£90–£120.5)``."""
    return F.concat(
        F.lit(prefix), number.cast("string"), F.lit(" (£"), plain_amount(lo), F.lit("–£"), plain_amount(hi), F.lit(")")
    )


def leading_number(text: Column) -> Column:
    """First run of digits after a letter prefix, such as 10 from ``D10 (...)``."""
    return F.regexp_extract(text, r"^[^0-9]*([0-9]+)", 1).try_cast("int")


def stated_number(text: Column) -> Column:
    """The number that a printed figure states, such as -1234.5 for ``-1,234.5``; null if it states none."""
    printed = r"^\s*([+-]?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)?(\.[0-9]+|\.)?([eE][+-]?[0-9]+)?)\s*\z"
    value = F.regexp_replace(F.regexp_extract(text, printed, 1), ",", "").try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)
