"""Period keys and date predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("monthly", "yearly", "financial")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def financial_year(d: Column) -> Column:
    """April-to-March label: 2024-03-31 gives ``2023/24``, 2024-04-01 gives ``2024/25``."""
    start = F.year(F.add_months(d, -3))
    return F.concat(start.cast("string"), F.lit("/"), F.right((start + 1).cast("string"), F.lit(2)))


def period_key(d: Column, period: str) -> Column:
    """Grouping key of a snapshot date: the date, its calendar year or financial year."""
    if period == "monthly":
        return d
    if period == "yearly":
        return F.year(d)
    if period == "financial":
        return financial_year(d)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def date_between(d: Column, start=None, end=None) -> Column | None:
    """Inclusive, optional bounds as typed date literals, so the scan can prune on them."""
    cond = None
    if start is not None:
        cond = d >= F.lit(as_date(start))
    if end is not None:
        upper = d <= F.lit(as_date(end))
        cond = upper if cond is None else cond & upper
    return cond


def year_from(d: Column, year: int) -> Column:
    """``year(d) >= year`` written as a date range so it reaches the scan."""
    return d >= F.lit(dt.date(year, 1, 1))


def in_year(d: Column, year: int) -> Column:
    """``year(d) == year`` as a half-open date range."""
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def month_label(d: Column) -> Column:
    """English month and year, such as ``Oct 2025``."""
    return F.date_format(d, "MMM yyyy")
