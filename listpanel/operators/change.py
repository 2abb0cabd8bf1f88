"""Start-to-end change of a long trend table between two dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpanel.functions.periods import as_date

DEFAULT_START = "2025-10-01"
DEFAULT_END = "2026-06-01"


def two_period_change(
    trend: DataFrame,
    segment: str,
    period: str = "Period",
    value: str = "Total_Patients",
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """One row per segment seen at either date: start, end, change and fractional change.

    Values are summed at each date with conditional sums in one aggregation
    (no pivot, so one shuffle).  A date where the segment is absent gives a
    null value; the change is null unless both are present, and the
    fraction is null when the start is 0.
    """
    s, e = as_date(start), as_date(end)
    p, v = F.col(period), F.col(value)
    both = trend.where(p.isin(F.lit(s), F.lit(e)))
    out = both.groupBy(segment).agg(
        F.sum(F.when(p == F.lit(s), v)).alias("start_value"),
        F.sum(F.when(p == F.lit(e), v)).alias("end_value"),
    )
    change = F.col("end_value") - F.col("start_value")
    return out.select(
        segment,
        "start_value",
        "end_value",
        change.alias("number_change"),
        F.try_divide(change.cast("double"), F.col("start_value").cast("double")).alias("pct_change"),
    )
