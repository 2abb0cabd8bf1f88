"""Join each row to the latest fact known at its date, in one ordered pass per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_known(rows: DataFrame, facts: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """``rows`` with the columns of the ``facts`` row of the same ``key`` that has the latest ``since`` up to ``at``, that day included.

    ``facts`` holds one row per key and ``since``.  Both tables go through one
    shuffle on the key, and no row is repeated, as it would be in a join on a
    range of dates.  Rows without a known fact get nulls, and so do null keys.
    A key's rows and facts are read in order by one task, so reduce them to a
    row per key and date first.
    """
    kept = [c for c in facts.columns if c != key]
    nothing = F.lit(None)
    asks = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    knows = facts.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(*kept).alias("_fact"))
    both = asks.withColumn("_fact", nothing.cast(knows.schema["_fact"].dataType)).unionByName(knows.withColumn("_row", nothing.cast(asks.schema["_row"].dataType)))
    # The default frame takes in all rows of the same date.
    latest = F.last("_fact", ignorenulls=True).over(Window.partitionBy("_key").orderBy("_at"))
    known = both.withColumn("_fact", latest).where(F.col("_row").isNotNull())
    return known.select("_row.*", *[F.col("_fact").getField(c).alias(c) for c in kept])
