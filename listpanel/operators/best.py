"""One best row per key, chosen by an explicit order, as a partial aggregation.

``min`` over a struct of (sort key, row) is combined map-side, so a key that
holds a large share of the rows costs one small partial result per task
instead of one task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType


def key_part(df: DataFrame, name: str, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """Struct fields that sort ascending exactly like ``name`` in the given direction."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    flag = c.isNull() if nulls_last else c.isNotNull()
    if not descending:
        return [flag, c]
    if isinstance(dtype, NumericType):
        value = -c
    elif isinstance(dtype, DateType):
        value = -F.unix_date(c)
    elif isinstance(dtype, TimestampType):
        value = -F.unix_micros(c)
    elif isinstance(dtype, TimestampNTZType):
        # Read field by field: a cast would go through the session's zone and its clock changes.
        seconds = (F.unix_date(c.cast("date")) * 24 + F.hour(c)) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)
        value = -seconds
    else:
        raise TypeError(f"descending order on {name} ({dtype.simpleString()}) is not supported")
    return [flag, value]


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool]],
    nulls_last: bool = True,
) -> DataFrame:
    """Keep, for each ``keys`` value (nulls form one group), the first row in ``order``.

    ``order`` lists ``(column, descending)`` pairs; missing values sort last.
    Remaining ties are settled by the other columns in ascending order, so the
    result never depends on partitioning.
    """
    fields: list[Column] = []
    for i, (name, desc) in enumerate(order):
        for j, part in enumerate(key_part(df, name, desc, nulls_last)):
            fields.append(part.alias(f"k{i}_{j}"))
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in payload]).alias("row")
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields, row)).alias("_best"))
    return best.select(*keys, *[F.col("_best.row").getField(c).alias(c) for c in payload]).select(*df.columns)
