"""Exact ranks, running sums and equal-count buckets without a single-task window.

A window with no partition (or a few large partitions such as years) sorts
the whole input in one task.  ``rank_rows`` instead sorts globally with a
range-partitioned ``orderBy`` on a total order, numbers rows inside each
sorted partition, and adds the counts (and weight sums) of the partitions
before it.  The per-partition table holds one row per sorted partition and
group, so it is small; the runtime planner decides how to join it.  Equal values of the leading sort key
still spread over many partitions because the order includes a unique
tie-breaker, so a hot value cannot land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpanel.session import pin

_IDX_BITS = 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    weight: str | None = None,
    counted: Column | None = None,
    rank_col: str = "_rank",
    size_col: str = "_n",
    cum_col: str = "_cum",
    total_col: str = "_wtotal",
    materialized: bool = False,
) -> DataFrame:
    """Add each row's 1-based position within its group, and the group size.

    ``order`` must be a total order (end it with a unique key) of sort
    expressions such as ``F.col("x").desc_nulls_last()``.  ``group`` names
    columns whose distinct values are few (years, not entities).  With
    ``weight``, also add the running sum of that column in order and the
    group's total.  Rows where ``counted`` is false are neither ranked nor
    counted and get nulls.  Pass ``materialized=True`` when ``df`` is read
    straight from a written table; other inputs are pinned first, because
    sampling the sort order and sorting would compute them twice.
    """
    gcols = list(group)
    work = df
    if counted is not None:
        work = work.withColumn("_counted", F.coalesce(counted, F.lit(False)))
        gcols = gcols + ["_counted"]
    if not materialized:
        work = pin(work)
    out = _rank(work, order, gcols, weight, rank_col, size_col, cum_col, total_col)
    if counted is not None:
        produced = [rank_col, size_col] + ([cum_col, total_col] if weight is not None else [])
        out = out.select(
            *[c for c in out.columns if c not in produced and c != "_counted"],
            *[F.when(F.col("_counted"), F.col(c)).alias(c) for c in produced],
        )
    return out


def _rank(work, order, gcols, weight, rank_col, size_col, cum_col, total_col):
    keys = [F.col(g).asc_nulls_last() for g in gcols] + list(order)
    mask = (1 << _IDX_BITS) - 1
    s = pin(work.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id()))
    s = s.withColumn("_part", F.shiftright("_mid", _IDX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(mask))
    )

    aggs = [F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_first")]
    if weight is not None:
        aggs.append(F.sum(weight).alias("_wsum"))
    stats = s.groupBy("_part", *gcols).agg(*aggs)
    before = Window.partitionBy(*gcols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*gcols)
    cols = [
        F.col("_part"),
        *[F.col(g) for g in gcols],
        F.col("_first"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(whole).alias(size_col),
    ]
    if weight is not None:
        cols += [
            F.sum("_wsum").over(before).alias("_wbefore"),
            F.sum("_wsum").over(whole).alias(total_col),
        ]
    stats = stats.select(*cols)

    joined = s.join(stats, _null_safe_on(s, stats, ["_part", *gcols]), "inner")
    joined = joined.select(s["*"], *[stats[c] for c in stats.columns if c not in ("_part", *gcols)])
    out = joined.withColumn(rank_col, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("long"))
    if weight is not None:
        running = Window.partitionBy("_part", *gcols).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(
            cum_col,
            F.when(
                F.col("_wbefore").isNull(), F.sum(weight).over(running)
            ).otherwise(F.col("_wbefore") + F.coalesce(F.sum(weight).over(running), F.lit(0.0))),
        )
    drop = ["_mid", "_part", "_idx", "_first", "_before", "_wbefore"]
    return out.drop(*[c for c in drop if c in out.columns])


def ntile_of(rank: Column, n: Column, buckets: int) -> Column:
    """Spark's ``ntile`` from a 1-based rank among ``n`` rows: larger buckets first."""
    q = F.floor(n / F.lit(buckets))
    m = n - q * F.lit(buckets)
    b = m * (q + 1)
    first = F.ceil(rank / (q + 1))
    rest = m + F.ceil((rank - b) / q)
    return F.when(rank.isNull() | n.isNull(), F.lit(None)).when(rank <= b, first).otherwise(rest).cast("int")


def ntile_rows(
    df: DataFrame,
    order: Sequence[Column],
    buckets: int,
    out_col: str,
    group: Sequence[str] = (),
    counted: Column | None = None,
) -> DataFrame:
    """Equal-count buckets 1..``buckets`` in ``order``; the first ``N mod buckets`` are one larger."""
    ranked = rank_rows(df, order, group=group, counted=counted)
    return ranked.withColumn(out_col, ntile_of(F.col("_rank"), F.col("_n"), buckets)).drop("_rank", "_n")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Right-closed equal-width bin of ``x`` over ``[lo, hi]``, raised to 1 at ``lo``.

    A range of zero width gives the middle bin ``ceil(bins / 2)``.
    """
    # Rounded, so that noise in the last digits of a sum cannot lift a value over an edge.
    raw = F.ceil(F.round(F.lit(float(bins)) * (x - lo) / (hi - lo), 9))
    clamped = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    return (
        F.when(x.isNull() | lo.isNull() | hi.isNull(), F.lit(None))
        .when(hi == lo, F.lit((bins + 1) // 2))
        .otherwise(clamped)
        .cast("int")
    )


def position_by(df: DataFrame, order: Sequence[Column], out_col: str = "position") -> DataFrame:
    """Number rows from 1 in a total ``order``, however many there are."""
    return rank_rows(df, order, rank_col=out_col).drop("_n").withColumn(out_col, F.col(out_col).cast("int"))


def report_position(df: DataFrame, order: Sequence[Column], out_col: str = "position") -> DataFrame:
    """Number the rows of a report table, which has one row per band, region or board and so fits one task."""
    return df.withColumn(out_col, F.row_number().over(Window.orderBy(*order)))
