"""The rows most like each other row, exactly, by distance over a few measures.

Rows are cut into cells of about equal size, one measure after the other.  The
nearest rows of its own cell bound how far a row has to look, and it visits only
the cells that come within that distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpanel.session import pin

CELL_ROWS = 64


def _slice(value: Column, cuts: Column) -> Column:
    """How many of the ascending ``cuts`` lie below ``value``."""
    return F.size(F.filter(cuts, lambda c: c < value))


def _cells(points: DataFrame, axes: Sequence[str], slices: int) -> DataFrame:
    """Points with a cell number, from equal-count slices of each axis within those of the axes before it."""
    shares = F.array(*[F.lit(k / slices) for k in range(1, slices)]).cast("array<double>")
    out = points.withColumn("cell", F.lit(0))
    for axis in axes:
        # Cuts may be rough: they decide how even the cells are, not what is found.
        cuts = out.groupBy(F.col("cell").alias("_cell")).agg((F.percentile_approx(axis, shares) if slices > 1 else F.array().cast("array<double>")).alias("_cuts"))
        out = out.join(cuts, F.col("cell") == F.col("_cell")).withColumn("cell", F.col("cell") * slices + _slice(F.col(axis), F.col("_cuts"))).drop("_cell", "_cuts")
    return out


def nearest_rows(df: DataFrame, code: str, axes: Sequence[str], k: int, digits: int = 9) -> DataFrame:
    """``code``, ``match_rank`` from 1, ``match_code`` and ``distance`` of each row's ``k`` nearest others.

    Distances are Euclidean and rounded to ``digits``; ties go to the smaller
    code.  Codes are unique, and no measure is null.  Rows with equal measures
    share one place, of which only the ``k + 1`` smallest codes can be an answer,
    so any number of equal rows adds little.
    """
    rows = pin(df.select(F.col(code).alias("code"), *axes))
    place = Window.partitionBy(*axes).orderBy("code")
    answers = rows.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= k + 1)
    places = answers.groupBy(*axes).agg(F.collect_list("code").alias("codes"))
    slices = max(1, math.ceil((places.count() / CELL_ROWS) ** (1 / len(axes))))
    points = pin(_cells(places, axes, slices).withColumn("place", F.monotonically_increasing_id()))
    there = points.select(F.col("cell").alias("_cell"), "codes", *[F.col(a).alias(f"_{a}") for a in axes])

    def ranked(pairs: DataFrame) -> DataFrame:
        """The best ``k + 1`` answers of every place, itself among them."""
        gap = F.sqrt(sum((F.col(a) - F.col(f"_{a}")) ** 2 for a in axes))
        found = pairs.select("place", F.round(gap, digits).alias("distance"), F.explode("codes").alias("match_code"))
        order = F.row_number().over(Window.partitionBy("place").orderBy("distance", "match_code"))
        return found.withColumn("_n", order).where(F.col("_n") <= k + 1)

    here = points.select("place", "cell", *axes)
    own = ranked(here.join(there, F.col("cell") == F.col("_cell")))
    reach = own.groupBy("place").agg(F.when(F.count(F.lit(1)) > k, F.max("distance") + 2 * 10.0**-digits).otherwise(float("inf")).alias("reach"))
    boxes = points.groupBy(F.col("cell").alias("_cell")).agg(*[f(a).alias(f"{n}_{a}") for a in axes for n, f in (("low", F.min), ("high", F.max))])
    # Cells whose first number is the same form a slab; a place is sent to the slabs in reach, then to their cells.
    per_slab = slices ** (len(axes) - 1)
    slabs = boxes.groupBy(F.floor(F.col("_cell") / per_slab).alias("slab")).agg(F.min(f"low_{axes[0]}").alias("low"), F.max(f"high_{axes[0]}").alias("high"))
    edges = slabs.agg(F.array_sort(F.collect_list(F.struct("low", "high", "slab"))).alias("slabs"))
    seeking = here.join(reach, "place").join(F.broadcast(edges))
    x = F.col(axes[0])
    in_reach = F.filter("slabs", lambda s: (s["low"] <= x + F.col("reach")) & (s["high"] >= x - F.col("reach")))
    seeking = seeking.select("place", *axes, "reach", F.explode(in_reach).alias("s")).select("place", *axes, "reach", F.col("s.slab").alias("slab"))
    boxes = boxes.withColumn("_slab", F.floor(F.col("_cell") / per_slab))
    outside = sum(F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) ** 2 for a in axes)
    visits = seeking.join(boxes, F.col("slab") == F.col("_slab")).where(F.sqrt(outside) <= F.col("reach")).select("place", *axes, F.col("_cell").alias("visited"))
    best = ranked(visits.join(there, F.col("visited") == F.col("_cell"))).drop("_n")
    members = rows.join(points.select("place", *[F.col(a).alias(f"_{a}") for a in axes]), [F.col(a) == F.col(f"_{a}") for a in axes]).select("code", "place")
    matches = members.join(best, "place").where("code != match_code")
    rank = F.row_number().over(Window.partitionBy("code").orderBy("distance", "match_code"))
    return matches.withColumn("match_rank", rank).where(F.col("match_rank") <= k).select(F.col("code").alias(code), "match_rank", "match_code", "distance")
