"""Connected components of a link table, by repeatedly hanging nodes on smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpanel.session import pin


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest neighbour.

    Only a minimum per node is aggregated and joined back, so a node with very
    many neighbours is never gathered in one place.
    """
    if larger:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = near.join(lowest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of every linked node but the roots.

    ``links`` has columns ``a`` and ``b`` in any order.  Large and small stars
    alternate until nothing moves, which takes a number of rounds that grows
    with the logarithm of the longest chain.  Each round is checkpointed.
    """
    links = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        summed = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summed == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = summed
        links = pin(_stars(_stars(links, larger=True), larger=False))
