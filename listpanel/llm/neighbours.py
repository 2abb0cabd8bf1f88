"""Approximate nearest neighbours of vectors, found in directed graphs.

Vectors are dealt to shards by hash.  In each shard a graph links every vector
to others near it: greedy searches in the graph built so far propose
neighbours, and pruning drops those that a kept neighbour leads to anyway,
which leaves edges in diverse directions.  A query walks each shard's graph
along a beam of the nearest vectors seen, and the best of all shards are its
neighbours.

Equal vectors are one node.  A node carries just the smallest of its ids that
an answer can hold, so any number of copies costs no more than a few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.llm.vector_codes import usable
from listpanel.session import pin
from listpanel.sources.tables import table_path

NEIGHBOURS = 10
#: Edges of a node after pruning; it may collect up to twice as many before it is pruned again.
EDGES = 32
#: New nodes that a node keeps an edge to whatever else is near it.
CHILDREN = 4
#: An edge is dropped if a kept neighbour is nearer to its end by this factor.
RELAXED = 1.2
BUILD_BEAM, QUERY_BEAM = 32, 192
#: Walks start at the nearest of so many random nodes, so that clusters far from all others are reached.
STARTS = 64
#: Nodes left in one step of a walk.
WIDTH = 2
#: Queries that walk side by side; each notes what it has seen, a byte a node.
BLOCK = 512
#: A shard's vectors and edges take some 400 bytes a row at 64 dimensions.
MOST_SHARD_ROWS = 1 << 18


def shard_count(rows: int) -> int:
    """Shards for a table: their size grows with the root of the table's, so that neither building nor asking them dominates."""
    return max(1, math.ceil(rows / min(MOST_SHARD_ROWS, 32 * math.sqrt(rows or 1))))


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance from each row of ``points`` to each of its row in ``others``."""
    gap = others - points[:, None]
    return np.einsum("bmd,bmd->bm", gap, gap)


class Graph:
    """Links between the rows of a matrix in random order; searches start at the first ``STARTS``."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.edges = np.full((len(vectors), 2 * EDGES + CHILDREN), -1, np.int32)
        self.degree = np.zeros(len(vectors), np.int64)
        self.size, step = 0, 32
        while self.size < len(vectors):
            to = min(self.size + step, len(vectors))
            self._add(np.arange(self.size, to))
            self.size, step = to, min(2 * step, BLOCK)

    def _add(self, nodes: np.ndarray) -> None:
        found = self.search(self.vectors[nodes], BUILD_BEAM)
        # Nodes added together can't find each other in the graph yet; the first few blocks are small.
        if nodes[0] < BLOCK:
            near = np.broadcast_to(nodes, (len(nodes), len(nodes)))
            found = np.concatenate([found, np.where(near == nodes[:, None], -1, near)], 1)
        self._adopt(nodes, found)
        self._link(nodes, found)
        start = np.repeat(nodes, EDGES)
        end = self.edges[nodes, :EDGES].ravel()
        start, end = start[end >= 0], end[end >= 0]
        order = np.argsort(end, kind="stable")
        start, end = start[order], end[order]
        targets, first, count = np.unique(end, return_index=True, return_counts=True)
        step = np.arange(len(end)) - np.repeat(first, count)
        place = self.degree[end] + step
        full = np.isin(end, targets[self.degree[targets] + count > 2 * EDGES])
        self.edges[end[~full], place[~full]] = start[~full]
        kept = ~np.isin(targets, end[full])
        self.degree[targets[kept]] += count[kept]
        crowded = targets[~kept]
        for at in range(0, len(crowded), BLOCK):
            block = crowded[at : at + BLOCK]
            row = np.searchsorted(block, end)
            mine = full & (row < len(block)) & (block[np.minimum(row, len(block) - 1)] == end)
            more = np.full((len(block), int(step[mine].max()) + 1), -1, np.int64)
            more[row[mine], step[mine]] = start[mine]
            self._link(block, np.concatenate([self.edges[block, : 2 * EDGES], more], 1))

    def _adopt(self, nodes: np.ndarray, found: np.ndarray) -> None:
        """Have the nearest node with room keep an edge to each new one for good, so that no cluster is cut off."""
        for k in range(found.shape[1]):
            parents, first = np.unique(found[:, k], return_index=True)
            room = (self.edges[parents, 2 * EDGES :] < 0) & (parents[:, None] >= 0)
            free = room.any(1)
            self.edges[parents[free], 2 * EDGES + room[free].argmax(1)] = nodes[first[free]]
            left = np.ones(len(nodes), dtype=bool)
            left[first[free]] = False
            nodes, found = nodes[left], found[left]
            if not len(nodes):
                break

    def _link(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Give nodes the diverse ones of their candidates (-1: none) as neighbours."""
        points = self.vectors[nodes]
        away = np.where(candidates < 0, np.inf, _distances(points, self.vectors[candidates]))
        most = min(candidates.shape[1], 3 * EDGES)
        nearest = np.argsort(away, 1, kind="stable")[:, :most]
        rows = np.arange(len(nodes))
        candidates, away = np.take_along_axis(candidates, nearest, 1), np.take_along_axis(away, nearest, 1)
        those = self.vectors[candidates]
        squares = np.einsum("bmd,bmd->bm", those, those)
        between = squares[:, :, None] + squares[:, None] - 2 * those @ those.transpose(0, 2, 1)
        self.edges[nodes, : 2 * EDGES] = -1
        self.degree[nodes] = 0
        open_ = np.isfinite(away)
        for k in range(EDGES):
            pick = open_.argmax(1)
            some = open_[rows, pick]
            if not some.any():
                break
            self.edges[nodes[some], k] = candidates[rows, pick][some]
            self.degree[nodes[some]] += 1
            open_ &= RELAXED**2 * between[rows, pick] > away
            open_[rows, pick] = False

    def search(self, queries: np.ndarray, beam: int = QUERY_BEAM) -> np.ndarray:
        """The ``beam`` nearest nodes that greedy walks come to, nearest first, -1 where there are fewer."""
        n = len(queries)
        first = self.vectors[: min(self.size, STARTS)]
        gaps = np.full((n, max(beam, len(first))), np.inf, np.float32)
        for k, node in enumerate(first):
            gaps[:, k] = ((queries - node) ** 2).sum(1)
        ids = np.argsort(gaps, 1)[:, :beam].astype(np.int32)
        away = np.take_along_axis(gaps, ids, 1)
        left = np.isinf(away)
        ids[left] = -1
        seen = np.zeros((n, len(self.vectors)), dtype=bool)
        seen[:, : len(first)] = True
        walking = np.arange(n)
        while len(walking):
            i, d, gone = ids[walking], away[walking], left[walking]
            rows = np.arange(len(walking))[:, None]
            step = np.argsort(gone, 1, kind="stable")[:, :WIDTH]  # the nearest nodes not yet left
            near = np.where(gone[rows, step][:, :, None], -1, self.edges[i[rows, step]]).reshape(len(walking), -1)
            gone[rows, step] = True
            row, column = np.nonzero(near >= 0)
            fresh = np.flatnonzero(~seen[walking[row], near[row, column]])
            row, column = row[fresh], column[fresh]
            _, once = np.unique(row * len(self.vectors) + near[row, column], return_index=True)
            row, column = row[once], column[once]
            node = near[row, column]
            seen[walking[row], node] = True
            found = np.full(near.shape, np.inf, np.float32)
            gap = self.vectors[node] - queries[walking[row]]
            found[row, column] = np.einsum("nd,nd->n", gap, gap)
            i, d = np.concatenate([i, near], 1), np.concatenate([d, found], 1)
            gone = np.concatenate([gone, np.isinf(found)], 1)
            best = np.argsort(d, 1)[:, :beam]
            d = d[rows, best]
            ids[walking], away[walking], left[walking] = np.where(np.isinf(d), -1, i[rows, best]), d, gone[rows, best]
            walking = walking[~left[walking].all(1)]
        return ids


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _answers(graph: Graph, vectors: np.ndarray, members: list[list], queries: np.ndarray, query_ids: list) -> Iterator[tuple]:
    """Query id, neighbour id and exact distance of the best rows of one shard."""
    for at in range(0, len(queries), BLOCK):
        block = queries[at : at + BLOCK]
        found = graph.search(block)
        exact = np.sqrt(_distances(block.astype(np.float64), vectors[found].astype(np.float64)))
        for query, nodes, distances in zip(query_ids[at : at + BLOCK], found.tolist(), exact.tolist()):
            near = sorted((d, i) for node, d in zip(nodes, distances) if node >= 0 for i in members[node] if i != query)
            yield from ((query, i, d) for d, i in near[:NEIGHBOURS])


def _nodes(rows: DataFrame) -> DataFrame:
    """One row per distinct vector with the smallest of its ids; one more than are asked for, as a query may be among them."""
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = rows.withColumn("place", order).where(F.col("place") <= NEIGHBOURS + 1)
    return kept.groupBy("vector").agg(F.collect_list("id").alias("ids"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", column: str = "embedding", shards: int | None = None) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the ten rows found nearest to each query by Euclidean distance.

    Rows with the query's own id don't answer it.  Ties go to the smaller id, and rows of equal id and
    distance answer once.  Vectors that are null, empty, zero or hold null or
    non-finite components take no part, on either side.  All others must have
    the same length.  Distances are computed in double precision from the
    vectors as given.
    """

    def clean(df: DataFrame) -> DataFrame:
        rows = usable(df, column).where(F.exists(column, lambda x: x != 0))
        return rows.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<float>").alias("vector")).distinct()

    nodes = pin(_nodes(clean(vectors)))
    shards = shards or shard_count(nodes.count())
    stored = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "ids", "vector")
    asked = clean(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), F.array("id").alias("ids"), "vector")
    # A shard's own vectors come before the queries, which then stream past its graph.
    dealt = stored.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, members, graph, matrix = None, [], [], None, None
        for batch in batches:
            number, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for at, to in zip([0, *cuts], [*cuts, batch.num_rows]):
                if to == at:
                    continue
                rows = batch.slice(at, to - at)
                if number[at] != shard:
                    shard, parts, members, graph = number[at], [], [], None
                if not asks[at]:
                    parts.append(_matrix(rows.column(3)))
                    members += rows.column(2).to_pylist()
                elif parts:
                    if graph is None:
                        matrix = np.concatenate(parts)
                        graph = Graph(matrix)
                    ids = [i for (i,) in rows.column(2).to_pylist()]
                    found = list(zip(*_answers(graph, matrix, members, _matrix(rows.column(3)), ids))) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
