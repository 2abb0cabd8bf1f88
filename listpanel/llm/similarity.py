"""Documents whose sets of word shingles are nearly equal, by Jaccard similarity.

Shingles are hashed into 256 groups, and a document is the point of its group
counts.  For two documents the coordinate minima add up to at least their
common shingles, so an R-tree over the points finds every document that could
be similar enough; the shingle sets decide.

One tree over a whole corpus would not fit a task, so documents are first
dealt into blocks by bands of minimum hashes.  The number of bands follows
from the threshold: a pair at the threshold shares no block with a
probability below one in ten thousand million.  Documents with the same set
are one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.llm.components import components
from listpanel.llm.words import NOT_SPACE, blocks, mix, window_hashes, words_of
from listpanel.session import pin, work_path
from listpanel.sources.tables import table_path

GROUPS = 256
BAND_ROWS = 4
MISS = 1e-10
#: Shingles of a part of a block; a task compares the documents of two parts at a time.
MAX_SHINGLES = 1_000_000


class CountTree:
    """An R-tree of group-count points, searched by how many shingles a document could share with them."""

    FAN = 16

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        # Neighbours in the order of size, then of the heaviest groups, share a node.
        self.order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > self.FAN:
            high, small, large = self.levels[-1]
            cuts = np.arange(0, len(high), self.FAN)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(small, cuts), np.maximum.reduceat(large, cuts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points that could have ``100 * common >= percent * union`` with the given one."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, small, large = (x[at] for x in self.levels[depth])
            fits = (100 * small <= size * 10_000 // percent) & (100 * large >= percent * size)
            at, high, small = at[fits], high[fits], small[fits]
            common = np.minimum(high, point).sum(1, dtype=np.int64)
            at = at[(100 + percent) * common >= percent * (size + small)]
            if depth:
                at = (at[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def bands_for(percent: int) -> int:
    """Bands after which a pair at the threshold is missed with a probability below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending within each, and the offsets of the texts' sets."""
    words = words_of(texts, NOT_SPACE)
    hashes, first = window_hashes(words, size)
    doc = words.doc[first]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    counts = np.bincount(doc[new], minlength=len(texts))
    return hashes[new], np.append(0, np.cumsum(counts))


def _per_set(function: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``function`` reduced over each non-empty set."""
    return function.reduceat(values, offsets[:-1][np.diff(offsets) > 0])


def _nodes_of(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A fingerprint of each non-empty set."""
    return mix(_per_set(np.add, mix(hashes), offsets)).view(np.int64)


def _row_key(id_column: str) -> Column:
    """Tells rows apart that share an id; rows equal in id and text are one document."""
    return F.xxhash64(id_column, "text")


def _features(docs: DataFrame, size: int, percent: int, id_column: str) -> DataFrame:
    """Per document: ``id``, ``row``, ``n_shingles`` and, unless its set is empty, ``node`` and the keys of its blocks."""
    bands = bands_for(percent)
    seeds = mix(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, offsets = shingle_sets(block.column(1), size)
            filled = np.diff(offsets) > 0
            keys = np.zeros((int(filled.sum()), bands), np.uint64)
            if len(hashes):
                for k in range(bands * BAND_ROWS):
                    lowest = _per_set(np.minimum, (hashes ^ seeds[2 * k]) * seeds[2 * k + 1], offsets)
                    keys[:, k // BAND_ROWS] = mix(keys[:, k // BAND_ROWS] + lowest + np.uint64(k))
            nodes = np.zeros(len(filled), np.int64)
            nodes[filled] = _nodes_of(hashes, offsets) if len(hashes) else 0
            ends = np.append(0, np.cumsum(filled * bands)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(0),
                    block.column(2),
                    pa.array(np.diff(offsets)),
                    pa.array(nodes, mask=~filled),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ],
                ["id", "row", "n_shingles", "node", "keys"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(id_column, "text", _row_key(id_column))
    return rows.mapInArrow(run, f"id {kind}, row long, n_shingles long, node long, keys array<long>")


def _shared_blocks(features: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``shingles_in_block`` of blocks with two nodes or more, one block for each set of members."""
    keys = features.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    members = pin(keys.join(shared, "key").distinct())
    described = members.groupBy("key").agg(F.sum("n_shingles").alias("shingles_in_block"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("content"))
    chosen = described.groupBy("shingles_in_block", "content").agg(F.min("key").alias("key")).select("key", "shingles_in_block")
    return pin(members.select("key", "node").join(chosen, "key"))


def _sets_of(docs: DataFrame, features: DataFrame, nodes: DataFrame, size: int, id_column: str) -> DataFrame:
    """``node``, its ``shingles`` and its group ``counts``, once for each of ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column="text"):
            hashes, offsets = shingle_sets(block.column(1), size)
            filled = np.diff(offsets) > 0
            if not len(hashes):
                continue
            doc = np.repeat(np.arange(len(filled)), np.diff(offsets))
            counts = np.bincount(doc * GROUPS + (hashes >> np.uint64(56)).astype(np.int64), minlength=len(filled) * GROUPS)
            counts = counts.reshape(-1, GROUPS)[filled].astype("<u4")
            sets = pa.ListArray.from_arrays(pa.array(np.append(offsets[:-1][filled], offsets[-1]).astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_nodes_of(hashes, offsets)), sets, pa.array([c.tobytes() for c in counts], pa.binary())], ["node", "shingles", "counts"]
            )

    # One document stands for each node.
    chosen = features.join(nodes, "node").groupBy("node").agg(F.min("row").alias("row")).select("row")
    texts = docs.select(_row_key(id_column).alias("row"), "text")
    found = texts.join(chosen, "row", "left_semi").mapInArrow(run, "node long, shingles array<long>, counts binary")
    return found.dropDuplicates(["node"])


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Runs of rows that are equal in ``column``, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            if held and values[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.Table.from_batches(held)


def _leaders(points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pair each point with an earlier one that it could be similar to, few pairs for many near copies."""
    tree = CountTree(points, sizes)
    free = np.ones(len(points), dtype=bool)
    for i in range(len(points)):
        if free[i]:
            free[i] = False
            near = tree.search(points[i], sizes[i], percent)
            near = near[free[near]]
            free[near] = False
            yield from ((i, j) for j in near.tolist())


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes have ``100 * common >= percent * union``."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _bridges(points: np.ndarray, sets: list[np.ndarray], roots: np.ndarray, side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join different roots: enough of them to connect all that any links in the block connect.

    If there are two sides, only links from one to the other are sought.
    """
    own, other = np.flatnonzero(~side), np.flatnonzero(side)
    names, roots = np.unique(roots, return_inverse=True)
    if not len(own) or len(names) < 2:
        return
    # Links inside the largest component aren't wanted, so its points needn't ask within one side.
    asking = other if len(other) else own[roots[own] != np.bincount(roots).argmax()]
    sizes = np.array([len(x) for x in sets])
    tree = CountTree(points[own], sizes[own])
    for i in asking.tolist():
        near = own[tree.search(points[i], sizes[i], percent)]
        for j in near[roots[near] != roots[i]].tolist():
            if roots[i] != roots[j] and _similar(sets[i], sets[j], percent):
                roots[roots == roots[j]] = roots[i]
                yield i, j


def _in_blocks(members: DataFrame, sets: DataFrame, columns: list[str], find, across: bool) -> DataFrame:
    """Pairs ``a`` > ``b`` of nodes that ``find`` picks from the rows of each block.

    A block whose sets hold more than ``MAX_SHINGLES`` is cut into parts by
    hash.  Each part is a block of its own or, with ``across``, every two parts
    meet in one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "block"):
            points = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<u4").reshape(-1, GROUPS)
            found = np.array(list(find(points.astype(np.min_scalar_type(int(points.max()))), rows)), np.int64).reshape(-1, 2)
            if len(found):
                ends = rows.column("node").to_numpy()[found]
                yield pa.RecordBatch.from_arrays([pa.array(ends.max(1)), pa.array(ends.min(1))], ["a", "b"])

    parts = F.ceil(F.col("shingles_in_block") / MAX_SHINGLES)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("node", "key"), parts))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)) if across else F.col("part"))
    low, high = F.least("part", "with"), F.greatest("part", "with")
    dealt = dealt.select("node", "root", F.xxhash64("key", low, high).alias("block"), (F.col("part") != low).alias("side"))
    placed = dealt.join(sets.select("node", *columns), "node").repartition("block").sortWithinPartitions("block", "node")
    return placed.mapInArrow(search, "a long, b long").distinct()


def _first_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that could be similar, at most one for each node of a block: few for a large group of near copies."""

    def find(points: np.ndarray, rows: pa.Table) -> Iterator[tuple[int, int]]:
        return _leaders(points, points.sum(1, dtype=np.int64), percent)

    return _in_blocks(members.withColumn("root", F.col("node")), sets, ["counts"], find, across=False)


def _missing_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one block whose ``root`` differs."""

    def find(points: np.ndarray, rows: pa.Table) -> Iterator[tuple[int, int]]:
        column = rows.column("shingles").combine_chunks()
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        shingles = [values[a:b] for a, b in zip(ends, ends[1:])]
        return _bridges(points, shingles, rows.column("root").to_numpy(), rows.column("side").to_numpy(), percent)

    split = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    return _in_blocks(members.join(split, "key", "left_semi"), sets, ["counts", "shingles"], find, across=True)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (batch.column(2), batch.column(3)):
                values, ends = column.values.to_numpy(), column.offsets.to_numpy()
                sides.append([values[a:b] for a, b in zip(ends, ends[1:])])
            yield batch.select(["a", "b"]).filter(pa.array([_similar(x, y, percent) for x, y in zip(*sides)], pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more of their word shingles.

    Returns ``id_column``, ``row`` (a hash of id and text), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, the document's own
    included) and ``component`` (a number for the group), one row per input
    row.  Words are separated by white space, A-Z read as a-z.  A text of fewer
    words than a shingle has one: all its words.  A text without words, or a
    null one, has none and is linked with nothing: its ``component`` is null.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "similar_groups")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    features = stored("features", _features(docs, shingle, percent, id_column))
    members = _shared_blocks(features.where("node is not null"))
    sets = stored("sets", _sets_of(docs, features.select("row", "node"), members.select("node").distinct(), shingle, id_column))

    # Pairs with one other of each block join nearly all that belongs together;
    # then only blocks that still hold several components are searched in full.
    joined = components(_verified(_first_pairs(members, sets, percent), sets, percent))
    rooted = members.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    links = _missing_links(rooted, sets, percent).unionByName(joined.select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = components(links)

    nodes = features.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    nodes = nodes.join(roots, "node", "left").withColumn("component", F.coalesce("root", "node"))
    groups = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    named = nodes.select("node", "component").join(groups, "component")
    found = features.drop("keys").join(named, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_column), "row", "n_shingles", own.alias("component_id"), "component")


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one with the smallest id.

    Rows equal in id and text are one document.  Texts without words all stay.
    """
    found = similar_groups(docs, shingle, percent, id_column)
    first = found.where("component is not null").groupBy("component").agg(F.min(F.struct(id_column, "row")).alias("first")).select("first.row")
    chosen = first.unionByName(found.where("component is null").select("row")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), _row_key(id_column).alias("row"))
    return rows.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every document by four-word shingles and a similarity of 0.85."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return similar_groups(docs, shingle=4, percent=85).select("doc_id", "n_shingles", "component_id")
