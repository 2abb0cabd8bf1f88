"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a document's hash bits to shards.  Only a prefix
that holds more bytes than the limit is split on its next bit, so one very
full region of the hash space deepens the directory there and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.session import pin, work_path
from listpanel.sources.tables import table_path

BITS = 60
#: Bits looked at in one pass over the sizes.
STEP = 12
#: Bytes counted for a row besides its text.
ROW_BYTES = 64
SHARD_BYTES = 64 << 20
#: Directory entries that are sent to all tasks, of some 100 bytes each.
MOST_BROADCAST = 200_000


def _hash_bits(*columns: str) -> Column:
    """``BITS`` hash bits of a row as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(F.xxhash64(*columns)), 64, "0"), 1, BITS)


def _first(text: Column, n: Column) -> Column:
    return F.substring(text, F.lit(1), n)


def build_directory(sized: DataFrame, limit: int) -> DataFrame:
    """The shards of rows with ``hash_bits`` and ``n_bytes``: ``shard`` (a prefix), ``depth`` and ``prefix_bytes``.

    Each pass sums sizes for ``STEP`` more bits, over only the rows whose
    prefix is still too full.  A prefix of all ``BITS`` bits is a shard even
    when it is too full: it holds copies of one row, which no bit separates.
    """
    shards = None
    rows = sized.select("hash_bits", "n_bytes")
    for above in range(0, BITS, STEP):
        top, bottom = (0 if above == 0 else above + 1), above + STEP
        sizes = (
            rows.groupBy(F.substring("hash_bits", 1, bottom).alias("prefix"))
            .agg(F.sum("n_bytes").alias("n_bytes"))
            .select(F.explode(F.sequence(F.lit(top), F.lit(bottom))).alias("depth"), "prefix", "n_bytes")
            .groupBy("depth", _first(F.col("prefix"), F.col("depth")).alias("shard"))
            .agg(F.sum("n_bytes").alias("prefix_bytes"))
        )
        sizes = pin(sizes)
        too_full = sizes.where(F.col("prefix_bytes") > limit).select(F.col("shard").alias("split"))
        # A prefix is a shard if it fits and the one a bit shorter had to be split.
        fits = sizes.where((F.col("prefix_bytes") <= limit) | (F.col("depth") == BITS))
        parent = _first(F.col("shard"), F.col("depth") - 1)
        found = fits.where(F.col("depth") == top).unionByName(
            fits.where(F.col("depth") > top).join(too_full, parent == F.col("split"), "left_semi")
        )
        shards = found if shards is None else shards.unionByName(found)
        deeper = too_full.where(F.length("split") == bottom)
        if bottom == BITS or deeper.isEmpty():
            break
        rows = rows.join(deeper, F.substring("hash_bits", 1, bottom) == F.col("split"), "left_semi")
    return shards


def _looked_up(rows: DataFrame, directory: DataFrame, small: bool) -> DataFrame:
    """Rows with ``hash_bits`` and the ``entry`` of their shard: of a row's prefixes only one is a shard."""
    depths = sorted(r[0] for r in directory.select("depth").distinct().collect())  # at most one per bit
    entry = F.lit(None).cast("struct<shard:string,depth:int,prefix_bytes:bigint>")
    for d in depths:
        level = directory.where(F.col("depth") == d).select(F.col("shard").alias(f"prefix {d}"), F.struct("shard", "depth", "prefix_bytes").alias(f"entry {d}"))
        rows = rows.join(F.broadcast(level) if small else level, F.substring("hash_bits", 1, d) == F.col(f"prefix {d}"), "left")
        entry = F.coalesce(entry, F.col(f"entry {d}"))
    return rows.withColumn("entry", entry).drop(*[f"{n} {d}" for d in depths for n in ("prefix", "entry")])


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_column: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``depth`` and ``n_bytes`` to every row of ``docs``; columns of these names are replaced.

    No shard holds more than ``limit`` bytes, unless a single row does.  Hash
    bits come from the id and the text, so only rows equal in both can fill a
    prefix that no bit splits; those are dealt out by number within their
    input partition, as ``prefix.partition.number``.  A null text has no
    bytes, and a null id is an id like any other.

    A directory of up to ``MOST_BROADCAST`` entries is sent to all tasks.  With a
    larger one, shards are looked up for the hashes alone, and rows are shuffled once.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    keyed = docs.withColumns({"hash bits": _hash_bits(id_column, "text"), "row bytes": size})
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "depth", "n_bytes")]).alias("row")
    rows = keyed.select(row, F.col("hash bits").alias("hash_bits"), F.col("row bytes").alias("n_bytes"))
    directory = pin(build_directory(rows.select("hash_bits", "n_bytes"), limit))
    rows = rows.withColumn("part", F.spark_partition_id())
    if directory.count() <= MOST_BROADCAST:
        placed = _looked_up(rows, directory, small=True)
    else:
        placed = rows.join(_looked_up(rows.select("hash_bits").distinct(), directory, small=False), "hash_bits")
    copies = F.col("entry.prefix_bytes") > limit
    number = F.row_number().over(Window.partitionBy("hash_bits", "part").orderBy("n_bytes"))
    per_shard = F.greatest(F.floor(F.lit(limit) / F.col("n_bytes")), F.lit(1))
    dealt = F.concat_ws(".", "entry.shard", "part", F.floor((number - 1) / per_shard))
    out = placed.where(~copies).withColumn("shard", F.col("entry.shard"))
    if not directory.where(F.col("prefix_bytes") > limit).isEmpty():
        out = out.unionByName(placed.where(copies).withColumn("shard", dealt))
    return out.select("row.*", "shard", F.col("entry.depth").alias("depth"), "n_bytes")


def write_shards(docs: DataFrame, out: str, limit: int = SHARD_BYTES, id_column: str = "doc_id") -> None:
    """Write each shard as one Parquet file in its folder ``shard=b<prefix>`` under ``out``."""
    placed = assign_shards(docs, limit, id_column).drop("depth", "n_bytes")
    # The letter keeps prefixes from being read back as numbers.
    named = placed.withColumn("shard", F.concat(F.lit("b"), "shard"))
    # Twice as many tasks as full shards, so that few tasks write more than one.
    size = docs.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    named.repartition(2 * (size // limit + 1), "shard").write.partitionBy("shard").parquet(out)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as shards to the shared folder; returns the shard and size of each, as read from the files."""
    out = work_path(spark, "shards")
    write_shards(spark.read.parquet(table_path(tables, "documents")), out)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return spark.read.parquet(out).select("doc_id", "shard", size.alias("n_bytes"))
