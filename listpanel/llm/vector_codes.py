"""Compress vectors to one small code per part, in integer arithmetic.

Vectors are scaled to integers and cut into equal parts, and each part is
replaced by the number of the nearest entry in its codebook.  Parts and entries
are zero-padded to a power of two and put through a Walsh-Hadamard transform,
which multiplies all squared distances by its size.  Its first coefficients hold
the slow changes along a part, so squared differences summed in that order soon
exceed the distance of a good entry, and most entries drop out early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.llm.arrow import with_computed
from listpanel.session import pin
from listpanel.sources.tables import table_path

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Rows compared at once.
BLOCK_ROWS = 4096


def integers(vectors: pa.Array, width: int) -> np.ndarray:
    """``floor(256 * x)`` of every component, each vector zero-padded to ``width``.

    Squared distances must fit 64 bits: larger components raise ``OverflowError``.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() * padded(width // PARTS) ** 1.5 >= 1 << 30:
        raise OverflowError("vector components are too large for exact 64-bit distances")
    out[np.arange(width) < lengths[:, None]] = values
    return out


def padded(size: int) -> int:
    """The next power of two."""
    return 1 << max(size - 1, 0).bit_length()


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of the last axis, zero-padded, by rising number of sign changes."""
    size = padded(parts.shape[-1])
    out = np.zeros((*parts.shape[:-1], size), np.int64)
    out[..., : parts.shape[-1]] = parts
    signs, half = np.ones((1, 1), np.int64), 1
    while half < size:
        pairs = out.reshape(*parts.shape[:-1], size // (2 * half), 2, half)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(out.shape)
        signs = np.block([[signs, signs], [signs, -signs]])
        half *= 2
    changes = (signs[:, 1:] != signs[:, :-1]).sum(1)
    return out[..., np.argsort(changes)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each part's nearest entry, the lower number on ties; both are transformed."""
    size = parts.shape[1]
    first = (parts[:, :1] - entries[:, 0]) ** 2
    # The whole distance of one promising entry bounds that of the nearest.
    bound = ((parts - entries[first.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(first <= bound[:, None])
    total = first[row, entry]
    for k in range(1, size):
        total = total + (parts[row, k] - entries[entry, k]) ** 2
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(total, begins)
    hits = np.flatnonzero(total == least[row])
    hits = hits[np.flatnonzero(np.diff(row[hits], prepend=-1))]
    return entry[hits], least // size


def _assigned(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers of each vector's parts, and their squared distances."""
    parts = vectors.reshape(len(vectors), PARTS, -1)
    if not parts.shape[2]:
        return np.zeros((len(parts), PARTS), np.int64), np.zeros((len(parts), PARTS), np.int64)
    codes, errors = np.zeros((2, len(parts), PARTS), np.int64)
    for k in range(PARTS):
        entries = transformed(books[k])
        for at in range(0, len(parts), BLOCK_ROWS):
            block = slice(at, at + BLOCK_ROWS)
            codes[block, k], errors[block, k] = nearest(transformed(parts[block, k]), entries)
    return codes, errors


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a finite number in every place."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite)


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the mean of the parts assigned to it, rounded down; unused ones stay."""
    _, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts parts.
        sums = np.zeros((PARTS, entries, size + 1), np.int64)
        for batch in batches:
            vectors = integers(batch.column(0), PARTS * size)
            codes, _ = _assigned(vectors, books)
            parts = np.pad(vectors.reshape(len(vectors), PARTS, size), ((0, 0), (0, 0), (0, 1)), constant_values=1)
            for k in range(PARTS):
                np.add.at(sums[k], codes[:, k], parts[:, k])
        used = np.flatnonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.reshape(-1, size + 1)[used].tolist(), pa.list_(pa.int64()))], ["entry", "sums"])

    sums = rows.mapInArrow(run, "entry long, sums array<long>").groupBy("entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size + 1)]).alias("sums"))
    out = books.copy().reshape(-1, size)
    for entry, totals in sums.collect():  # one row per entry
        out[entry] = [total // totals[-1] for total in totals[:-1]]
    return out.reshape(books.shape)


def train_codebooks(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> np.ndarray:
    """Codebooks (part, entry, component) after ``ROUNDS`` rounds over all vectors, starting from those with the smallest ids.

    With fewer than ``ENTRIES`` usable vectors there is an entry for each.
    """
    rows = usable(vectors, column).select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-width // PARTS) * PARTS
    seeds = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()["vector"].combine_chunks()
    books = integers(seeds, width).reshape(len(seeds), PARTS, -1 if len(seeds) and width else 0).transpose(1, 0, 2)
    for _ in range(ROUNDS if books.size else 0):
        books = _refined(rows.select("vector"), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, column: str = "embedding") -> DataFrame:
    """Usable rows with ``code``, two hexadecimal digits per part, and ``error``, the squared distance between the integer vector and its code."""

    def compute(_: pa.Array, found: pa.Array) -> list[pa.Array]:
        codes, errors = _assigned(integers(found, PARTS * books.shape[2]), books)
        text = [bytes(row).hex() for row in codes.astype(np.uint8)]
        return [pa.array(text, pa.string()), pa.array(errors.sum(1))]

    rows = usable(vectors, column).withColumn("block text", F.lit(""))
    return with_computed(rows, {"code": "string", "error": "long"}, compute, ("block text", column)).drop("block text")


def decode_vectors(codes: pa.Array, books: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, on the original scale."""
    numbers = np.array([list(bytes.fromhex(code)) for code in codes.to_pylist()], np.int64).reshape(-1, PARTS)
    return books[np.arange(PARTS), numbers].reshape(len(numbers), -1) / SCALE


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all embeddings, their errors alone and summed by label, and a digest of the codebooks."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    books = train_codebooks(vectors)
    coded = pin(encode_vectors(vectors.select("vec_id", "label", "embedding"), books).select("vec_id", "label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
