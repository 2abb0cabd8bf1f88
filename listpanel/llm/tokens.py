"""Token ids of documents in ORC files.

Ids are stored as integer lists, which ORC writes in run-length encoded
stripes; an index over row groups and a Bloom filter on the document id let a
reader skip most of a file.  Files hold ascending ranges of document ids, and
every stripe can be read by its own task.
"""

from __future__ import annotations

import os
import posixpath
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.llm.words import NOT_SPACE, blocks, hash_ranges, text_buffer
from listpanel.session import pin, work_path
from listpanel.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
ENCODE_BYTES = 2 << 20


def tokenizer_path(name: str = BYTE_BPE) -> str:
    """The file ``name`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer file's ids for many texts at once.

    Texts are cut before each run of white space.  The byte-level pre-tokenizer
    never joins characters across such a cut, so a piece has the same ids
    wherever it stands, and the tokenizer sees every distinct piece once.
    """

    def __init__(self, path: str, end_id: int, max_known: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.max_known = max_known
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        # Byte-level vocabularies write the space as this letter.
        self.opens_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def _keep(self, at: np.ndarray) -> None:
        """Forget every known piece but those at the given places."""
        step = np.arange(int(self.length[at].sum()))
        before = np.cumsum(self.length[at]) - self.length[at]
        self.ids = self.ids[step + np.repeat(self.place[at] - before, self.length[at])]
        self.known, self.place, self.length = self.known[at], before, self.length[at]

    def _encode_one(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of pieces that hold one space, at their beginning.

        They are encoded as running text, which is faster than one by one.  A
        piece's first id is the only one whose token begins with a space.
        """
        size = end - start
        before = np.cumsum(size) - size
        text = data[np.arange(int(size.sum())) + np.repeat(start - before, size)].tobytes()
        cuts = [*before[::2000].tolist(), len(text)]
        # One at a time: an encoding takes many times the memory of its ids.
        ids = np.concatenate([self._encode_one(text[a:b].decode()) for a, b in zip(cuts, cuts[1:])])
        return ids, np.diff(np.append(np.flatnonzero(self.opens_word[ids]), len(ids)))

    def _learn(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        spaces = np.append(0, np.cumsum(~NOT_SPACE[data], dtype=np.int32))
        word = (data[start] == 32) & (spaces[end] - spaces[start] == 1) & plain_bytes(data)[end - 1]
        order = np.argsort(~word, kind="stable")
        hashes, start, end, n = hashes[order], start[order], end[order], int(word.sum())
        ids, length = self._encode_words(data, start[:n], end[:n]) if n else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        raw = data.tobytes()
        rest = [e.ids for e in self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(start[n:].tolist(), end[n:].tolist())], add_special_tokens=False)]
        length = np.append(length, [len(x) for x in rest]).astype(np.int64)
        place = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(rest), np.uint32)])
        hashes, place, length = (np.concatenate(x) for x in ((self.known, hashes), (self.place, place), (self.length, length)))
        order = np.argsort(hashes)
        self.known, self.place, self.length = hashes[order], place[order], length[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the offset of each text's ids."""
        data, offsets = text_buffer(texts)
        start = piece_starts(data, offsets)
        end = np.append(start[1:], len(data)).astype(np.int64) if len(start) else start
        hashes = hash_ranges(data, start, end, fold=False)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.max_known:
            self._keep(np.flatnonzero(np.isin(self.known, distinct, assume_unique=True)))
        new = first[~np.isin(distinct, self.known, assume_unique=True)]
        if len(new):
            self._learn(data, hashes[new], start[new], end[new])
        at = np.searchsorted(self.known, distinct)[which]
        length = self.length[at]
        doc = np.searchsorted(offsets, start, side="right") - 1
        n_docs = len(offsets) - 1
        counts = np.bincount(doc, weights=length, minlength=n_docs).astype(np.int64) + 1
        total = int(length.sum())
        out = np.full(total + n_docs, self.end_id, np.uint32)
        step = np.arange(total)
        before = np.cumsum(length) - length
        out[step + np.repeat(doc, length)] = self.ids[step + np.repeat(self.place[at] - before, length)]
        return out, np.concatenate(([0], np.cumsum(counts)))


def plain_bytes(data: np.ndarray) -> np.ndarray:
    """Whether each byte ends a printable ASCII character or a two-byte one from U+00C0 on.

    None of those is white space; another character may be.
    """
    plain = (data > 32) & (data < 127)
    plain[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return plain


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each text, and each run of white space after a plain character, begins."""
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = ~NOT_SPACE[data[1:]] & plain_bytes(data)[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path, end_id)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())


def write_token_files(docs: DataFrame, out: str, tokenizer: str, end_id: int = 2, id_column: str = "doc_id") -> None:
    """Encode every text and write ``doc_id`` and ``tokens`` to ORC files in ascending document order.

    Documents are range-partitioned before they are encoded, so each is
    encoded once.  Repeated ids are ordered by their text's hash, which also
    spreads a very frequent id over several files; null ids come first.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=2 * ENCODE_BYTES):
            ids, offsets = encoder(tokenizer, end_id).encode(block.column(1))
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([block.column(0), tokens], ["doc_id", "tokens"])

    order = [F.col(id_column), F.xxhash64("text")]
    placed = docs.select(id_column, "text").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema[id_column].dataType.simpleString()
    (
        placed.mapInArrow(encoded, f"doc_id {kind}, tokens array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(16 << 20))
        .option("compression", "zstd")
        .orc(out)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents; filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.schema(spark.read.orc(path).schema).orc(path)


def token_index(stored: DataFrame) -> DataFrame:
    """Where each stored document's ids begin in the whole token stream, their number and checksum.

    The stream is every document's ids in file order.  Positions come from one
    small row per document: a running sum inside each file, plus the totals of
    the files before it.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(1)
            offsets = tokens.offsets.to_numpy()
            ids = tokens.values.to_numpy(zero_copy_only=False)
            sums = [checksum(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64()), batch.column(2), batch.column(3)],
                ["doc_id", "n_tokens", "ids_crc32", "file", "row"],
            )

    # Spark names files part-<number>-..., then -c<number> where it cut a task's output.
    name = F.col("_metadata.file_name")
    file = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).cast("long").alias("part"), F.regexp_extract(name, r"-c(\d+)", 1).try_cast("long").alias("cut"))
    kind = stored.schema["doc_id"].dataType.simpleString()
    placed = stored.select("doc_id", "tokens", file.alias("file"), F.monotonically_increasing_id().alias("row"))
    # Two steps need these small rows; the checkpoint spares a second reading of all tokens.
    rows = pin(placed.mapInArrow(summed, f"doc_id {kind}, n_tokens long, ids_crc32 long, file struct<part:long,cut:long>, row long"))
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id", "row")) - F.col("n_tokens")
    placed_rows = rows.withColumn("inside", inside).join(before, "file")
    return placed_rows.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents to the shared folder and return their index."""
    out = posixpath.join(work_path(spark, "token_files"), "tokens")
    write_token_files(spark.read.parquet(table_path(tables, "documents")), out, tokenizer_path())
    return token_index(read_token_files(spark, out))
