"""Remove passages that earlier documents, or earlier parts of the same one, already hold.

Texts are read as lines, and every window of three consecutive lines is
hashed.  A window that occurs more than once anywhere in the corpus is covered
in all places but the first, and covered positions that meet become one
passage, which is cut out whatever its size.

Text often runs on for hundreds of words without a line break, and the same
passage can stand between different words in two documents.  Runs of ``RUN``
words are therefore compared too.  Of every ``CHOICE`` consecutive runs the one
with the lowest hash is taken, so a repeated passage yields the same runs
wherever it stands, and one of ``RUN + CHOICE - 1`` words yields at least one.

A repetition may overlap the first occurrence, as in four equal lines.  It is
covered like any other, so a line that is repeated on the spot is left once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpanel.llm.arrow import with_computed, without_spans
from listpanel.llm.words import BLOCK_BYTES, NOT_SPACE, Words, blocks, mix, window_hashes, words_of
from listpanel.sources.tables import table_path

WINDOW = 3
#: Words in a run; shorter repeated passages, such as a single common sentence, stay.
RUN = 25
#: Up to one word less than this can stay at either end of a passage found by its runs alone.
CHOICE = 9
#: Bits for the first byte of a window; those above hold the hash that tells rows of one id apart.
START_BITS = 32
#: Common windows whose earliest place a task keeps in mind.
REMEMBERED = 200_000


def lines_of(words: Words) -> Words:
    """The lines that hold words, each up to the start of the next."""
    n = len(words.hash)
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.start)
    new = np.ones(n, dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (words.doc[1:] != words.doc[:-1])
    first = np.flatnonzero(new)
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    hashes = mix(np.add.reduceat(mix(words.hash + place.astype(np.uint64)), first))
    return Words(words.data, words.offsets, words.doc[first], words.start[first], words.end[first], hashes)


def lowest_of_each(hashes: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the lowest hash, the last of equal ones, among every ``size`` consecutive ones of a document."""
    n = max(len(hashes) - size + 1, 0)
    low, place = hashes[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, size):
        lower = hashes[k : k + n] <= low
        np.copyto(low, hashes[k : k + n], where=lower)
        np.copyto(place, k, where=lower)
    taken = np.zeros(len(hashes), dtype=bool)
    taken[(np.arange(n) + place)[doc[:n] == doc[size - 1 :]]] = True
    return np.flatnonzero(taken)


def _places(parts: Words, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first byte and end byte of ``size`` parts from each of ``at``, with the white space after them."""
    doc = parts.doc[at]
    begin, text_end = parts.offsets[doc], parts.offsets[doc + 1]
    after = np.append(parts.start, parts.offsets[-1])[np.minimum(at + size, len(parts.start))]
    return doc, parts.start[at] - begin, np.minimum(after, text_end) - begin


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash, first byte and end byte of every window of lines and every chosen run of words.

    A text of fewer lines is one window, so a copy of it is found whole.
    """
    words = words_of(texts, NOT_SPACE)
    if not len(words.hash):
        return (np.zeros(0, np.int64),) * 4
    lines = lines_of(words)
    line_keys, line_at = window_hashes(lines, WINDOW)
    run_keys, run_at = window_hashes(words, RUN)
    chosen = lowest_of_each(run_keys, words.doc[run_at], CHOICE)
    keys = np.concatenate([line_keys, run_keys[chosen]]).view(np.int64)
    found = zip(_places(lines, line_at, WINDOW), _places(words, run_at[chosen], RUN))
    doc, start, end = (np.concatenate(pair) for pair in found)
    return doc, keys, start, end


def _row_key(id_column: str) -> Column:
    """Tells rows apart that share an id; rows equal in id and text are one document."""
    return F.shiftrightunsigned(F.hash(id_column, "text"), 8).alias("row")


class _Seen:
    """The earliest places that a task has met of windows that it met often.

    Forgetting one costs a row in the shuffle and changes no result, so the
    oldest go when there are many.
    """

    def __init__(self, most: int):
        self.places: dict[int, tuple] = {}
        self.keys = np.zeros(0, np.int64)
        self.most = most

    def settle(self, key: np.ndarray, first: np.ndarray, often: np.ndarray, place: Callable[[int], tuple]) -> list[int]:
        """Those of the windows at ``first`` that repeat an earlier one; remembers the places of those at ``often``."""
        known = first[np.isin(key[first], self.keys)]
        again = []
        for i in known.tolist():
            here, k = place(i), int(key[i])
            if here > self.places[k]:
                again.append(i)
            else:
                self.places[k] = here
        for i in often.tolist():
            self.places.setdefault(int(key[i]), place(i))
        if len(self.places) > self.most:
            self.places = dict(list(self.places.items())[-self.most // 2 :])
        self.keys = np.fromiter(self.places, np.int64, len(self.places))
        return again


def repeated_passages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``doc`` (id and a hash of id and text) and ``spans``: repeated windows but their first occurrence, as ``first byte << 32 | end byte``.

    First is by id, then by place in the text.  Occurrences inside one block of
    texts are settled there, and those of common windows inside one task, so a
    window that a large share of all documents holds reaches the shuffle about
    once per task, not once per document.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    block_bytes, remembered = BLOCK_BYTES, REMEMBERED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen(remembered)
        for block in blocks(batches, "text", block_bytes):
            order = pc.sort_indices(block, sort_keys=[("id", "ascending"), ("row", "ascending")], null_placement="at_start")
            block = block.take(order)
            doc, key, start, end = text_windows(block.column(1))
            row = block.column(2).to_numpy()[doc]
            # One number tells where a window stands among texts of the same id; every byte of these rows counts in the shuffle.
            place = (row.astype(np.int64) << START_BITS) | start
            # np.unique finds the first place of each window; an equal row's same place isn't a repetition.
            _, firsts, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            first = firsts[which]
            again = place != place[first]
            ids = block.column(0)
            again[seen.settle(key, firsts, firsts[count > 1], lambda i: (ids[doc[i]].is_valid, ids[doc[i]].as_py(), int(place[i])))] = True
            sent = again | (first == np.arange(len(key)))
            # Settled repetitions only pass through, so they are spread evenly.
            key = np.where(again, place, key)[sent]
            size = ((end - start) << 1) | again
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(place[sent]), pa.array(size[sent]), ids.take(pa.array(doc[sent]))], ["key", "place", "size", "id"])

    texts = docs.select(F.col(id_column).alias("id"), "text", _row_key(id_column))
    windows = texts.mapInArrow(run, f"key long, place long, size long, id {kind}")
    place, again = F.struct("id", "place"), F.col("size") % 2 == 1
    first = F.min(F.when(~again, place)).over(Window.partitionBy("key"))
    later = windows.withColumn("first", first).where(again | (place != F.col("first")))
    start = F.col("place").bitwiseAND((1 << START_BITS) - 1)
    span = F.shiftleft(start, 32).bitwiseOR(start + F.shiftright("size", 1))
    doc = F.struct("id", F.shiftright("place", START_BITS).cast("int").alias("row"))
    return later.select(doc.alias("doc"), span.alias("span")).groupBy("doc").agg(F.collect_set("span").alias("spans"))


def _passages(spans: list[int] | None) -> list[tuple[int, int]]:
    """Ranges merged where they meet."""
    out: list[list[int]] = []
    for a, b in sorted((s >> 32, s & 0xFFFFFFFF) for s in spans or ()):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", removed: str = "removed_bytes") -> DataFrame:
    """``docs`` with each repeated passage cut from all texts but the first that holds it.

    A passage is three lines or more, a whole text, or a run of words: those of ``RUN + CHOICE - 1``
    words or more are always found, those below ``RUN`` never.

    Adds the column ``removed`` (bytes cut) and sets a column ``n_chars`` to
    the new length; all other columns pass through.  No row is dropped: the
    text of a later exact copy becomes empty.  Null and empty texts stay as
    they are.  Rows equal in id and text are one document and keep the same.
    """
    spans = repeated_passages(docs, id_column)
    kept = [c for c in docs.columns if c != removed]
    # As parts of a struct, null ids equal each other.
    doc = F.struct(F.col(f"`{id_column}`").alias("id"), _row_key(id_column)).alias("join doc")
    joined = docs.select(*[F.col(f"`{c}`") for c in kept], doc).join(spans.select(F.col("doc").alias("join doc"), F.col("spans").alias("join spans")), "join doc", "left")

    def cut(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
        passages = [_passages(s) for s in found.to_pylist()]
        return [pa.array(without_spans(texts.to_pylist(), passages), pa.string()), pa.array([sum(b - a for a, b in p) for p in passages], pa.int64())]

    clean = with_computed(joined.drop("join doc"), {"text": "string", removed: "long"}, cut, ("text", "join spans"))
    if "n_chars" in kept:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.col(removed) > 0, length).otherwise(F.col("n_chars")))
    return clean.select(*[F.col(f"`{c}`") for c in [*kept, removed]])


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its text less the passages that earlier documents hold."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return remove_repeated_passages(docs.select("doc_id", "text")).select("doc_id", "removed_bytes", "text")
