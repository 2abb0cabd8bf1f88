"""Remove benchmark text from training documents.

Every window of 13 consecutive benchmark words, normalised, is hashed into a
set that is broadcast to the tasks.  Each document's windows are hashed the
same way and looked up; a hit is verified word by word before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.llm.arrow import with_computed, without_spans
from listpanel.llm.words import LETTERS_AND_DIGITS, LOWER, Words, window_hashes, words_of
from listpanel.session import pin
from listpanel.sources.tables import table_path

WINDOW = 13
#: Benchmark text that is broadcast at once, with arrays of about four times its size; a larger benchmark is scanned for in several passes.
MAX_BROADCAST_BYTES = 32 << 20
#: A document with at least this share of its words in benchmark windows is contaminated.
MAX_SHARE = 1 / 20


@dataclass
class Benchmark:
    """Windows of some benchmark items, as arrays of a few times the size of their text.

    ``windows`` holds, for each window length, the sorted hashes and the first
    word of each window; words are byte ranges of ``data``, the items' texts
    in lower case.
    """

    names: list[str]
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[str, str]], size: int = WINDOW) -> Benchmark:
        words = words_of(pa.array([text for _, text in items], pa.large_string()), LETTERS_AND_DIGITS)
        hashes, at = window_hashes(words, size)
        lengths = np.minimum(words.counts, size)[words.doc[at]]
        windows = {}
        for n in np.unique(lengths).tolist():
            known, place = hashes[lengths == n], at[lengths == n]
            order = np.argsort(known, kind="stable")
            known, place = known[order], place[order]
            # An item that repeats a window is found by its first place.
            new = np.append(True, (np.diff(known) != 0) | (np.diff(words.doc[place]) != 0))
            windows[n] = known[new], place[new].astype(np.int32)
        return cls([name for name, _ in items], LOWER[words.data], words.start.astype(np.int32), words.end.astype(np.int32), words.first, windows)

    def hits(self, words: Words) -> list[tuple[int, int, set[str]]]:
        """(first word, length, items) of every verified window in a block of texts."""
        found = []
        for n, (known, places) in self.windows.items():
            hashes, first = window_hashes(words, n)
            low = np.searchsorted(known, hashes)
            same = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashes)
            high = np.searchsorted(known, hashes[same], side="right")
            for i, a, b in zip(first[same].tolist(), low[same].tolist(), high.tolist()):
                window = _text_of(LOWER[words.data[words.start[i] : words.end[min(i + n, len(words.end)) - 1]]], words.start, words.end, i, n)
                held = [p for p in places[a:b].tolist() if _text_of(self.data[self.start[p] : self.end[p + n - 1]], self.start, self.end, p, n) == window]
                if held:
                    found.append((i, n, {self.names[k] for k in (np.searchsorted(self.first, held, side="right") - 1).tolist()}))
        return found


def _text_of(run: np.ndarray, start: np.ndarray, end: np.ndarray, i: int, n: int) -> list[bytes]:
    """The ``n`` words from word ``i`` on, of which ``run`` holds the bytes."""
    raw, begin = run.tobytes(), start[i]
    return [raw[a - begin : b - begin] for a, b in zip(start[i : i + n].tolist(), end[i : i + n].tolist())]


def _benchmark_parts(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Items of a benchmark in runs of at most ``max_bytes`` of text, one run at a time on the driver."""
    part, held = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).toLocalIterator():
        size = len(text.encode())
        if part and held + size > max_bytes:
            yield part
            part, held = [], 0
        part.append((item or "", text))
        held += size
    yield part


def _merged(runs: list[list[int]]) -> list[list[int]]:
    """Runs of ``[first word, last word, first byte, end byte]``, joined where they overlap or touch."""
    out: list[list[int]] = []
    for run in sorted(runs):
        if out and run[0] <= out[-1][1] + 1:
            if run[1] > out[-1][1]:
                out[-1][1], out[-1][3] = run[1], run[3]
        else:
            out.append(list(run))
    return out


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_bytes: int = MAX_BROADCAST_BYTES, out: str = "overlap"
) -> DataFrame:
    """Add a struct column ``out``: ``n_words``, ``n_hit``, ``hits`` and ``items``.

    ``hits`` lists the runs of document words inside any occurrence of a
    benchmark window, as ``[first word, last word, first byte, end byte]``;
    ``n_hit`` counts those words, and ``items`` lists the benchmark items with
    a window in the document.  An item of fewer words than a window is one
    window; an item or document without words, or a null text, matches
    nothing.  A column already named ``out`` is replaced.
    """
    kind = "struct<n_words:bigint,n_hit:bigint,hits:array<array<int>>,items:array<string>>"
    arrow = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string()))])
    found = docs
    for k, part in enumerate(_benchmark_parts(benchmark, max_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark.of(part, window))

        def scan(texts: pa.Array, earlier: pa.Array | None = None, shared=shared) -> list[pa.Array]:
            words = words_of(texts, LETTERS_AND_DIGITS)
            first, begins = words.first, words.offsets
            rows = earlier.to_pylist() if earlier is not None else [{"hits": [], "items": []} for _ in range(len(texts))]
            for i, n, items in shared.value.hits(words):
                doc, last = words.doc[i], i + n - 1
                span = [i - first[doc], last - first[doc], words.start[i] - begins[doc], words.end[last] - begins[doc]]
                rows[doc]["hits"].append([int(x) for x in span])
                rows[doc]["items"] += items
            for row, n in zip(rows, words.counts.tolist()):
                row["hits"], row["items"] = _merged(row["hits"]), sorted(set(row["items"]))
                row["n_words"], row["n_hit"] = n, sum(b - a + 1 for a, b, _, _ in row["hits"])
            return [pa.array(rows, arrow)]

        # Passes over a large benchmark run one after the other, so a worker holds one part at a time.
        found = with_computed(pin(found) if k else found, {out: kind}, scan, ("text", out) if k else ("text",))
    return found


def is_contaminated(overlap: Column, max_share: float = MAX_SHARE) -> Column:
    """Whether benchmark windows hold at least ``max_share`` of a document's words, and one at least."""
    # A quotient is rounded as the literal is; a product could miss an exact tie.
    return (overlap["n_hit"] > 0) & (overlap["n_hit"] / F.greatest(overlap["n_words"], F.lit(1)) >= max_share)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, spans: bool = False, max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` without its contaminated documents; with ``spans``, only without the benchmark's words in them.

    Documents below ``max_share`` stay as they are.  Where text is cut, a
    column ``n_chars`` is set to the new length.
    """
    name = "".join(["overlap", *docs.columns])  # longer than any column's name, so it replaces none
    judged = find_benchmark_words(docs, benchmark, out=name)
    if not spans:
        return judged.where(~is_contaminated(F.col(f"`{name}`"), max_share)).select(*[F.col(f"`{c}`") for c in docs.columns])

    def cut(texts: pa.Array, overlaps: pa.Array) -> list[pa.Array]:
        cuts = [[(a, b) for _, _, a, b in o["hits"]] if o else None for o in overlaps.to_pylist()]
        return [pa.array(without_spans(texts.to_pylist(), cuts), pa.string())]

    marked = judged.withColumn(name, F.when(is_contaminated(F.col(f"`{name}`"), max_share), F.col(f"`{name}`")))
    clean = with_computed(marked, {"text": "string"}, cut, ("text", name))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it is contaminated."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    found = find_benchmark_words(docs, spark.read.parquet(table_path(tables, "benchmark")))
    overlap = F.col("overlap")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"),
    )
