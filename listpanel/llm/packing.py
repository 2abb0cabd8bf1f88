"""Pack documents into training sequences of equal length and balanced attention cost.

A piece of ``n`` tokens costs ``linear * n + quadratic * n**2``: the layers'
work grows with the tokens, attention's with their square.  Pieces are placed
in descending order, each in the cheapest sequence with room for all of it.
What fits nowhere whole is cut over the sequences with the most room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from listpanel.llm.tokens import ENCODE_BYTES, checksum, encoder, tokenizer_path
from listpanel.llm.words import blocks
from listpanel.sources.tables import table_path

#: Tokens packed together: it bounds a task's memory, and each such group pads less than one sequence.
GROUP_TOKENS = 4_000_000


def balance(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int]]:
    """Place pieces of the given lengths; returns (piece, offset in piece, length, sequence) for each part.

    Uses as few sequences as can hold all tokens, so their free room adds up
    to less than ``capacity``.  Parts of one sequence are listed in the order
    in which they stand in it.
    """
    parts: list[tuple[int, int, int, int]] = []
    n_full = 0
    rest = []
    for i, n in enumerate(lengths.tolist()):
        for at in range(0, n - n % capacity, capacity):
            parts.append((i, at, capacity, n_full))
            n_full += 1
        if n % capacity:
            rest.append((n % capacity, i, n - n % capacity))
    rest.sort(key=lambda r: (-r[0], r[1]))
    count = -(-sum(r[0] for r in rest) // capacity)
    room = np.full(count, capacity)
    cost = np.zeros(count)
    for n, i, at in rest:
        while n:
            whole = np.where(room >= n, cost, np.inf)
            to = int(whole.argmin())
            if whole[to] == np.inf:
                to = int(room.argmax())
            take = min(n, int(room[to]))
            parts.append((i, at, take, n_full + to))
            room[to] -= take
            cost[to] += linear * take + quadratic * take * take
            n, at = n - take, at + take
    return parts


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_column: str = "doc_id", with_tokens: bool = True
) -> DataFrame:
    """Encode every text and pack all ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_column``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``doc_tokens`` (all ids of the
    document, the end id included), ``sequence_id``, ``offset`` (its place in
    the sequence, without gaps from 0) and, unless turned off, ``tokens``.  A
    null or empty text is its end id alone; repeated rows are packed as often
    as they occur.  Documents are packed where they are read, in groups of
    about ``GROUP_TOKENS``, so nothing is shuffled.  Sequence ids are unique
    but not consecutive.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The partition's number in the high bits makes sequence ids unique across tasks.
        sequence = TaskContext.get().partitionId() << 33
        for names, ids, offsets in _groups(batches, tokenizer, end_id):
            i, start, length, sequences = np.array(balance(np.diff(offsets), capacity), np.int64).T
            order = np.argsort(sequences, kind="stable")
            i, start, length, sequences = i[order], start[order], length[order], sequences[order]
            before = np.cumsum(length) - length
            opening = np.append(True, sequences[1:] != sequences[:-1])
            place = before - before[np.maximum.accumulate(np.where(opening, np.arange(len(i)), 0))]
            begin = offsets[i] + start
            pieces = [ids[a : a + n] for a, n in zip(begin.tolist(), length.tolist())]
            columns = [
                names.take(pa.array(i)),
                *(pa.array(c) for c in (start, length)),
                pa.array([checksum(p) for p in pieces], pa.int64()),
                *(pa.array(c) for c in (np.diff(offsets)[i], sequence + sequences, place)),
            ]
            if with_tokens:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(before, len(ids)).astype(np.int32)), pa.array(np.concatenate(pieces).astype(np.int32))))
            sequence += int(sequences[-1]) + 1
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tokens"][: len(columns)])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    found = docs.select(id_column, "text").mapInArrow(packed, schema + ", tokens array<int>" * with_tokens)
    return found.withColumnRenamed("id", id_column)


def _groups(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids and their offsets, for groups of documents."""
    names, ids, counts, held = [], [], [], 0
    for block in blocks(batches, size=ENCODE_BYTES):
        found, offsets = encoder(tokenizer, end_id).encode(block.column(1))
        names.append(block.column(0))
        ids.append(found)
        counts.append(np.diff(offsets))
        held += len(found)
        if held >= GROUP_TOKENS:
            yield pa.concat_arrays(names), np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(counts)))
            names, ids, counts, held = [], [], [], 0
    if held:
        yield pa.concat_arrays(names), np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(counts)))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    return pack_documents(spark.read.parquet(table_path(tables, "documents")), tokenizer_path(), with_tokens=False)
