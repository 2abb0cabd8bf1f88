"""Repair the structure of conversations with the fewest and cheapest edits.

A conversation is sound when an optional system turn is followed by pairs of a
user and an assistant turn, or when it is empty.  Turns can be kept, given
another role, deleted or inserted, each at a cost, and blank or repeated turns
must go.  The cheapest edits are a shortest path over four states (what the
last kept turn was), as in the Viterbi algorithm.

The path is found in chunks of consecutive turns, so that a conversation of any
length is spread over many tasks.  Every chunk computes its costs backwards
from a guess of the costs behind it.  Fix-up passes replace guesses by what the
next chunk has found, until these differ by constants only, which change no
decision.  Edits are then traced forwards for each state that a chunk can be
entered in, and the traces are stitched together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpanel.llm.arrow import with_computed
from listpanel.session import pin

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must follow each state; a system turn may also stand at the start.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
ROLE = {USER: "user", ASSISTANT: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 3, 2, 2, 1
#: What a conversation that ends in each state still needs.
END_COSTS = [0, 2 * INSERT_COST, INSERT_COST, 0]
CHUNK_BITS = 12
_NEVER = 1 << 20
_PAD = 16


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per symbol (initial and fault) and state: costs of keeping and of renaming a turn, the state after keeping it, and the cheapest way from each state to each other."""
    keep, rename = (np.full((_PAD + 1, 4), _NEVER, np.int32) for _ in range(2))
    kept = np.zeros((_PAD + 1, 4), np.int64)
    step = np.full((_PAD + 1, 4, 4), _NEVER, np.int32)
    step[_PAD][np.diag_indices(4)] = 0
    for symbol in range(_PAD):
        initial, fault = divmod(symbol, 4)
        for state in range(4):
            edits = [(DELETE_COST, state)]
            if fault in (SOUND, TRUNCATED):
                late = TRUNCATED_COST * (fault == TRUNCATED)
                rename[symbol, state] = RENAME_COST + late
                edits.append((rename[symbol, state], FOLLOWS[state]))
                role = (SYSTEM, USER, ASSISTANT, None)[initial]
                if role == FOLLOWS[state] or (role == SYSTEM and state == START):
                    keep[symbol, state], kept[symbol, state] = late, role
                    edits.append((late, role))
            for cost, after in edits:
                step[symbol, state, after] = min(step[symbol, state, after], cost)
        for _ in range(2):  # turns may be inserted first
            step[symbol] = np.minimum(step[symbol], INSERT_COST + step[symbol][FOLLOWS])
    return keep, kept, rename, step


_KEEP, _KEPT, _RENAME, _STEP = _tables()


def _matrix(symbols: list[str]) -> np.ndarray:
    """Chunks as rows of symbols, padded to the longest."""
    out = np.full((len(symbols), max(map(len, symbols))), _PAD, np.int64)
    for row, text in zip(out, symbols):
        row[: len(text)] = np.frombuffer(text.encode(), np.uint8) - 65
    return out


def costs_behind(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from each place and state of each chunk to its end, where ``ends`` holds the costs behind it."""
    n, length = symbols.shape
    out = np.empty((length + 1, n, 4), np.int32)
    out[length] = ends
    for i in reversed(range(length)):
        out[i] = (_STEP[symbols[:, i]] + out[i + 1][:, None, :]).min(2)
    return out


def least_edits(symbols: np.ndarray, costs: np.ndarray, state: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of the cheapest edits from ``state``, the state after each chunk, and the cost.

    Each letter leads to one state, so taking the least letter on a cheapest
    path at every step gives the least of all cheapest edit strings.
    """
    n, length = symbols.shape
    rows, states = np.arange(n), np.full(n, state)
    letters, spent = np.zeros((n, length, 3), np.uint8), np.zeros(n, np.int64)
    for i in range(length):
        symbol, now, then = symbols[:, i], costs[i], costs[i + 1]
        unread = symbol != _PAD
        for slot in range(3):
            here, follows = now[rows, states], FOLLOWS[states]
            delete = unread & (here == DELETE_COST + then[rows, states])
            insert = unread & ~delete & (here == INSERT_COST + now[rows, follows])
            kept = _KEPT[symbol, states]
            keep = unread & ~delete & ~insert & (here == _KEEP[symbol, states] + then[rows, kept])
            rename = unread & ~delete & ~insert & ~keep
            choice = [delete, insert, keep, rename]
            letters[:, i, slot] = np.select(choice, [68, 73, 75, 82])
            spent += np.select(choice, [DELETE_COST, INSERT_COST, _KEEP[symbol, states], _RENAME[symbol, states]])
            states = np.select([keep, insert | rename], [kept, follows], states)
            unread = insert
            if not unread.any():
                break
    return letters, states, spent


def _in_groups(symbols: pa.Array, compute) -> list:
    """Results of ``compute(matrix, places)`` for chunks of similar length together."""
    texts = symbols.to_pylist()
    out: list = [None] * len(texts)
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    at = 0
    while at < len(order):
        to = at + 1
        while to < len(order) and (to - at + 1) * len(texts[order[to]]) <= 1 << 18:
            to += 1
        places = order[at:to]
        for place, value in zip(places, compute(_matrix([texts[i] for i in places]), places)):
            out[place] = value
        at = to
    return out


def _starts(symbols: pa.Array, ends: pa.Array, starts: pa.Array, stale: pa.Array) -> list[pa.Array]:
    """Costs before each chunk, less their minimum; only stale ones are computed."""
    out, behind, fresh = starts.to_pylist(), ends.to_pylist(), np.flatnonzero(stale.to_numpy(zero_copy_only=False))

    def compute(matrix: np.ndarray, places: list[int]) -> list[list[int]]:
        first = costs_behind(matrix, np.array([behind[fresh[i]] for i in places], np.int32))[0]
        return (first - first.min(1, keepdims=True)).tolist()

    if len(fresh):
        for place, found in zip(fresh, _in_groups(symbols.take(pa.array(fresh)), compute)):
            out[place] = found
    return [pa.array(out, pa.list_(pa.int32()))]


def _traces(symbols: pa.Array, ends: pa.Array) -> list[pa.Array]:
    """For each state that a chunk can be entered in: its edits, the state after it and their cost."""
    behind = ends.to_pylist()

    def compute(matrix: np.ndarray, places: list[int]) -> list[list[dict]]:
        costs = costs_behind(matrix, np.array([behind[i] for i in places], np.int32))
        found = [least_edits(matrix, costs, state) for state in range(4)]
        return [
            [{"edits": letters[k][letters[k] > 0].tobytes().decode(), "after": int(after[k]), "cost": int(cost[k])} for letters, after, cost in found]
            for k in range(len(places))
        ]

    kind = pa.list_(pa.struct([("edits", pa.string()), ("after", pa.int32()), ("cost", pa.int64())]))
    return [pa.array(_in_groups(symbols, compute), kind)]


def _stitched(chunks: pa.Array) -> list[pa.Array]:
    """Edits and cost of whole conversations, following the state from chunk to chunk."""
    audits, costs = [], []
    for traces in chunks.to_pylist():
        state, cost, edits = START, 0, []
        for chunk in traces:
            taken = chunk["traces"][state]
            edits.append(taken["edits"])
            cost += taken["cost"]
            state = taken["after"]
        audits.append("".join(edits) + "I" * (END_COSTS[state] // INSERT_COST))
        costs.append(cost + END_COSTS[state])
    return [pa.array(audits, pa.string()), pa.array(costs, pa.int64())]


def _order() -> list[Column]:
    """Order of turns in a conversation; equal turns are ordered by role and content, so copies stand together."""
    return [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))


def _placed(turns: DataFrame) -> DataFrame:
    """One small row per turn with its place in the order of all turns, its initial and its fault, without the text."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    truncated = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    small = _turns(turns).select("conv_id", "turn", "role", "digest", blank.alias("blank"), truncated.alias("truncated"))
    placed = pin(small.orderBy(*_order()).withColumn("place", F.monotonically_increasing_id()))
    # A minimum per distinct turn joined back on the unique place: a turn repeated very often gathers nowhere.
    first = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    return placed.join(first, "place", "left").select("conv_id", "turn", "place", initial.alias("initial"), fault.alias("fault"))


def _chunks(rows: DataFrame) -> DataFrame:
    """Turns as strings of one letter each, cut so that no chunk has more than ``2 ** CHUNK_BITS``."""
    symbol = F.char(65 + 4 * F.col("initial") + F.col("fault"))
    chunks = rows.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol")))).alias("turns"))
    return pin(chunks.select("conv_id", "chunk", F.array_join("turns.symbol", "").alias("symbols")))


def _costed(chunks: DataFrame) -> DataFrame:
    """Chunks with ``ends``, the costs behind them up to a constant."""
    known, guess = (F.lit(v).cast("array<int>") for v in (END_COSTS, [0] * 4))
    following = Window.partitionBy("conv_id").orderBy("chunk")
    links = chunks.select("conv_id", "chunk").withColumn("next", F.lead("chunk").over(following))
    # Chunk numbers grow with the order of all turns; one number may hold parts of several conversations.
    state = chunks.join(links.select(F.col("conv_id").alias("_c"), F.col("chunk").alias("_k"), "next"), F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("chunk") == F.col("_k"))).drop("_c", "_k")
    state = state.select("*", F.when(F.col("next").isNull(), known).otherwise(guess).alias("ends"), F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("stale"))
    while True:
        state = pin(with_computed(state, {"starts": "array<int>"}, _starts, ("symbols", "ends", "starts", "stale")))
        if state.where("next is not null and stale").isEmpty():
            return state
        found = state.select(F.col("conv_id").alias("_c"), F.col("chunk").alias("_k"), F.col("starts").alias("found"))
        joined = state.join(found, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("next") == F.col("_k")), "left")
        ends = F.coalesce("found", "ends")
        state = joined.select("conv_id", "chunk", "symbols", "next", ends.alias("ends"), "starts", (ends != F.col("ends")).alias("stale"))


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and its cheapest repair.

    - ``gaps``: numbers missing between the lowest and the highest turn
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no text, role and text seen earlier, no final ``.!?``
    - ``illegal``: neighbouring turns whose roles may not follow each other
    - ``cost``, ``audit``: edits in order: ``K`` keep, ``R`` give the role that fits, ``D`` delete, ``I`` insert an empty turn;
      of equally cheap ones the least in alphabetical order

    Null roles and texts count as empty, null turns come first, rows of a null
    ``conv_id`` are one conversation, and other columns are ignored.
    """
    rows = pin(_placed(turns))
    chunks = _costed(_chunks(rows))
    traced = with_computed(chunks, {"traces": "array<struct<edits:string,after:int,cost:long>>"}, _traces, ("symbols", "ends"))
    last = F.lag(F.right("symbols", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("chunk"))
    pairs = chunks.select("conv_id", "chunk", "symbols").withColumn("symbols", F.concat(F.coalesce(last, F.lit("")), "symbols"))
    # Initials in blocks of four letters; overlapping pairs are counted by looking ahead.
    legal = F.regexp_count("symbols", F.lit("[A-D](?=[E-H])|[E-H](?=[I-L])|[I-L](?=[E-H])"))
    illegal = pairs.groupBy("conv_id").agg(F.sum(F.length("symbols") - 1 - legal).alias("illegal"))
    whole = traced.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "traces"))).alias("chunks"))
    audits = whole.select("conv_id", F.lit("").alias("text"), "chunks")
    audits = with_computed(audits, {"audit": "string", "cost": "long"}, lambda _, c: _stitched(c), ("text", "chunks")).drop("text", "chunks")
    turn = F.col("turn")
    span = F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)
    counts = [F.count_if(F.col("fault") == f).alias(n) for f, n in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))]
    faults = rows.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *counts)
    for table, name in ((illegal, "_i"), (audits, "_a")):
        faults = faults.join(table.withColumnRenamed("conv_id", name), F.col("conv_id").eqNullSafe(F.col(name))).drop(name)
    return faults.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain, in order: ``conv_id``, ``position`` from 0, ``edit``, ``role``, ``text``.

    ``audits`` is what ``conversation_audits`` found for the same turns.  A
    conversation's turns leave in order and together, from one task that reads
    them as a stream and holds one batch at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    nothing = F.lit(None)
    edits = audits.select("conv_id", nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"), F.col("audit").alias("text"), nothing.cast("binary").alias("digest"), F.lit(0).alias("kind"))
    both = edits.unionByName(_turns(turns.withColumn("turn", F.col("turn").cast("long"))).withColumn("kind", F.lit(1)))
    order = _order()
    streamed = both.repartition("conv_id").sortWithinPartitions(order[0], "kind", *order[1:]).select("conv_id", "kind", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            ids, edit_column, roles, texts, source = [], [], [], [], []

            def insert() -> None:
                nonlocal at, state, position
                while audit[at : at + 1] == "I":
                    state = int(FOLLOWS[state])
                    add("I", ROLE[state], "")
                    at += 1

            def add(edit: str, role: str, text: str) -> None:
                nonlocal position
                source.append(row)
                ids.append(position)
                edit_column.append(edit)
                roles.append(role)
                texts.append(text)
                position += 1

            for row, (is_turn, role, text) in enumerate(zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))):
                if not is_turn:
                    audit, at, state, position = text, 0, START, 0
                    insert()
                    continue
                edit = audit[at]
                at += 1
                if edit == "R":
                    state = int(FOLLOWS[state])
                    add(edit, ROLE[state], text)
                elif edit == "K":
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    add(edit, role, text)
                insert()
            columns = [batch.column(0).take(pa.array(source, pa.int64())), pa.array(ids, pa.int64()), *(pa.array(c, pa.string()) for c in (edit_column, roles, texts))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "edit", "role", "text"])

    return streamed.mapInArrow(run, f"conv_id {kind}, position long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the SHA-256 of its ``role:text`` lines, for turns as ``repaired_turns`` returns them.

    A digest reads its input in order, so each conversation streams through one task.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        for batch in batches:
            ids, sums = [], []
            for conv, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if position == 0:
                    if digest is not None:
                        ids.append(open_id)
                        sums.append(digest.hexdigest())
                    open_id, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(sums, pa.string())], ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], batch.column(0).type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conversation_audits`` with the digest of each repaired conversation, one row for each ``conv_id`` in ``conversations``.

    A conversation that has no turns, or keeps none, has the digest of an empty text.
    """
    audits = pin(conversation_audits(turns))
    digests = conversation_digests(repaired_turns(turns, audits))
    out = conversations.select("conv_id").distinct()
    for table, name in ((audits, "_a"), (digests, "_d")):
        out = out.join(table.withColumnRenamed("conv_id", name), F.col("conv_id").eqNullSafe(F.col(name)), "left").drop(name)
    zeros = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.lit(hashlib.sha256(b"").hexdigest())
    return out.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
