"""Columns computed from texts in Arrow batches, added beside a table's own columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from listpanel.llm.words import BLOCK_BYTES, blocks


def with_computed(
    docs: DataFrame,
    added: dict[str, str],
    compute: Callable[..., Sequence[pa.Array]],
    inputs: Sequence[str] = ("text",),
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` returns for blocks of rows.

    ``added`` maps their names to types.  ``compute`` gets the ``inputs`` as
    Arrow arrays, the text first; blocks hold about ``size`` bytes of it.
    Columns of ``docs`` that have the name of an added one are replaced; all
    others pass through, whatever they are called.
    """
    kept = [c for c in docs.columns if c not in added]
    read = kept + [c for c in inputs if c not in kept]
    places = [read.index(c) for c in inputs]
    fields = [StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(kept)]
    fields += [StructField(f"a{i}", _parse_datatype_string(kind)) for i, kind in enumerate(added.values())]
    names = [f.name for f in fields]
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, column=f"c{places[0]}", size=size):
            found = compute(*[block.column(i) for i in places])
            yield pa.RecordBatch.from_arrays([*block.columns[:width], *found], names)

    source = docs.select(*[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(read)])
    return source.mapInArrow(run, StructType(fields)).toDF(*kept, *added)


def without_spans(texts: list[str | None], spans: list[list[tuple[int, int]] | None]) -> list[str | None]:
    """Each text without its spans, given as ascending, disjoint byte ranges."""
    out = []
    for text, cuts in zip(texts, spans):
        if text is not None and cuts:
            raw = text.encode()
            edges = [0, *(x for cut in cuts for x in cut), len(raw)]
            text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
        out.append(text)
    return out
