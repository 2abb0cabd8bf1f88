"""Licence notices in texts and what they allow together.

An Aho-Corasick automaton over each text's normalised words finds notice
phrases and licence tags.  The expression after a tag (``MIT OR (Apache-2.0
AND BSD-3-Clause)``) is read by a shunting-yard parser and valued by the
licences in it: the reader may choose between the sides of ``or``, both sides
of ``and`` bind, and ``with`` adds an exception that loosens a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from listpanel.llm.words import lowered_words
from listpanel.sources.tables import table_path

#: Phrases counted as base notices, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notice phrases and their labels.
OTHER_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc0": "cc0",
    "public domain": "public-domain",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: How freely text under a licence may be used, from 0 (not at all) to 1; by label.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
#: The value of a text without a notice, or of an identifier that is not listed.
UNKNOWN = 0.5

_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*(?=[^\n*])", re.IGNORECASE)
#: A full stop or a dash after an identifier belongs to the text around it.
_TOKEN = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?")
_NEXT_TOKEN = re.compile(rf"[^\S\n]*({_TOKEN.pattern})")
_STRENGTH = {"or": 1, "and": 2, "with": 3}
#: Identifiers without a version number that are no listed label.
_UNVERSIONED = frozenset(["0bsd", "beerware", "curl", "ftl", "icu", "ijg", "json", "libpng", "ncsa", "ntp", "openssl", "postgresql", "ruby", "unlicense", "vim", "w3c", "wtfpl", "x11", "xnet", "zlib"])
_VERSIONED = re.compile(r"[a-z0-9.]+(?:-[a-z0-9.]+)*-[0-9][a-z0-9.]*(?:-[a-z0-9.]+)*\+?\Z")


@lru_cache
def _phrases() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *OTHER_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def is_identifier(word: str) -> bool:
    """Whether a word in lower case names a licence or an exception: listed, with a version number, or a local ``LicenseRef-`` name."""
    listed = word in _UNVERSIONED or any(word == k or word.startswith((f"{k}-", f"{k}+")) for k in FREEDOM)
    return listed or word.startswith("licenseref-") or word.endswith("-exception") or bool(_VERSIONED.match(word))


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its longest listed beginning, else the identifier in lower case."""
    name = identifier.lower()
    fits = [k for k in FREEDOM if name == k or name.startswith((f"{k}-", f"{k}+"))]
    return max(fits, key=len, default=name)


def to_postfix(expression: str) -> list[str]:
    """Order a licence expression for evaluation; raises ``ValueError`` if it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        operator = token.lower()
        if (token == "(" or operator not in (*_STRENGTH, ")")) != operand_next:
            raise ValueError(f"misplaced {token!r} in {expression!r}")
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError(f"unopened bracket in {expression!r}")
            waiting.pop()
        elif operator in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[operator]:
                output.append(waiting.pop())
            waiting.append(operator)
            operand_next = True
        else:
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError(f"unfinished expression {expression!r}")
    return output + waiting[::-1]


def expression_at(text: str, start: int) -> str:
    """The longest valid licence expression that begins at ``start`` and ends in the same line; empty if there is none."""
    end = at = start
    depth, operand_next = 0, True
    while token := _NEXT_TOKEN.match(text, at):
        word = token[1].lower()
        if (word == "(" or word not in (*_STRENGTH, ")")) != operand_next or (word == ")" and not depth):
            break
        if word not in (*_STRENGTH, "(", ")") and not is_identifier(word):
            break
        at = token.end()
        depth += (word == "(") - (word == ")")
        operand_next = word == "(" or word in _STRENGTH
        if not depth and not operand_next:
            end = at
    return text[start:end]


def freedom_of(expression: str) -> tuple[float, set[str]]:
    """The value of a licence expression and the labels in it; ``(UNKNOWN, set())`` if it is malformed."""
    try:
        ordered = to_postfix(expression)
    except ValueError:
        return UNKNOWN, set()
    values: list[float] = []
    labels: set[str] = set()
    for i, token in enumerate(ordered):
        if token in _STRENGTH:
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + 0.1)}[token])
        else:
            exception = i + 1 < len(ordered) and ordered[i + 1] == "with"
            label = label_of(token)
            values.append(FREEDOM.get(label, UNKNOWN))
            if not exception:
                labels.add(label)
    return values[0], labels


def read_notices(text: str) -> tuple[int, list[tuple[int, str]], set[str], float]:
    """Word count, (word index, label) of each base notice, all labels, and the text's value."""
    words = lowered_words(text)
    line = " ".join(["", *(w.decode() for w in words), ""]) if words else ""
    found: list[tuple[int, int, str]] = []
    at = index = 0
    for last, phrase in sorted((end - len(p) - 1, p) for end, p in _phrases().iter(line)):
        index += line.count(" ", at, last)
        at = last
        found.append((index, index + phrase.count(" ") + 1, phrase))
    places = [(i, BASE_PHRASES[p]) for i, _, p in found if p in BASE_PHRASES]
    # "cc by nc" also holds "cc by": only the longer of two nested notices speaks.
    whole, reach = set(), 0
    for _, end, phrase in sorted(found, key=lambda f: (f[0], -f[1])):
        if end > reach:
            whole.add(phrase)
            reach = end
    named = {BASE_PHRASES.get(p) or OTHER_PHRASES[p] for p in whole - {TAG}}
    values = [FREEDOM[x] for x in named]
    labels = named | {x for _, x in places}
    if f" {TAG} " in line:
        for tagged in _TAGGED.finditer(text):
            value, tags = freedom_of(expression_at(text, tagged.end()))
            values.append(value)
            labels |= tags
    return len(words), places, labels, min(values, default=UNKNOWN)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [read_notices(t or "") for t in batch.column(1).to_pylist()]
        starts = [[i for i, _ in places] for _, places, _, _ in rows]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([len(s) for s in starts], pa.int64()),
                pa.array([min(s, default=None) for s in starts], pa.int64()),
                pa.array([max(s, default=None) for s in starts], pa.int64()),
                pa.array([",".join(sorted({x for _, x in r[1]})) for r in rows], pa.string()),
                pa.array([",".join(sorted(r[2])) for r in rows], pa.string()),
                pa.array([r[3] for r in rows], pa.float64()),
            ],
            ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )


def licence_notices(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Licence notices of every text, one row per input row.

    Returns ``id_column``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (the smallest and largest word index at
    which one starts, from 0; null without any), ``base_labels``, ``labels``
    (those of other notices and tags too) and ``score``: the value of all
    notices together, each of which binds.  A text without notices, a null
    one included, has no labels and the score ``UNKNOWN``.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(id_column, "text").mapInArrow(
        _scan,
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
    return found.withColumnRenamed("id", id_column)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document."""
    return licence_notices(spark.read.parquet(table_path(tables, "documents")))
