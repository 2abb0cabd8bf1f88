"""Personal data in texts, found from anchors.

An Aho-Corasick automaton finds short anchors in one pass: at-signs, URL
schemes, digits and cues such as ``password=``.  A local parser for each kind
of anchor then expands to the boundaries around it and validates what it
finds, so the cost of parsing follows the number of anchors, not the text.

Spans are ``kind:start:end`` in code points, end exclusive.  Within one kind
they are leftmost and do not overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.sources.tables import table_path

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds beyond the four base ones: credentials in URLs, account numbers after a cue, and secrets.
CUED_KINDS = ("login", "account", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = {
    # No address begins inside a run of digits; saying so keeps long runs cheap.
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBER_PART = frozenset("0123456789 .()+-")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@")
_ACCOUNT = re.compile(r"[\s:#=]*([0-9][0-9 -]{4,}[0-9])(?![A-Za-z0-9])")
_SOCIAL = re.compile(r"[\s:#=]*((?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})(?![A-Za-z0-9])")
_BANK = re.compile(r"[\s:#=]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9])+)")
#: Characters in an international bank account number, by country.
_BANK_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22,
    "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22,
    "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30,
    "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31,
    "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
_SECRET = re.compile(r"[\s:=\"']*([^\s\"',;]{8,})")
_KEY_ID = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
_SCHEMES = ("http://", "https://", "ftp://", "ssh://", "postgres://", "mysql://")
_ACCOUNT_CUES = ("account number", "account no", "passport")
_SOCIAL_CUES = ("social security number", "social security no", "social security", "ssn")
_BANK_CUES = ("iban", *_ACCOUNT_CUES[:2])
#: What sets a secret apart from a word: a digit, a capital after the first letter, or a sign that prose doesn't use.
_NOT_PROSE = re.compile(r"[0-9]|(?<=.)[A-Z](?=.*[a-z])|[a-z].*[A-Z]|[=+$%^&*@#~_|\\<>{}\[\]]")
_SECRET_CUES = ("password=", "password:", "passwd=", "token =", "token=", "api_key=", "api_key =", "secret=", "secret =")


@lru_cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    for digit in "0123456789":
        found.add_word(digit, ("number", 1))
    for kind, cues in (("login", _SCHEMES), ("account", sorted({*_ACCOUNT_CUES, *_SOCIAL_CUES, *_BANK_CUES})), ("secret", _SECRET_CUES), ("key id", ("akia",))):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def _ascii_lower(text: str) -> str:
    # str.lower can change the length of a text, which would shift positions; on bytes it changes A to Z alone.
    return text.lower() if text.isascii() else text.encode(errors="surrogatepass").lower().decode(errors="surrogatepass")


def passes_luhn(digits: str) -> bool:
    """Whether a string of digits ends in its Luhn check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [p.lstrip("0") or "0" for p in found.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = "".join(c for c in found if c in "0123456789")
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _email(text: str, at: int, since: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at`` that begins no earlier than ``since``."""
    start = at
    while start > since and text[start - 1] in _LOCAL_PART:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def _bank_account(text: str, at: int) -> tuple[int, int] | None:
    """An international account number of its country's length whose check digits are right, with single spaces or none."""
    m = _BANK.match(text, at, at + 80)
    size = m and _BANK_LENGTHS.get(m[1][:2])
    if not size:
        return None
    start = end = m.start(1)
    number = ""
    while len(number) < size and end < m.end():
        number += text[end].strip()
        end += 1
    whole = len(number) == size and not text[end : end + 1].isalnum()
    return (start, end) if whole and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else None


def _account(text: str, at: int, cue: str) -> tuple[int, int] | None:
    """The account number that follows a cue, if it is one of the cue's kind."""
    if cue in _BANK_CUES and (found := _bank_account(text, at)):
        return found
    pattern = _SOCIAL if cue in _SOCIAL_CUES else _ACCOUNT if cue in _ACCOUNT_CUES else None
    m = pattern and pattern.match(text, at)
    return m.span(1) if m else None


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in one text.

    Numbers are read from the longest run of digits and number punctuation
    around a digit: no address, card or phone number reaches past such a run.
    """
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in (*BASE_KINDS, *CUED_KINDS)}
    email_end = number_end = 0
    for last, (kind, size) in _anchors().iter(_ascii_lower(text)):
        if kind == "number":
            if last < number_end:
                continue
            start, number_end = last, last + 1
            while start > 0 and text[start - 1] in _NUMBER_PART:
                start -= 1
            while number_end < len(text) and text[number_end] in _NUMBER_PART:
                number_end += 1
            for k, pattern in _NUMERIC.items():
                spans[k] += [m.span() for m in pattern.finditer(text, start, number_end) if _valid(k, m[0])]
        elif kind == "email":
            if last >= email_end and (found := _email(text, last, email_end)):
                spans["email"].append(found)
                email_end = found[1]
        elif kind == "key id":
            if m := _KEY_ID.match(text, last - size + 1):
                spans["secret"].append(m.span())
        elif not spans[kind] or last + 1 >= spans[kind][-1][1]:
            if kind == "account":
                found = _account(text, last + 1, _ascii_lower(text[last + 1 - size : last + 1]))
            elif m := (_LOGIN if kind == "login" else _SECRET).match(text, last + 1):
                found = (m.start(), m.end() - 1) if kind == "login" else m.span(1)
                found = found if kind == "login" or _NOT_PROSE.search(m[1]) else None
            else:
                found = None
            if found:
                spans[kind].append(found)
    return spans


def _joined(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in kinds for a, b in sorted(spans[k]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [find_spans(t or "") for t in batch.column(1).to_pylist()]
        columns = [batch.column(0), *(pa.array([len(r[k]) for r in rows], pa.int64()) for k in BASE_KINDS)]
        columns.append(pa.array([_joined(r, BASE_KINDS) for r in rows], pa.string()))
        columns.append(pa.array([_joined(r, (*BASE_KINDS, *CUED_KINDS)) for r in rows], pa.string()))
        yield pa.RecordBatch.from_arrays(columns, ["id", *(f"n_{k}" for k in BASE_KINDS), "base_spans", "spans"])


def personal_data(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Personal data of every text: counts and spans.

    Returns ``id_column``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_spans`` (those four kinds) and ``spans`` (all kinds), one row per
    input row.  A null or empty text has no spans.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    found = docs.select(id_column, "text").mapInArrow(_scan, f"id {kind}, {counts}, base_spans string, spans string")
    return found.withColumnRenamed("id", id_column)


def mask(text: str) -> str:
    """``text`` with every span replaced by its kind in square brackets; overlapping spans become one."""
    found = sorted((a, b, k) for k, spans in find_spans(text).items() for a, b in spans)
    out, at = [], 0
    for a, b, k in found:
        if a >= at:
            out += [text[at:a], f"[{k}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans of the base kinds."""
    found = personal_data(spark.read.parquet(table_path(tables, "documents")))
    return found.select(
        "doc_id", *(f"n_{k}" for k in BASE_KINDS), F.sha2(F.col("base_spans"), 256).alias("base_sha256"), "spans"
    )
