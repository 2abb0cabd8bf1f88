"""Words of a text column as byte positions and 64-bit hashes, computed on whole Arrow buffers.

Word characters are given as a table over UTF-8 bytes.  Every byte of a
non-ASCII character is 0x80 or more, so a class that treats all non-ASCII
characters alike reads the same words from bytes as from characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_MASK = (1 << 64) - 1
_SEED = 0x9E3779B97F4A7C15
LONG_BYTES = 256
#: Which bits of eight bytes belong to a range that ends after 0 to 8 of them.
_KEPT_BITS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Each byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: ASCII letters and digits, and every non-ASCII character.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[65:91] = LETTERS_AND_DIGITS[97:123] = LETTERS_AND_DIGITS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a block of texts, in order; ``doc`` is the text's row, positions are bytes in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.bincount(self.doc, minlength=len(self.offsets) - 1)

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word; one entry more than there are texts."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``size`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash the bytes of each range, by default reading A-Z as a-z.

    Eight bytes at a time are scrambled into the hash.  The few ranges of more
    than ``LONG_BYTES`` go through BLAKE2 one by one, so no repetitive text of
    any length shares its hash with another.
    """
    read = np.zeros(len(data) + 8, np.uint8)
    read[: len(data)] = LOWER[data] if fold else data
    eight_from = np.ndarray(len(data) + 1, "<u8", read, strides=(1,))
    size = end - start
    hashes = mix(size.astype(np.uint64) + np.uint64(_SEED))
    long = np.flatnonzero(size > LONG_BYTES)
    open_ = np.flatnonzero(size <= LONG_BYTES)
    for k in range(0, LONG_BYTES, 8):
        open_ = open_[size[open_] > k]
        if not len(open_):
            break
        part = eight_from[start[open_] + k]
        part &= _KEPT_BITS[np.minimum(size[open_] - k, 8)]
        hashes[open_] = mix(hashes[open_] ^ part)
    for i in long.tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(read[start[i] : end[i]], digest_size=8).digest(), "little")
    return hashes


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of each text, with A-Z read as a-z."""
    data, offsets = text_buffer(texts)
    n = len(data)
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    stops = np.zeros(n + 1, dtype=bool)
    stops[1:] = inside
    stops[1:n] &= ~inside[1:]
    inner = edges[edges > 0]
    stops[inner] = inside[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = hash_ranges(data, start, end)
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, doc, start, end, hashes)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words, and the index of each run's first word.

    A text with fewer words, but not none, has one run: all its words.
    """
    n = len(words.hash)
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(min(size, n)):
        factor = factor * 0xD6E8FEB86659FD93 & _MASK
        part = words.hash[k:] * np.uint64(factor)
        if k:
            part[words.doc[k:] != words.doc[: n - k]] = 0
        total[: n - k] += part
    left = words.first[1:][words.doc] - np.arange(n)
    short = (words.counts < size)[words.doc] & (left == words.counts[words.doc])
    at = np.flatnonzero((left >= size) | short)
    return mix(total[at]), at


def lowered_words(text: str, word_bytes: np.ndarray = LETTERS_AND_DIGITS) -> list[bytes]:
    """The words of one text as bytes, with A-Z lower-cased."""
    table = bytes(np.where(word_bytes, LOWER, 32).astype(np.uint8))
    return [w for w in text.encode().translate(table).split(b" ") if w]
