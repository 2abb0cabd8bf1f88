"""Vector codes against a plain computation with Python integers."""

import math

import numpy as np
import pyarrow as pa
import pytest

from listpanel.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors):
    """Codebooks, codes and errors of ``{id: vector}``, one distance at a time."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    size = len(next(iter(whole.values()))) // 16
    parts = {i: [v[k * size : (k + 1) * size] for k in range(16)] for i, v in whole.items()}
    books = [[p[k] for p in list(parts.values())[:64]] for k in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(2):
        for k in range(16):
            members = [[] for _ in books[k]]
            for p in parts.values():
                members[nearest(p[k], books[k])[1]].append(p[k])
            books[k] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, books[k])]
    found = {i: [nearest(p[k], books[k]) for k in range(16)] for i, p in parts.items()}
    return books, {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("size", [1, 3, 4])
def test_codes_equal_plain_arithmetic(spark, size):
    rng = np.random.default_rng(size)
    # Few distinct values, so that many distances tie.
    vectors = {int(i): (rng.integers(-6, 6, 16 * size) / 8 + (i % 5)).astype(np.float32).tolist() for i in rng.permutation(300)}
    rows = [(i, v, i % 7 or None) for i, v in vectors.items()]
    odd = [(1000, None, 1), (1001, [None] * 16 * size, 1), (1002, [float("nan")] * 16 * size, 1), (1003, [float("inf")] * 16 * size, 1)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    books = V.train_codebooks(df)
    want_books, want = plain_codes(vectors)
    assert books.tolist() == want_books
    coded = V.encode_vectors(df, books)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert coded.columns == ["vec_id", "embedding", "label", "code", "error"]


def test_few_vectors_are_restored(spark):
    df = spark.createDataFrame([(i, [float(i)] * 20, None) for i in range(3)], SCHEMA)
    books = V.train_codebooks(df)
    rows = V.encode_vectors(df, books).orderBy("vec_id").collect()
    assert [r.error for r in rows] == [0, 0, 0]
    restored = V.decode_vectors(pa.array([r.code for r in rows]), books)
    assert restored[:, :20].tolist() == [[float(i)] * 20 for i in range(3)]


def test_no_vectors(spark):
    for rows in ([], [(1, None, None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert V.encode_vectors(df, V.train_codebooks(df)).collect() == []


def test_coefficients_keep_distances():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-99, 99, (2, 50, 5))
    assert (((V.transformed(a) - V.transformed(b)) ** 2).sum(1) == 8 * ((a - b) ** 2).sum(1)).all()
