"""Nearest neighbours against all distances, on vectors with clusters and many copies."""

import numpy as np
from pyspark.sql import functions as F

from listpanel.llm import neighbours as N

SCHEMA = "vec_id long, embedding array<float>, shard string"


def all_pairs(vectors, query):
    """The ten nearest other rows by comparing with every one."""
    v = np.asarray(vectors[query], np.float64)
    near = sorted((float(np.sqrt(((np.asarray(w, np.float64) - v) ** 2).sum())), i) for i, w in vectors.items() if i != query)
    return near[:10]


def found_for(df, queries, shards=None):
    out = {}
    for r in N.nearest_neighbours(df, queries, shards=shards).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_most_neighbours_are_found(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24)) * 4
    vectors = {i: (centres[i % 30] + rng.normal(size=24)).astype(np.float32).tolist() for i in range(6000)}
    vectors |= {i: vectors[3] for i in range(6000, 8000)}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA).repartition(7)
    found = found_for(df, df.where(F.col("vec_id") % 50 == 0), shards=3)
    assert set(found) == set(range(0, 8000, 50))
    hits = 0
    for query, near in found.items():
        want = all_pairs(vectors, query)
        assert len(near) == 10 and near == sorted(near)
        hits += len({i for _, i in near} & {i for _, i in want})
        for score, i in near:
            assert abs(score - np.linalg.norm(np.float64(vectors[i]) - np.float64(vectors[query]))) < 1e-9
    assert hits >= 0.95 * 10 * len(found)
    assert found[7000] == all_pairs(vectors, 7000)


def test_small_and_odd_tables(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (5, [0.0, 1.0]), (4, [2.0, 1.0]), (6, [0.0, 0.0]), (7, None), (8, [nan, 1.0]), (9, [None, 1.0])]
    df = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    root = 2**0.5
    want = {0: [(0.0, 1), (root, 4), (root, 5)], 4: [(root, 0), (root, 1), (2.0, 5)]}
    assert found_for(df, df.where("vec_id in (0, 4, 6, 7, 8, 9)")) == want
    assert found_for(df, df.where("vec_id = 0"), shards=4) == {0: want[0]}
    assert found_for(df.where("vec_id = 0"), df) == {i: [(s, 0)] for i, s in ((1, 0.0), (4, root), (5, root))}
    assert found_for(df.limit(0), df) == {} == found_for(df, df.limit(0))
