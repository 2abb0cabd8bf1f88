"""Distributed ranks and buckets against a brute-force version in plain Python."""

import random

from pyspark.sql import functions as F

from listpanel.operators.ranking import equal_width_bin, ntile_of, ntile_rows, rank_rows


def brute_ntile(n, k):
    q, m = divmod(n, k)
    out = []
    for b in range(1, k + 1):
        out += [b] * (q + (1 if b <= m else 0))
    return out


def make_rows(seed=7, n=500):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        score = None if rnd.random() < 0.05 else float(rnd.choice([1, 2, 2, 2, 3, 5, 8]))  # many ties
        year = rnd.choice([2019, 2020, 2021])
        rows.append((f"P{i:04d}", year, score, float(rnd.randint(0, 50))))
    # one hot value holding a third of all rows
    rows += [(f"H{i:04d}", 2020, 4.0, 1.0) for i in range(n // 2)]
    return rows


def test_rank_and_running_sum_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "code string, year int, score double, w double").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("code").asc()]
    got = rank_rows(df, order, group=["year"], weight="w").collect()
    by = {}
    for code, year, score, w in rows:
        by.setdefault(year, []).append((code, score, w))
    expect = {}
    for year, items in by.items():
        items.sort(key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
        cum = 0.0
        for i, (code, score, w) in enumerate(items, 1):
            cum += w
            expect[code] = (i, len(items), cum, sum(x[2] for x in items))
    assert len(got) == len(rows)
    for r in got:
        rank, n, cum, total = expect[r["code"]]
        assert (r["_rank"], r["_n"]) == (rank, n)
        assert abs(r["_cum"] - cum) < 1e-9 and abs(r["_wtotal"] - total) < 1e-9


def test_ntile_matches_spark_ntile_definition(spark):
    for n, k in [(1, 5), (4, 5), (7, 3), (11, 5), (23, 10)]:
        df = spark.createDataFrame([(i,) for i in range(n)], "x int")
        got = [r["b"] for r in ntile_rows(df, [F.col("x").asc()], k, "b").orderBy("x").collect()]
        assert got == brute_ntile(n, k)
    # closed form on its own, for many sizes
    pairs = [(r, n) for n in range(1, 61) for r in range(1, n + 1)]
    df = spark.createDataFrame(pairs, "r long, n long")
    for k in (5, 10):
        got = df.select("r", "n", ntile_of(F.col("r"), F.col("n"), k).alias("b")).collect()
        for row in got:
            assert row["b"] == brute_ntile(row["n"], k)[row["r"] - 1]


def test_ntile_skips_missing_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (None,)], "x double")
    out = ntile_rows(df, [F.col("x").asc()], 3, "b", counted=F.col("x").isNotNull())
    got = sorted((r["x"] is None, r["x"], r["b"]) for r in out.collect())
    assert [g[2] for g in got] == [1, 1, 2, 3, None, None]


def test_rank_is_stable_under_repartition(spark):
    rows = make_rows(seed=3, n=300)
    base = spark.createDataFrame(rows, "code string, year int, score double, w double")
    order = [F.col("score").desc_nulls_last(), F.col("code").asc()]
    a = {r["code"]: r["_rank"] for r in rank_rows(base.repartition(1), order).collect()}
    b = {r["code"]: r["_rank"] for r in rank_rows(base.repartition(13, "code"), order).collect()}
    c = {r["code"]: r["_rank"] for r in rank_rows(base.repartition(5), order).collect()}
    assert a == b == c


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(0.55,), (0.65,), (0.75,), (0.85,), (1.0,)], "p double")
    lo, hi = F.lit(0.55), F.lit(1.0)
    got = [r[0] for r in df.select(equal_width_bin(F.col("p"), lo, hi, 10)).collect()]
    assert got == [1, 3, 5, 7, 10]
    noisy = spark.createDataFrame([(0.3,), (0.1 + 0.2,)], "p double").select(equal_width_bin(F.col("p"), F.lit(0.0), F.lit(1.0), 10))
    assert [r[0] for r in noisy.collect()] == [3, 3]
    same = spark.createDataFrame([(0.5,)], "p double").select(equal_width_bin(F.col("p"), F.lit(0.5), F.lit(0.5), 10))
    assert same.first()[0] == 5
