"""Peer practices against a comparison of all pairs."""

import datetime as dt
import math
import random

import pytest

from listpanel.operators import nearest
from listpanel.plans import attribution, peers
from tests.conftest import assert_same_rows, tables_dir


def all_pairs(points, k):
    out = []
    for code, p in points.items():
        near = sorted((round(math.dist(p, q), 9), other) for other, q in points.items() if other != code)
        out += [(code, rank, other, distance) for rank, (distance, other) in enumerate(near[:k], 1)]
    return out


@pytest.mark.parametrize("kind", ["spread", "equal", "few"])
def test_nearest_rows_equal_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest, "CELL_ROWS", 8)
    rng = random.Random(7)
    n = 4 if kind == "few" else 400
    points = {f"P{i:03}": (rng.gauss(0, 1) ** 3, float(rng.randrange(4)), rng.random()) for i in range(n)}
    if kind == "equal":
        points |= {f"Q{i}": (1.0, 2.0, 0.5) for i in range(50)}
    df = spark.createDataFrame([(c, *p) for c, p in points.items()], "code string, a double, b double, c double")
    assert_same_rows(nearest.nearest_rows(df, "code", ["a", "b", "c"], 5).collect(), all_pairs(points, 5))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matched_practices(spark, folder):
    path = tables_dir(folder)
    sizes = {}
    for r in spark.read.parquet(f"{path}/patient_list.parquet").where("Effective_Snapshot_Date = '2026-06-01'").collect():
        total, old = sizes.get(r.GP_Practice_Code, (0, 0))
        sizes[r.GP_Practice_Code] = total + r.Size, old + r.Size * (r.Age is not None and int(r.Age.rstrip("+")) >= 65)
    scores = attribution.practice_deprivation(spark, path).collect()
    latest = max(r.YEAR for r in scores)
    score = {r.PRACTICE_CODE: r.IMD_SCORE for r in scores if r.YEAR == latest and r.IMD_SCORE is not None}
    rows = {p: [math.log(t), o / t, score[p]] for p, (t, o) in sizes.items() if t > 0 and p in score}
    spreads = []
    for values in zip(*rows.values()):
        mean = sum(values) / len(values)
        spreads.append(math.sqrt(sum((v - mean) ** 2 for v in values) / len(values)))
    assert len(rows) > 1 and all(spreads)
    got = peers.matched_practices(spark, path)
    assert_same_rows(got.collect(), all_pairs({p: [v / s for v, s in zip(m, spreads)] for p, m in rows.items()}, 5))
