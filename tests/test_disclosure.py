"""Published tables: what readers could work out, by linear algebra over all shown counts and totals."""

import datetime as dt

import numpy as np
import pytest

from listpanel.plans import disclosure as P

AT = dt.date(2026, 6, 1)
AGES = [str(10 * k) for k in range(10)] + [None]


def known(hidden):
    """Hidden cells whose count follows from the totals of rows and columns, given all others."""
    cells = sorted(hidden)
    rows, columns = (sorted({c[k] for c in cells}) for k in (0, 1))
    sums = np.zeros((len(rows) + len(columns), len(cells)))
    for i, (r, c) in enumerate(cells):
        sums[rows.index(r), i] = sums[len(rows) + columns.index(c), i] = 1
    # A count is free if some change of hidden counts that keeps all totals moves it.
    _, values, free = np.linalg.svd(sums)
    free = free[(values > 1e-9).sum() :]
    return {c for i, c in enumerate(cells) if not len(free) or np.abs(free[:, i]).max() < 1e-9}


def check(spark, table):
    df = spark.createDataFrame([(f"P{p:02}", AT, AGES[a], "Male", int(n)) for p, row in enumerate(table) for a, n in enumerate(row)],
                               "GP_Practice_Code string, Effective_Snapshot_Date date, Age string, SEX string, Size long")
    got = P.publishable(df).collect()
    assert len(got) == table.size
    hidden, small = set(), set()
    for r in got:
        cell = int(r.GP_Practice_Code[1:]), P.GROUPS.index(r.Age_Group)
        n = table[cell]
        assert r.small == (1 <= n <= 4) and r.patients in (None, n)
        hidden |= {cell} if r.patients is None else set()
        small |= {cell} if r.small else set()
    assert small <= hidden
    return hidden, small


@pytest.mark.parametrize("seed", range(8))
def test_nothing_hidden_can_be_worked_out_and_nothing_more_is_hidden(spark, seed):
    rng = np.random.default_rng(seed)
    table = rng.integers(5, 500, (rng.integers(2, 14), 11)) * (rng.random((1, 11)) < 0.9)
    few = rng.random(table.shape) < [0.01, 0.03, 0.1, 0.3][seed % 4]
    table[few] = rng.integers(1, 5, few.sum())
    table[0, seed % 11] = 3
    hidden, small = check(spark, table)
    assert not known(hidden)
    for cell in hidden - small:
        assert known(hidden - {cell}), f"{cell} is hidden for nothing"


def test_one_practice_and_no_small_counts(spark):
    assert len(check(spark, np.full((1, 11), 50))[0]) == 11
    assert check(spark, np.full((3, 11), 50))[0] == set()
