"""Jobs that follow lists over time, on hand-worked and random rows."""

import datetime as dt
import random
from fractions import Fraction

import numpy as np

from listpanel.plans import history as H
from tests.conftest import assert_same_rows

D = dt.date
PATIENTS = "GP_Practice_Code string, Effective_Snapshot_Date date, Age string, SEX string, Size long, Load_Ts timestamp_ntz"
PAYMENTS = "Practice_Code string, Effective_Snapshot_Date date, Metric string, Metric_Value double, Contract_Type string, Dispensing_Practice string, Practice_Rurality string"


def patients(spark, rows):
    return spark.createDataFrame([(p, d, age, sex, n, dt.datetime(2026, 1, 1)) for p, d, age, sex, n in rows], PATIENTS)


def test_payments_never_reach_back(spark):
    lists = patients(spark, [("A", D(2024, m, 1), "5", "Male", m) for m in (1, 3, 4, 4)] + [("B", D(2024, 3, 31), None, "x", 2)])
    metric = H.PAYMENT_METRIC
    rows = [("A", D(2024, 3, 1), metric, 5.0, "GMS", "No", None), ("A", D(2024, 3, 1), metric, None, "APMS", "No", None), ("A", D(2024, 4, 2), metric, 9.0, "GMS", "No", None),
            ("B", D(2024, 3, 31), metric, 1.0, "PMS", "Yes", "Rural"), ("B", D(2024, 3, 31), metric, 1.0, "GMS", "Yes", "Urban"), ("B", D(2024, 1, 1), "other", 7.0, "GMS", "No", None)]
    got = H.payments_known_then(lists, spark.createDataFrame(rows, PAYMENTS))
    a = (D(2024, 3, 1), 5.0, "GMS", "No", None)
    want = [("A", D(2024, 1, 1), 1, *[None] * 5), ("A", D(2024, 3, 1), 3, *a), ("A", D(2024, 4, 1), 8, *a), ("B", D(2024, 3, 31), 2, D(2024, 3, 31), 1.0, "GMS", "Yes", "Urban")]
    assert_same_rows(got.collect(), want)
    assert_same_rows(H.payments_known_then(lists, spark.createDataFrame(rows[:2] + rows[3:], PAYMENTS)).collect(), want)


def exact_break(points):
    """Best split of (month number, size) pairs by fractions."""

    def line(part):
        n, xs, ys = len(part), [Fraction(x) for x, _ in part], [Fraction(y) for _, y in part]
        mx, my = sum(xs) / n, sum(ys) / n
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        return sum((y - my - slope * (x - mx)) ** 2 for x, y in zip(xs, ys)), slope, lambda x: my + slope * (x - mx)

    if len(points) < 6 or line(points)[0] == 0:
        return None
    at = min(range(3, len(points) - 2), key=lambda k: (line(points[:k])[0] + line(points[k:])[0], k))
    (_, s1, before), (_, s2, after) = line(points[:at]), line(points[at:])
    x = points[at][0]
    return x, float(s1), float(s2), float(after(x) - before(x))


def test_breaks_equal_exact_arithmetic(spark):
    rng = random.Random(3)
    series = {"line": [(m, 7 * m + 100) for m in range(0, 40, 3)], "short": [(m, m * m) for m in range(5)], "even": [(m, (m - 4) ** 2) for m in range(9)],
              "step": [(m, 100_000_000 + 50_000_000 * (m > 8)) for m in range(20)]}
    for i in range(60):
        months = sorted(rng.sample(range(60), rng.randrange(1, 25)))
        series[f"r{i}"] = [(m, rng.choice([0, 1, 5, 160_000, rng.randrange(10_000)])) for m in months]
        series[f"t{i}"] = [(m, rng.randrange(3)) for m in months]
    rows = [(p, D(2020 + m // 12, m % 12 + 1, 15), "5", "Male", n) for p, points in series.items() for m, n in points]
    found = {r.GP_Practice_Code: r for r in H.trend_breaks(patients(spark, rows)).collect()}
    assert set(found) == set(series)
    for p, points in series.items():
        want, r = exact_break(points), found[p]
        assert r.months == len(points)
        if want is None:
            assert tuple(r)[2:] == (None,) * 4, p
        else:
            assert r.change_month == D(2020 + want[0] // 12, want[0] % 12 + 1, 1), p
            assert np.allclose([r.slope_before, r.slope_after, r.jump], want[1:], atol=1e-5), p


def test_cohorts_grow_older(spark):
    rows = [("A", D(2024, 6, 1), "5", "Male", 100), ("A", D(2025, 6, 1), "6", "male ", 98), ("A", D(2025, 6, 1), "5", "MALE", 200), ("A", D(2026, 6, 1), "6", "Male", 190),
            ("A", D(2024, 6, 1), "95+", "Female", 6), ("A", D(2024, 6, 1), "94", "Female", 4), ("A", D(2025, 6, 1), "95+", "Female", 5), ("A", D(2026, 6, 1), None, "Female", 50)]
    got = {(r.Sex, r.Age): tuple(r)[2:] for r in H.ageing_gaps(patients(spark, rows)).collect()}
    assert len(got) == 190
    assert got["MALE", 5] == (200, 190, 0.98, 196.0, -6.0)
    assert got["FEMALE", 94] == (5, 0, 0.5, 2.5, -2.5)
    assert got["FEMALE", 0] == (0, 0, None, None, None)


def test_totals_by_arrival(spark):
    rows = [("A", D(2025, 5, 1), "1", "Male", n, dt.datetime(*t)) for n, t in ((60, (2025, 6, 1)), (30, (2025, 6, 30, 23, 59)), (10, (2025, 8, 1)))]
    got = H.totals_by_arrival(spark.createDataFrame(rows, PATIENTS)).collect()
    assert_same_rows(got, [(D(2025, 5, 1), D(2025, 6, 1), 90, 90, 0.9), (D(2025, 5, 1), D(2025, 8, 1), 10, 100, 1.0)])
