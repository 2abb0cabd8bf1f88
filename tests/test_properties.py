"""Properties of the period statistics on generated patient lists, odd rows included."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listpanel.functions.ages import DECADE_BANDS
from listpanel.operators.ranking import ntile_rows
from listpanel.plans.demographics import period_stats, reconcile_totals
from listpanel.sources.schemas import PATIENT_LIST
from tests.conftest import assert_same_rows

AGE_COLUMNS = [name for name, _, _ in DECADE_BANDS]
DATES = [dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1)]
VALID_AGES = st.one_of(st.integers(0, 94).map(str), st.just("95+"))
ODD_AGES = st.sampled_from([None, "", " 5", "4.5", "-1", "abc", "95 +"])
SEXES = st.sampled_from(["Male", "FEMALE", "female ", "M", "Unknown", "Indeterminate"])
LOAD = dt.datetime(2026, 7, 1)
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows_strategy(ages):
    row = st.tuples(st.sampled_from(["A1", "B2", "C3"]), st.sampled_from(DATES), ages, SEXES, st.integers(0, 500))
    # A row drawn twice is kept twice, as a repeated delivery row would be.
    return st.lists(row, min_size=1, max_size=25).map(lambda rs: rs + rs[:2])


def frame(spark, rows):
    return spark.createDataFrame([r + (LOAD,) for r in rows], PATIENT_LIST)


@SLOW
@given(rows=rows_strategy(st.one_of(VALID_AGES, ODD_AGES)))
def test_practice_totals_add_up_to_national_totals(spark, rows):
    patients = frame(spark, rows)
    for grain in ("monthly", "yearly", "financial"):
        practice = period_stats(patients, grain, "practice")
        summed = practice.groupBy("Period").agg(*[F.sum(c).alias(c) for c in ["Total_Size", "Male_Count", "Female_Count", *AGE_COLUMNS]])
        assert_same_rows(summed.collect(), period_stats(patients, grain, "overall").collect())
    assert all(r.difference == 0 for r in reconcile_totals(patients).collect())


@SLOW
@given(rows=rows_strategy(VALID_AGES))
def test_age_bands_add_up_when_every_age_is_valid(spark, rows):
    for r in period_stats(frame(spark, rows), "monthly", "practice").collect():
        assert sum(r[c] for c in AGE_COLUMNS) == r.Total_Size
        assert r.Male_Count + r.Female_Count <= r.Total_Size


@SLOW
@given(rows=rows_strategy(st.one_of(VALID_AGES, ODD_AGES)), parts=st.integers(1, 7))
def test_period_stats_do_not_depend_on_partitioning(spark, rows, parts):
    patients = frame(spark, rows)
    for level in ("practice", "overall"):
        whole = period_stats(patients.coalesce(1), "financial", level, "percentages").collect()
        split = period_stats(patients.repartition(parts), "financial", level, "percentages").collect()
        assert_same_rows(split, whole)


@SLOW
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40), buckets=st.integers(1, 7))
def test_bucket_sizes_differ_by_at_most_one(spark, values, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    out = ntile_rows(df, [F.col("v").asc(), F.col("id").asc()], buckets, "b", counted=F.col("v").isNotNull()).collect()
    sizes = {}
    for r in out:
        assert (r.b is None) == (r.v is None)
        if r.b is not None:
            sizes[r.b] = sizes.get(r.b, 0) + 1
    counted = sum(v is not None for v in values)
    assert sum(sizes.values()) == counted
    if counted:
        assert sorted(sizes) == list(range(1, min(buckets, counted) + 1))
        assert max(sizes.values()) - min(sizes.values()) <= 1
        ordered = [sizes[k] for k in sorted(sizes)]
        assert ordered == sorted(ordered, reverse=True)


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(DATES),
                               st.one_of(st.none(), st.integers(0, 50))), min_size=1, max_size=30))
def test_two_period_change_matches_brute_force(spark, rows):
    from listpanel.operators.change import two_period_change

    start, end = DATES[0], DATES[3]
    df = spark.createDataFrame(rows, "seg string, Period date, v bigint")
    got = {r.seg: tuple(r)[1:] for r in two_period_change(df, "seg", "Period", "v", start, end).collect()}
    want = {}
    for seg in {r[0] for r in rows if r[1] in (start, end)}:
        def total(day):
            vals = [r[2] for r in rows if r[0] == seg and r[1] == day and r[2] is not None]
            return sum(vals) if vals else None
        s, e = total(start), total(end)
        change = None if s is None or e is None else e - s
        frac = None if change is None or s == 0 else change / s
        want[seg] = (s, e, change, frac)
    assert got.keys() == want.keys()
    for seg, (s, e, change, frac) in want.items():
        assert got[seg][:3] == (s, e, change)
        assert (got[seg][3] is None and frac is None) or abs(got[seg][3] - frac) < 1e-12


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.sampled_from(DATES)),
                               st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)), min_size=1, max_size=30))
def test_best_per_key_matches_brute_force(spark, rows):
    from listpanel.operators.best import best_per_key

    df = spark.createDataFrame(rows, "k string, d date, x int, tag int")
    got = {r.k: tuple(r) for r in best_per_key(df, ["k"], [("d", True), ("x", False)]).collect()}

    def order(r):
        # latest date first, then smallest x, missing values last in both; then the rest ascending
        return (r[1] is None, -(r[1].toordinal()) if r[1] else 0, r[2] is None, r[2] or 0, r[3])

    want = {}
    for k in {r[0] for r in rows}:
        want[k] = min((r for r in rows if r[0] == k), key=order)
    assert got == want
