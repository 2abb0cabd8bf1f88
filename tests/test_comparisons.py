"""Hand-worked cases of the comparison jobs."""

import datetime as dt

from listpanel.functions.text import stated_number
from listpanel.plans import attribution, comparisons as C, panel as panels, registry
from tests.conftest import assert_same_rows, tables_dir

D = dt.date
OCT, JUN = D(2025, 10, 1), D(2026, 6, 1)
PATIENTS = "GP_Practice_Code string, Effective_Snapshot_Date date, Age string, SEX string, Size long"


def patients(spark, *rows):
    return spark.createDataFrame([(p, d, "5", "Male", n) for p, d, n in rows], PATIENTS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trend_line_and_gap(spark):
    df = patients(spark, ("A", D(2025, 8, 1), 100), ("A", D(2025, 9, 1), 110), ("A", OCT, 120), ("A", JUN, 150), ("B", OCT, 7), ("C", JUN, 9))
    assert_same_rows(rows(C.gap_to_trend(df)), [("A", 3, 200.0, 150, -50.0), ("B", 1, None, None, None), ("C", 0, None, 9, None)])


def test_region_change_is_split_by_kind_of_practice(spark):
    df = patients(spark, ("A", OCT, 100), ("A", JUN, 90), ("B", OCT, 40), ("C", JUN, 0), ("D", OCT, 5), ("E", JUN, 8))
    places = spark.createDataFrame([(p, r, None) for p, r in (("A", "N"), ("B", "N"), ("C", "N"), ("D", None), ("E", "S"))], "Practice_Code string, Region string, ICB_Name string")
    want = [("N", 140, 90, -50, -10, 0, -40, -0.1, 1, 1, 1), ("S", 0, 8, 8, 0, 8, 0, None, 0, 1, 0)]
    assert_same_rows(rows(C.like_for_like(df, places)), want)


def test_sources_are_compared_in_common_months(spark):
    lists = patients(spark, ("A", OCT, 5), ("A", OCT, 5), ("B", OCT, 3), ("A", JUN, 1))
    catchment = spark.createDataFrame([("A", OCT, 10), ("C", OCT, 2), ("C", D(2025, 9, 1), 4)], "GP_Practice_Code string, Effective_Snapshot_Date date, Size long")
    assert_same_rows(rows(C.source_differences(lists, catchment)), [("A", OCT, 10, 10, 0), ("B", OCT, 3, None, None), ("C", OCT, None, 2, None)])


def test_registered_patients_against_residents(spark):
    o = D(2020, 10, 1)
    catchment = spark.createDataFrame([("P", "E1", o, 100), ("Q", "E1", o, 20), ("P", "old", o, 4), ("P", "E1", D(2025, 10, 1), 9)],
                                      "GP_Practice_Code string, LSOA_Code string, Effective_Snapshot_Date date, Size long")
    people = spark.createDataFrame([("E1", D(2020, 6, 30), "M", "5", 60), ("E1", D(2020, 6, 30), "F", "90+", 40), ("E2", D(2020, 6, 30), "F", "1", 7)],
                                   "Area_Code string, Effective_Snapshot_Date date, Sex string, Age string, Size long")
    want = [("E1", 2020, 120, 100, 20, 1.2), ("old", 2020, 4, None, None, None), ("E2", 2020, 0, 7, -7, 0.0)]
    assert_same_rows(rows(C.over_registration(catchment, people)), want)


def test_profile_brings_the_other_jobs_together(spark):
    path = tables_dir("sf0.001")
    profile = {r.GP_Practice_Code: r for r in C.practice_profile(spark, path).collect()}
    panel = panels.enriched_panel(spark, path).collect()
    assert set(profile) == {r.GP_Practice_Code for r in panel}
    sizes = {(r.GP_Practice_Code, r.Period): r.Total_Size for r in panel}
    owners = {r.odsCode: r.ownershipType for r in registry.registry_best_record(spark, path).collect()}
    ranked = attribution.practice_deprivation_quintiles(spark, path).collect()
    latest = max(r.YEAR for r in ranked)
    scores = {r.PRACTICE_CODE: (r.IMD_SCORE, r.IMD_QUINTILE) for r in ranked if r.YEAR == latest}
    for r in panel:
        p = profile[r.GP_Practice_Code]
        start, end = sizes.get((r.GP_Practice_Code, OCT)), sizes.get((r.GP_Practice_Code, JUN))
        assert (p.start_value, p.end_value) == (start, end)
        assert p.number_change == (None if start is None or end is None else end - start)
        assert (p.Size_Band is None) == (start is None)
        assert all(p[c] == r[c] for c in [*panels.PAYMENT_ATTRIBUTES, "Region", "ICB_Name"])
        assert p.ownershipType == owners.get(r.GP_Practice_Code)
        score, quintile = scores.get(r.GP_Practice_Code, (None, None))
        assert p.IMD_QUINTILE == quintile and (p.IMD_SCORE == score or abs(p.IMD_SCORE - score) < 1e-9)


def test_printed_figures(spark):
    cases = {"-1,234.5": -1234.5, "22,856,501.03": 22856501.03, "7": 7.0, "": None, "n/a": None, "1e999": None, "-": None, "0.5": 0.5, "NaN": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert [r[0] for r in df.select(stated_number(df["t"])).collect()] == list(cases.values())
