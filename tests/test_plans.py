"""Jobs on small rows built here, worked out by hand, including odd rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from listpanel.operators.change import two_period_change
from listpanel.plans import attribution as A
from listpanel.plans import panel as P
from listpanel.plans import registry as G
from listpanel.plans.demographics import period_stats
from listpanel.sources.schemas import CARE_LOCATIONS, CARE_PROVIDERS, PATIENT_LIST
from tests.conftest import assert_same_rows

D = dt.date


def patients(spark, rows):
    full = [(code, day, age, sex, size, dt.datetime(2026, 1, 1)) for code, day, age, sex, size in rows]
    return spark.createDataFrame(full, PATIENT_LIST)


def test_period_stats_hand_case(spark):
    rows = [("A1", D(2025, 10, 1), "9", "Male", 10), ("A1", D(2025, 10, 1), "10", "female ", 20),
            ("A1", D(2025, 10, 1), "95+", "FEMALE", 5), ("A1", D(2025, 10, 1), None, "Unknown", 5),
            ("A1", D(2025, 10, 1), "9", "Male", 10)]  # the last row repeats the first and counts again
    r = period_stats(patients(spark, rows)).first()
    assert (r.Total_Size, r.Male_Count, r.Female_Count) == (50, 20, 25)
    assert (r.Age_0_9, r.Age_10_19, r.Age_90_plus, r.Age_50_59) == (20, 20, 5, 0)
    p = period_stats(patients(spark, rows), output="percentages").first()
    assert p.Pct_Male == pytest.approx(40.0) and p.Pct_Female == pytest.approx(50.0)


def test_period_stats_zero_total_gives_null_shares(spark):
    r = period_stats(patients(spark, [("A1", D(2025, 10, 1), "5", "Male", 0)]), level="overall", output="percentages").first()
    assert r.Total_Size == 0 and r.Pct_Male is None and r.Pct_Age_0_9 is None


def test_period_stats_rejects_options(spark):
    df = patients(spark, [("A1", D(2025, 10, 1), "5", "Male", 1)])
    for kwargs in ({"period": "weekly"}, {"level": "region"}, {"output": "ratios"}):
        with pytest.raises(ValueError):
            period_stats(df, **kwargs)


def test_period_stats_grains_and_bounds(spark):
    rows = [("A1", D(2024, 3, 1), "1", "Male", 1), ("A1", D(2024, 4, 1), "1", "Male", 2), ("B1", D(2024, 4, 1), "1", "Male", 4)]
    df = patients(spark, rows)
    fy = {r.Period: r.Total_Size for r in period_stats(df, "financial", "overall").collect()}
    assert fy == {"2023/24": 1, "2024/25": 6}
    yearly = {r.Period: r.Total_Size for r in period_stats(df, "yearly", "overall").collect()}
    assert yearly == {2024: 7}
    bounded = period_stats(df, "monthly", "practice", start="2024-04-01", end="2024-04-01").collect()
    assert sorted((r.GP_Practice_Code, r.Total_Size) for r in bounded) == [("A1", 2), ("B1", 4)]


def locations(spark, rows):
    full = []
    for i, (code, status, reg, dereg) in enumerate(rows):
        full.append((i, f"L{i}", "V1", code, f"Site {i}", status, reg, dereg, "N", 1))
    return spark.createDataFrame(full, CARE_LOCATIONS)


def test_best_record_hand_cases(spark):
    def j(year):
        return D(year, 1, 1)

    rows = [
        ("A", "Registered", j(2015), None), ("A", "Deregistered", j(2020), j(2023)),
        ("B", "Deregistered", j(2010), j(2022)), ("B", "Deregistered", j(2018), j(2020)),
        ("C", "Registered", j(2025), None), ("C", "Deregistered", j(2012), j(2019)),
        ("D", "Registered", j(2021), None), ("D", "Registered", j(2011), j(2014)),
        ("E", None, j(2016), None), ("E", "Deregistered", j(2013), j(2017)),
        (None, "Deregistered", j(2014), j(2015)), (None, "Deregistered", j(2016), j(2018)),
    ]
    provs = spark.createDataFrame([(1, "V1", "X", "Prov", "Partnership", 1), (2, "V1", "X", "Prov", "Old", 0)], CARE_PROVIDERS)
    got = {r.odsCode: r for r in G.best_record(locations(spark, rows), provs).collect()}
    assert set(got) == {"A", "B", "C", "D", None}
    assert got["A"].location_row_id == 0 and got["A"].keep_registered is True
    assert got["B"].location_row_id == 2
    assert got["C"].location_row_id == 5 and got["C"].keep_deregistered is True
    assert got["D"].location_row_id == 7
    assert got[None].location_row_id == 11
    assert all(r.ownershipType == "Partnership" for r in got.values())


def test_crosswalk_rebase_hand_case(spark):
    scores = spark.createDataFrame(
        [("a", 10.0, 1.0, 1), ("b", 20.0, None, 1), ("c", 30.0, 2.0, 1), ("d", 50.0, 4.0, 1), ("e", 60.0, 2.0, 1)],
        "LSOA_CODE string, IMD_SCORE double, IMD_HEALTH double, IMD_QUINTILE int",
    )
    cw = spark.createDataFrame(
        [("a", "N1", "n1", "U"), ("b", "N2", "n2", "S"), ("b", "N3", "n3", "S"), ("c", "N4", "n4", "M"),
         ("d", "N4", "n4", "M"), ("e", "N5", "n5", "X"), ("f", "N5", "n5", "X"), ("g", "N6", "n6", "U")],
        "LSOA11CD string, LSOA21CD string, LSOA21NM string, CHGIND string",
    )
    w = {(r.LSOA11CD, r.LSOA21CD): r.WEIGHT for r in A.crosswalk_weights(cw).collect()}
    assert w[("c", "N4")] == 0.5 and w[("a", "N1")] == 1.0 and w[("f", "N5")] == 0.5
    got = {r.LSOA_CODE: (r.IMD_SCORE, r.IMD_HEALTH, r.IMD_QUINTILE) for r in A.rebase_scores(scores, A.crosswalk_weights(cw)).collect()}
    assert got == {"N1": (10.0, 1.0, 4), "N2": (20.0, 0.0, 2), "N3": (20.0, 0.0, 3), "N4": (40.0, 3.0, 1),
                   "N5": (30.0, 1.0, 1), "N6": (0.0, 0.0, 5)}


def test_attribution_hand_case(spark):
    shares = spark.createDataFrame(
        [(2020, "P1", "N1", 30), (2020, "P1", "N4", 10), (2020, "P1", "ZZ", 10)],
        "YEAR int, PRACTICE_CODE string, LSOA_CODE string, GP_POP bigint",
    ).withColumn("total_pat_in_practice", F.lit(50).cast("long")).withColumn("pc", F.col("GP_POP") / F.lit(50.0)).withColumn("LSOA_DATE", F.lit(2021))
    rebased = spark.createDataFrame([("N1", 10.0, 2021), ("N4", 40.0, 2021)], "LSOA_CODE string, IMD_SCORE double, LSOA_DATE int")
    bands = spark.createDataFrame(
        [("N1", 2020, "MALE", "0_4", 600), ("N1", 2020, "FEMALE", "5_14", 400), ("N4", 2020, "MALE", "0_4", 2000)],
        "LSOA_CODE string, YEAR int, SEX string, AGE_GROUP string, TOTAL_POP bigint",
    )
    r = A.attribute_scores(shares, rebased, bands).first()
    assert r.total_weighted_pop == pytest.approx(1000.0)
    assert r.IMD_SCORE == pytest.approx(22.0)
    assert r.total_pat_in_practice == 50


def test_deprivation_quantiles_hand_case(spark):
    rows = [(2020, f"P{i}", s, w, 1) for i, (s, w) in enumerate([(50.0, 55.0), (40.0, 10.0), (30.0, 10.0), (20.0, 10.0), (10.0, 15.0)])]
    df = spark.createDataFrame(rows, "YEAR int, PRACTICE_CODE string, IMD_SCORE double, total_weighted_pop double, total_pat_in_practice bigint")
    got = sorted(A.rank_by_score(df, with_deciles=True).collect(), key=lambda r: -r.IMD_SCORE)
    assert [round(r.PROP, 9) for r in got] == [0.55, 0.65, 0.75, 0.85, 1.0]
    assert [r.IMD_DECILE for r in got] == [1, 3, 5, 7, 10]
    assert [r.IMD_QUINTILE for r in got] == [1, 2, 3, 4, 5]


def test_two_period_change_hand_case(spark):
    rows = [("a", D(2025, 10, 1), 200), ("a", D(2026, 6, 1), 180), ("b", D(2026, 6, 1), 50),
            ("c", D(2025, 10, 1), 0), ("c", D(2026, 6, 1), 10), ("d", D(2026, 1, 1), 7)]
    trend = spark.createDataFrame(rows, "seg string, Period date, Total_Patients bigint")
    got = {r.seg: (r.start_value, r.end_value, r.number_change, r.pct_change) for r in two_period_change(trend, "seg").collect()}
    assert got == {"a": (200, 180, -20, -0.1), "b": (None, 50, None, None), "c": (0, 10, 10, None)}


def test_enrichment_keeps_row_count(spark):
    panel = spark.createDataFrame([("A1", D(2025, 10, 1), 10), ("A1", D(2025, 11, 1), 11), ("B1", D(2025, 10, 1), 5)],
                                  "GP_Practice_Code string, Period date, Total_Size bigint")
    pay = spark.createDataFrame(
        [("A1", D(2025, 3, 31), P.PAYMENT_METRIC, 100.0, "GMS", "No", "Urban"),
         ("A1", D(2025, 3, 31), P.PAYMENT_METRIC, None, "PMS", "No", "Urban"),
         ("A1", D(2024, 3, 31), P.PAYMENT_METRIC, 900.0, "APMS", "No", "Urban"),
         ("A1", D(2026, 3, 31), "Other metric", 1.0, "APMS", "No", "Urban")],
        "Practice_Code string, Effective_Snapshot_Date date, Metric string, Metric_Value double, Contract_Type string, Dispensing_Practice string, Practice_Rurality string",
    )
    geo = spark.createDataFrame([("A1", None, "NHS Z ICB - 01A"), ("A1", "North", "NHS Y ICB - 02B"), ("A1", "North", "NHS X ICB - 03C")],
                                "Practice_Code string, Region string, ICB_Name string")
    out = P.enrich(panel, pay, geo).collect()
    assert len(out) == 3
    a = [r for r in out if r.GP_Practice_Code == "A1"][0]
    assert (a.Metric_Value, a.Contract_Type, a.Region, a.ICB_Name) == (100.0, "GMS", "North", "NHS X ICB")
    b = [r for r in out if r.GP_Practice_Code == "B1"][0]
    assert b.Metric_Value is None and b.Region is None


def test_catchment_shares_sum_to_one(spark):
    rows = [("Z9", "E1", "Male", D(2020, 10, 1), 3, dt.datetime(2020, 11, 1)),
            ("Z9", "E2", "Female", D(2020, 10, 1), 1, dt.datetime(2021, 5, 1)),
            ("Z9", "E2", "Female", D(2020, 10, 1), 1, dt.datetime(2021, 5, 1)),
            ("Z9", "E1", "Male", D(2020, 4, 1), 100, dt.datetime(2020, 5, 1))]
    from listpanel.sources.schemas import PRACTICE_CATCHMENT
    out = A.shares_of(spark.createDataFrame(rows, PRACTICE_CATCHMENT)).collect()
    assert len(out) == 3
    assert sum(r.pc for r in out) == pytest.approx(1.0)
    assert {r.total_pat_in_practice for r in out} == {5}


def test_attribution_equals_the_shares_of_single_rows(spark):
    from listpanel.sources.schemas import PRACTICE_CATCHMENT

    t = dt.datetime(2021, 1, 1)
    rows = [("Z9", "E1", "Male", D(2020, 10, 1), 3, t), ("Z9", "E1", "Female", D(2020, 10, 1), 2, t),
            ("Z9", "E2", "Female", D(2020, 10, 1), 1, t), ("Z9", "E2", "Female", D(2020, 10, 1), 1, t),  # repeated row
            ("Z9", "E1", "Male", D(2021, 10, 1), 4, t), ("Y1", "E1", "Male", D(2020, 10, 1), 0, t),  # a practice of 0
            ("Z9", "E1", "Male", D(2020, 4, 1), 100, t), ("Z9", "E3", "Male", D(2016, 10, 1), 7, t)]
    catchment = spark.createDataFrame(rows, PRACTICE_CATCHMENT)
    rebased = spark.createDataFrame([("E1", 10.0, 2021), ("E2", 40.0, 2021)], "LSOA_CODE string, IMD_SCORE double, LSOA_DATE int")
    people = {("E1", 2020): 100, ("E2", 2020): 300, ("E1", 2021): 50}
    bands = spark.createDataFrame([(a, y, "MALE", "0_4", n) for (a, y), n in people.items()],
                                  "LSOA_CODE string, YEAR int, SEX string, AGE_GROUP string, TOTAL_POP bigint")
    got = {(r.YEAR, r.PRACTICE_CODE): r for r in A.attribute_scores(A.area_patients(catchment), rebased, bands).collect()}
    assert got.keys() == {(2020, "Z9"), (2021, "Z9"), (2020, "Y1")}
    score = {"E1": 10.0, "E2": 40.0}
    weights = {}
    for r in A.shares_of(catchment).collect():
        weights.setdefault((r.YEAR, r.PRACTICE_CODE), []).append((r.LSOA_CODE, (r.pc or 0) * people[r.LSOA_CODE, r.YEAR], r.total_pat_in_practice))
    for key, parts in weights.items():
        total = sum(w for _, w, _ in parts)
        assert got[key].total_weighted_pop == pytest.approx(total)
        assert got[key].total_pat_in_practice == parts[0][2]
        if total:
            assert got[key].IMD_SCORE == pytest.approx(sum(score[a] * w for a, w, _ in parts) / total)
    assert got[2020, "Y1"].IMD_SCORE is None


def test_format_change_table(spark):
    from listpanel.plans.reports import format_change_table

    rows = [("North", 12000, 10800, -1200, -0.1, 2), ("South", None, 50, None, None, 1), ("East", 0, 10, 10, None, 3)]
    df = spark.createDataFrame(rows, "Region string, start_value bigint, end_value bigint, number_change bigint, pct_change double, position int")
    out = format_change_table(df, "Region")
    assert out.columns == ["Region", "Oct 2025", "Jun 2026", "Number change", "% change", "position"]
    got = {r.Region: tuple(r)[1:] for r in out.collect()}
    assert got == {"North": ("12,000", "10,800", "-1,200", "-10.0%", 2), "South": (None, "50", None, None, 1),
                   "East": ("0", "10", "10", None, 3)}


def test_publish_report_writes_every_table(spark):
    import tempfile

    from listpanel.plans.publish import publish_report
    from tests.conftest import tables_dir

    out_dir = tempfile.mkdtemp(prefix="listpanel-report-")
    out = publish_report(spark, tables_dir("sf0.001"), out_dir)
    counts = {r.table: r.rows for r in out.collect()}
    from listpanel.plans.reports import report_panel

    direct = report_panel(spark, tables_dir("sf0.001"))
    written = spark.read.parquet(os.path.join(out_dir, "panel")).select(*direct.columns)
    assert_same_rows(written.collect(), direct.collect())
    assert {"panel", "region_change", "payment_decile_trend", "age_group_change", "month_on_month"} <= set(counts)
    assert {"region_change_table", "board_change_table", "age_group_change_table", "month_on_month_table"} <= set(counts)
    assert counts["age_group_change_table"] == 10 and counts["month_on_month_table"] == counts["month_on_month"]
    assert counts["age_group_change"] == 10 and all(v > 0 for v in counts.values())


def test_approx_decile_bounds_within_error(spark):
    import random

    rnd = random.Random(11)
    values = [round(rnd.uniform(80, 300), 2) for _ in range(5000)] + [150.0] * 2000 + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "Payment double")
    cuts = [r.cut_value for r in P.approx_decile_bounds(df).orderBy("k").collect()]
    present = sorted(v for v in values if v is not None)
    n = len(present)
    assert len(cuts) == 9 and cuts == sorted(cuts)
    for k, c in enumerate(cuts, 1):
        below = sum(1 for v in present if v < c)
        at_or_below = sum(1 for v in present if v <= c)
        assert below <= k * n / 10 + 0.01 * n
        assert at_or_below >= k * n / 10 - 0.01 * n


def _text_count(v):
    return None if v is None else f"{v:,}"


def _text_percent(fraction, decimals):
    if fraction is None:
        return None
    return f"{round(fraction * 10 ** (decimals + 2)) / 10 ** decimals + 0.0:.{decimals}f}%"


@pytest.mark.parametrize(
    "name,segment",
    [("size_band_change_table", "Size_Band"), ("contract_change_table", "Contract_Type"),
     ("dispensing_change_table", "Dispensing_Practice"), ("rurality_change_table", "Practice_Rurality"),
     ("region_change_table", "Region"), ("board_change_table", "ICB_Name"),
     ("payment_decile_change_table", "Decile_Label"), ("gender_change_table", "Gender"),
     ("age_group_change_table", "Age_Group")],
)
def test_change_tables_are_their_numbers_as_text(spark, name, segment):
    from listpanel.plans import reports as R
    from tests.conftest import tables_dir

    sf = tables_dir("sf0.001")
    numbers = {r[segment]: r for r in getattr(R, name.removesuffix("_table"))(spark, sf).collect()}
    text = getattr(R, name)(spark, sf).collect()
    assert len(text) == len(numbers) > 0
    for r in text:
        n = numbers[r[segment]]
        want = (_text_count(n.start_value), _text_count(n.end_value), _text_count(n.number_change), _text_percent(n.pct_change, 1))
        assert (r["Oct 2025"], r["Jun 2026"], r["Number change"], r["% change"]) == want
        assert ("position" in n) == ("position" in r) and (r["position"] == n["position"] if "position" in r else True)


def test_month_on_month_table_is_the_series_as_text(spark):
    from listpanel.plans import reports as R
    from tests.conftest import tables_dir

    sf = tables_dir("sf0.001")
    numbers = {r.Period: r for r in R.month_on_month(spark, sf).collect()}
    text = R.month_on_month_table(spark, sf).collect()
    assert len(text) == len(numbers) > 1
    for r in text:
        n = numbers[r.Period]
        assert r.Month == r.Period.strftime("%b %Y")
        want = (_text_count(n.Total_Size), _text_count(n.number_change), _text_percent(n.pct_change, 2))
        assert (r["Total list size"], r["Number change"], r["% change"]) == want
    first = min(numbers)
    assert [r["% change"] for r in text if r.Period == first] == [None]
