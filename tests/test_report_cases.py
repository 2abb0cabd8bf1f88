"""Report jobs on small rows, with the expected figures worked out by hand."""

import datetime as dt

from listpanel.plans import panel, quality, reports
from tests.conftest import assert_same_rows

SEP, OCT, DEC, JAN = dt.date(2025, 9, 1), dt.date(2025, 10, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payment_deciles_of_eleven_practices(spark):
    """The first decile takes the odd practice; ties go by code; the baseline is the first month with a payment row."""
    paid = {"A": 100.5, "B": 90.0, "C": 120.0, "D": 120.0, "E": 130.0, "F": 140.0, "G": 150.0, "H": 160.0, "I": 170.0, "J": 180.129, "K": 1200.0}
    found = [(p, OCT, v, True) for p, v in paid.items()]
    other = [("A", SEP, None, False), ("A", DEC, 999.0, True), ("L", OCT, None, True), ("M", DEC, 5.0, True)]
    df = spark.createDataFrame(found + other, "GP_Practice_Code string, Period date, Metric_Value double, _paid boolean")
    labels = {"B": "D1 (£90–£100.5)", "A": "D1 (£90–£100.5)", "C": "D2 (£120–£120)", "D": "D3 (£120–£120)", "E": "D4 (£130–£130)", "F": "D5 (£140–£140)",
              "G": "D6 (£150–£150)", "H": "D7 (£160–£160)", "I": "D8 (£170–£170)", "J": "D9 (£180.13–£180.13)", "K": "D10 (£1200–£1200)"}
    want = [(p, paid[p], int(text[1:].split()[0]), text) for p, text in labels.items()]
    assert_same_rows(rows(panel.quantile_cohorts(df)), [*want, ("L", None, None, None)])


def test_size_band_is_fixed_at_the_baseline_month(spark):
    sizes = [("A", OCT, 5000), ("A", DEC, 5001), ("B", OCT, 5001), ("C", OCT, 20000), ("D", OCT, 20001), ("E", DEC, 70)]
    df = spark.createDataFrame(sizes, "GP_Practice_Code string, Period date, Total_Size long")
    bands = ["0-5,000", "0-5,000", "5,001-10,000", "15,001-20,000", "20,000+", None]
    assert_same_rows(rows(panel.band_cohorts(df)), [(*s, b) for s, b in zip(sizes, bands)])


def test_monthly_change_is_from_the_month_before_that_is_present(spark):
    df = spark.createDataFrame([(DEC, 0), (SEP, 200), (OCT, 150), (JAN, 30)], "Period date, Total_Size long")
    want = [(SEP, "Sep 2025", 200, None, None), (OCT, "Oct 2025", 150, -50, -0.25), (DEC, "Dec 2025", 0, -150, -1.0), (JAN, "Jan 2026", 30, 30, None)]
    assert_same_rows(rows(reports.month_on_month_change(df)), want)


def test_late_months_have_a_row_after_sixty_days(spark):
    first, on_time, late = (dt.datetime(2025, 10, 9, 1), dt.datetime(2025, 11, 30, 23), dt.datetime(2025, 12, 1, 0))
    df = spark.createDataFrame(
        [("A", OCT, first), ("A", OCT, late), ("B", OCT, first), ("B", OCT, on_time)],
        "GP_Practice_Code string, Effective_Snapshot_Date date, Load_Ts timestamp_ntz",
    )
    assert_same_rows(rows(quality.late_months(df)), [("A", OCT, 2, first, late, 61)])
