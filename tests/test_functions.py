"""Scalar expressions on small hand-made rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listpanel.functions.ages import DECADE_BANDS, SEVEN_BANDS, age_lenient, age_strict, band_of
from listpanel.functions.bands import board_name, boundary_vintage, decile_to_quintile, size_band
from listpanel.functions.periods import financial_year, month_label, period_key
from listpanel.functions.sex import normalise_sex, sex_is
from listpanel.functions.text import format_comma, format_percent, leading_number, range_label


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_financial_year(spark):
    days = [dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2000, 1, 1), dt.date(1999, 12, 31)]
    assert one_col(spark, days, "date", financial_year) == ["2023/24", "2024/25", "1999/00", "1999/00"]


def test_period_key_rejects_unknown(spark):
    with pytest.raises(ValueError):
        period_key(F.col("d"), "weekly")


def test_age_lenient_reads_decimal_numbers_only(spark):
    got = one_col(spark, ["5d", "0x1p3", "5f", "1e1", "5\n", ".5", "5.", "+5"], "string", age_lenient)
    assert got == [None, None, None, 10, None, 0, 5, 5]


def test_age_lenient(spark):
    got = one_col(spark, ["90+", "", "All Ages", "4.7", "9+0+", "90 +", " 12 ", "unknown", None, "-4.7", "NaN"], "string", age_lenient)
    assert got == [90, None, None, 4, None, 90, 12, None, None, -4, None]


def test_age_strict(spark):
    assert one_col(spark, ["95+", "0", "94", None, "abc"], "string", age_strict) == [95, 0, 94, None, None]
    # Only digits count: spaces, decimals, signs and a spaced top code give no age.
    assert one_col(spark, [" 5", "4.5", "-3", "+7", "007", "95 +", "99999999999"], "string", age_strict) == [
        None, None, None, None, 7, None, None]


def test_normalise_sex(spark):
    got = one_col(spark, ["mal.", "Fem", "fem.", None, "Persons", "males", "F", " M"], "string", normalise_sex)
    assert got == ["MALE", "FEMALE", "fem.", None, "Persons", "MALE", "FEMALE", " M"]


def test_sex_is_ignores_case_and_trailing_space(spark):
    got = one_col(spark, ["Male", "MALE", "Male ", " Male", "female", None], "string", lambda c: sex_is(c, "MALE"))
    assert got == [True, True, True, False, False, False]


def test_seven_bands(spark):
    got = one_col(spark, [-1, 4, 5, 84, 85, None, 120], "int", lambda c: band_of(c, SEVEN_BANDS))
    assert got == [None, "0_4", "5_14", "75_84", "85_PLUS", None, "85_PLUS"]


def test_decade_bands(spark):
    got = one_col(spark, [0, 9, 10, 89, 90, 95], "int", lambda c: band_of(c, [(n, lo, hi) for n, lo, hi in DECADE_BANDS]))
    assert got == ["Age_0_9", "Age_0_9", "Age_10_19", "Age_80_89", "Age_90_plus", "Age_90_plus"]


def test_size_bands(spark):
    got = one_col(spark, [5000, 5001, 20000, 20001, None], "bigint", size_band)
    assert got == ["0-5,000", "5,001-10,000", "15,001-20,000", "20,000+", "20,000+"]


def test_decile_to_quintile(spark):
    assert one_col(spark, [1, 2, 3, 10, 0, 11, None], "int", decile_to_quintile) == [1, 1, 2, 5, None, None, None]


def test_boundary_vintage(spark):
    assert one_col(spark, [2020, 2021, None], "int", boundary_vintage) == [2011, 2021, None]


def test_board_name(spark):
    got = one_col(spark, ["NHS X ICB - 1 ICB", "Other", "NHS Y Integrated Care Board ICB - 03C", None], "string", board_name)
    assert got == ["NHS X ICB", "Other", "NHS Y Integrated Care Board ICB", None]


def test_format_percent(spark):
    assert one_col(spark, [-0.1, -0.0001, None, 0.12345], "double", format_percent) == ["-10.0%", "0.0%", None, "12.3%"]


def test_format_comma(spark):
    assert one_col(spark, [1234567, None, 0], "bigint", format_comma) == ["1,234,567", None, "0"]


def test_range_label(spark):
    df = spark.createDataFrame([(1, 90.0, 120.5), (10, 100.004, 2500.0)], "d int, lo double, hi double")
    got = [r[0] for r in df.select(range_label("D", F.col("d"), F.col("lo"), F.col("hi"))).collect()]
    assert got == ["D1 (£90–£120.5)", "D10 (£100–£2500)"]


def test_leading_number(spark):
    assert one_col(spark, ["D1 (£90–£120.5)", "D10 (x)", "none"], "string", leading_number) == [1, 10, None]


def test_month_label(spark):
    assert one_col(spark, [dt.date(2025, 10, 1)], "date", month_label) == ["Oct 2025"]
