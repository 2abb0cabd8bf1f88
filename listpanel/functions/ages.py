"""Age parsing and age-band expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten-year bands of the period statistics: (column name, lowest age, highest age or None).
DECADE_BANDS = [
    ("Age_0_9", 0, 9),
    ("Age_10_19", 10, 19),
    ("Age_20_29", 20, 29),
    ("Age_30_39", 30, 39),
    ("Age_40_49", 40, 49),
    ("Age_50_59", 50, 59),
    ("Age_60_69", 60, 69),
    ("Age_70_79", 70, 79),
    ("Age_80_89", 80, 89),
    ("Age_90_plus", 90, None),
]

# Seven bands of the resident-population estimates: (label, lowest age, highest age or None).
SEVEN_BANDS = [
    ("0_4", 0, 4),
    ("5_14", 5, 14),
    ("15_44", 15, 44),
    ("45_64", 45, 64),
    ("65_74", 65, 74),
    ("75_84", 75, 84),
    ("85_PLUS", 85, None),
]

# The top-coded age of the patient list.
TOP_CODED_AGE = "95+"


def age_strict(age: Column) -> Column:
    """Patient-list age: ``'95+'`` is 95, text of digits only is read as an integer.

    Anything else (``' 5'``, ``'4.5'``, ``'-3'``, ``'95'`` written with a sign)
    is null, so it falls in no band but still counts in totals.
    """
    digits = age.rlike(r"^[0-9]+\z")
    return F.when(age == F.lit(TOP_CODED_AGE), F.lit(95)).when(digits, age.try_cast("int"))


def age_lenient(age: Column) -> Column:
    """Population age: drop the first ``+``, read a number, truncate toward zero.

    ``'90+'`` and ``'90 +'`` give 90, ``'4.7'`` gives 4; empty text, ``'All Ages'``
    or ``'unknown'`` give null.
    """
    stripped = F.trim(F.regexp_replace(age, r"^([^+]*)\+", "$1"))
    # The cast alone would also read "5d", "0x1p3" and "NaN" as numbers.
    number = F.regexp_extract(stripped, r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z", 0)
    return number.try_cast("double").try_cast("int")


def band_of(age: Column, bands) -> Column:
    """Label of the band holding ``age``; null for negative or missing ages."""
    expr = None
    for label, lo, hi in bands:
        test = (age >= lo) if hi is None else age.between(lo, hi)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def in_band(age: Column, lo: int, hi: int | None) -> Column:
    """True when ``age`` lies in ``[lo, hi]`` (or ``>= lo`` for an open top band)."""
    return (age >= lo) if hi is None else age.between(lo, hi)
