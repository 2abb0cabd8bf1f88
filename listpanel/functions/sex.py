"""Sex codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supplier spellings that mean male or female once upper-cased.
MALE_SPELLINGS = ["M", "MALE", "MAL", "MAL.", "MALES"]
FEMALE_SPELLINGS = ["F", "FEMALE", "FEM", "FEMALES"]


def normalise_sex(sex: Column) -> Column:
    """Unify supplier spellings to ``MALE``/``FEMALE``; others pass unchanged, untrimmed."""
    upper = F.upper(sex)
    return (
        F.when(upper.isin(MALE_SPELLINGS), F.lit("MALE"))
        .when(upper.isin(FEMALE_SPELLINGS), F.lit("FEMALE"))
        .otherwise(sex)
    )


def sex_is(sex: Column, value: str) -> Column:
    """Sex test that ignores letter case and trailing spaces; never null."""
    return F.coalesce(F.upper(F.rtrim(sex)) == F.lit(value.upper()), F.lit(False))
