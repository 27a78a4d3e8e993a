"""Parsing of numbers written as text, and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.text import trim_ctrl

# A finite decimal number: optional sign, digits, optional point and digits.
# "4", "3.50" and "+2.5" pass; "NaN", "Infinity", "1e3", words and "" fail.
# \z is the very end; $ would also match before a final line terminator.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# A whole number: optional sign and digits ("25.5" and "twenty" fail).
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# Age bands with inclusive upper bounds, as (upper bound, label); ages above
# the last bound fall in OLDEST_BAND. -1 means "no age" and has no band.
AGE_BANDS = ((18, "0-18"), (35, "18-35"), (50, "35-50"))
OLDEST_BAND = "50+"
AGE_BAND_LABELS = tuple(label for _, label in AGE_BANDS) + (OLDEST_BAND,)
UNKNOWN_AGE = -1


def is_finite_decimal(col: Column | str) -> Column:
    """True when the trimmed text is a decimal number that a double can hold; false for null."""
    trimmed = trim_ctrl(col)
    finite = F.abs(trimmed.try_cast("double")) < float("inf")
    return F.coalesce(trimmed.rlike(DECIMAL) & finite, F.lit(False))


def parse_whole_number(col: Column | str) -> Column:
    """The trimmed text as an int, null when empty, null or not an integer."""
    trimmed = trim_ctrl(col)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("int"))


def age_band(age: Column | str) -> Column:
    """Band label for an age; null for a null age or the unknown marker -1."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for bound, label in AGE_BANDS:
        expr = (F.when(age <= bound, label) if expr is None
                else expr.when(age <= bound, label))
    banded = expr.otherwise(OLDEST_BAND)
    return F.when(age.isNotNull() & (age != UNKNOWN_AGE), banded)


def rating_problem(col: Column | str) -> Column:
    """Why a rating fails the finite-decimal test, or null when it passes.

    'missing' for null or empty after trimming, 'not_finite' for NaN or an
    infinity in any letter case with or without sign and for numbers beyond the
    range of doubles, else 'not_a_number'.
    """
    trimmed = trim_ctrl(col)
    return (F.when(trimmed.isNull() | (trimmed == ""), "missing")
            .when(is_finite_decimal(col), None)
            .when(trimmed.rlike(DECIMAL) | F.lower(trimmed).rlike(r"^[+-]?(nan|inf|infinity)\z"), "not_finite")
            .otherwise("not_a_number"))
