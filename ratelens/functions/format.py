"""Rendering of report values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report line templates: key, a tab, then the value text.
MOVIE_LINE = "Average rating: %s (Total: %d)"
BEST_MOVIE_LINE = "%s is highest with %s"
BEST_MOVIE_KEY = "RESULT"
GENRE_LINE = "Average rating: %s (Total ratings: %d)"
GENDER_LINE = "Male: %s, Female: %s"
AGE_BAND_LINE = "[0-18: %s, 18-35: %s, 35-50: %s, 50+: %s]"


def two_decimals(col: Column | str) -> Column:
    """A number with two decimals, half rounded up (Java formatting rules)."""
    return F.format_string("%.2f", F.col(col) if isinstance(col, str) else col)


def report_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``; a null key is written as an empty field."""
    return F.concat(F.coalesce(key, F.lit("")), F.lit("\t"), value)


def delimited_line(cols: list[Column], sep: str = ",") -> Column:
    """Fields joined verbatim by ``sep``; nulls become empty fields.

    ``concat_ws`` alone would skip nulls and shift later columns.
    """
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
