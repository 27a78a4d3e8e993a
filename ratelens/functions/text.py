"""Column expressions for ids, labels and review text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a field is trimmed of: every code point up to and including
# U+0020 (control characters, tab, line feed, carriage return and space).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Characters deleted from review text before it is split into words: the ASCII
# digits and these marks:  , . & @ ! % + / \ ? ' : ( ) > ^ ~ * # = [ ] { } " -
# They are deleted, not replaced by a space, so "wi-fi" becomes "wifi".
STRIP_MARKS = r"""[0-9,.&@!%+/\\?':()>^~*#=\[\]{}"-]"""

# Words are separated by the space character only; tabs stay inside words.
WORD_SEPARATOR = " "


def trim_ctrl(col: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends (null stays null)."""
    return F.trim(_col(col), F.lit(CONTROL_AND_SPACE))


def tidy_label(col: Column | str) -> Column:
    """A label trimmed of characters up to U+0020 and lower-cased."""
    return F.lower(trim_ctrl(col))


def clean_text(col: Column | str) -> Column:
    """Lower-case review text and delete digits and the listed marks."""
    return F.regexp_replace(F.lower(_col(col)), STRIP_MARKS, "")


def text_words(col: Column | str) -> Column:
    """Array of the non-empty space-separated pieces of cleaned review text.

    A null review gives an empty array, so it yields no words.
    """
    pieces = F.split(clean_text(col), WORD_SEPARATOR)
    return F.filter(F.coalesce(pieces, F.array().cast("array<string>")),
                    lambda w: w != F.lit(""))


def distinct_words(col: Column | str) -> Column:
    """The words of ``text_words``, each once."""
    return F.array_distinct(text_words(col))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
