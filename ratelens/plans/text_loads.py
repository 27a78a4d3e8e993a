"""Loading the original delimited text formats.

The rating programs read comma-and-space text files (``user, movie, rating,
ts``) and a one-word-per-line stop-word list. ``write_rating_text`` writes
ratings in that format; ``load_rating_text`` and ``load_word_list`` read
such files back with the text readers' splitting, trimming and short-line
rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.format import delimited_line
from ratelens.plans.catalog import counted_ratings
from ratelens.sources.text_files import scan_delimited_text, scan_word_list, write_lines

RATING_TEXT_FIELDS = ("user_id", "movie_id", "rating", "ts")


def write_rating_text(ratings: DataFrame, path: str) -> None:
    """Rating lines as ``user, movie, rating, ts`` (nulls as empty fields)."""
    write_lines(ratings.select(delimited_line([F.col(c) for c in RATING_TEXT_FIELDS], ", ")
                               .alias("line")), "line", path)


def load_rating_text(spark: SparkSession, paths) -> DataFrame:
    """Typed, validated ratings from rating text files.

    Lines need at least user, movie and rating; a missing time is null.
    Valid lines are those of ``counted_ratings`` (finite decimal rating).
    """
    fields = scan_delimited_text(spark, paths, list(RATING_TEXT_FIELDS), sep=",", min_fields=3)
    typed = fields.select("user_id", "movie_id", "rating",
                          F.col("ts").try_cast("bigint").alias("ts"),
                          "source_file", F.lit(None).cast("bigint").alias("line_no"))
    return counted_ratings(typed).select("user_id", "movie_id", "rating", "ts")


def load_word_list(spark: SparkSession, paths) -> DataFrame:
    """A one-entry-per-line word list, entries kept exactly as written."""
    return scan_word_list(spark, paths)
