"""Streaming counts over review files as they arrive; stop words are static."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import tidy_label
from ratelens.plans import sqlparts as S
from ratelens.plans.review_words import clean_words
from ratelens.sources.tables import REVIEWS_SCHEMA, Tables
from ratelens.streaming.ratings_stream import _parts, _state_partitions
from ratelens.streaming.runner import (file_stream, read_changelog, stream_changelog_aggregate,
                                       single_file_source)


def stream_word_counts(spark: SparkSession, source: str, stopwords: DataFrame, checkpoint: str,
                       table: str, max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> None:
    """Running counts of cleaned, stop-word-free words (stream-static anti join)."""
    reviews = file_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger)
    agg = clean_words(reviews, stopwords, ()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    stream_changelog_aggregate(spark, agg, checkpoint, table, state_partitions)


def stream_label_counts(spark: SparkSession, source: str, checkpoint: str, table: str,
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> None:
    """Running counts of review rows per (raw category, tidy sentiment)."""
    reviews = file_stream(spark, source, REVIEWS_SCHEMA, max_files_per_trigger)
    agg = (reviews.groupBy("category", tidy_label("sentiment").alias("sentiment"))
           .agg(F.count(F.lit(1)).alias("n_rows")))
    stream_changelog_aggregate(spark, agg, checkpoint, table, state_partitions)


def run_review_word_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = _parts(spark, "word_counts_stream")
    stream_word_counts(spark, single_file_source(tables_dir, "reviews"),
                       Tables(spark, tables_dir).stopwords, checkpoint, out,
                       state_partitions=_state_partitions(spark))
    return read_changelog(spark, out, ["word"], "word string, cnt bigint")


def run_review_label_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = _parts(spark, "label_counts_stream")
    stream_label_counts(spark, single_file_source(tables_dir, "reviews"), checkpoint, out,
                        state_partitions=_state_partitions(spark))
    return read_changelog(spark, out, ["category", "sentiment"],
                          "category string, sentiment string, n_rows bigint")


REVIEW_WORD_COUNTS_STREAM_SQL = f"""WITH {S.CLEAN_WORDS}
SELECT word, count(*) AS cnt FROM words GROUP BY word"""

REVIEW_LABEL_COUNTS_STREAM_SQL = f"""SELECT category, lower({S.trim('sentiment')}) AS sentiment,
       count(*) AS n_rows FROM reviews GROUP BY 1, 2"""
