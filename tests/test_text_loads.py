"""Text exports of whole tables read back exactly."""

from __future__ import annotations

import os
import tempfile

from table_checks import normalized, tables_dir
from ratelens.plans import catalog, text_loads
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import write_lines


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_rating_text_round_trip_equals_validated_table(spark):
    ratings = Tables(spark, tables_dir("odd")).ratings
    path = os.path.join(tempfile.mkdtemp(prefix="ratelens-text-"), "ratings")
    text_loads.write_rating_text(ratings, path)
    got = text_loads.load_rating_text(spark, path)
    want = catalog.load_ratings(ratings).select("user_id", "movie_id", "rating", "ts")
    assert _rows(got) == _rows(want)


def test_stopword_list_round_trip_keeps_entries_as_written(spark):
    stopwords = Tables(spark, tables_dir("odd")).stopwords
    path = os.path.join(tempfile.mkdtemp(prefix="ratelens-text-"), "stopwords")
    write_lines(stopwords, "word", path)
    assert _rows(text_loads.load_word_list(spark, path)) == _rows(stopwords)
