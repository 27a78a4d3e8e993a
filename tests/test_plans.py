"""Physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from table_checks import tables_dir
from ratelens.plans import movie_stats, review_labels, review_words


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


CORE = [
    movie_stats.run_movie_rating_stats, movie_stats.run_top_rated_movie,
    movie_stats.run_genre_rating_stats, movie_stats.run_movie_rating_by_gender,
    movie_stats.run_movie_rating_by_age_group, review_words.run_frequent_words,
    review_words.run_top_positive_words, review_labels.run_top_positive_aspect,
]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_python_evaluation_in_core_jobs(spark, job):
    text = plan(job(spark, tables_dir("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_stop_words_removed_by_broadcast_anti_join(spark):
    text = plan(review_words.run_frequent_words(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_global_top_n_is_take_ordered(spark):
    for job in (movie_stats.run_top_rated_movie, review_labels.run_top_positive_aspect,
                review_labels.run_top_negative_aspect):
        assert "TakeOrderedAndProject" in plan(job(spark, tables_dir("sf0.01")))


def test_rating_filters_reach_the_scan_and_prune_columns(spark):
    text = plan(review_words.run_top_positive_words(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(sentiment), EqualTo(sentiment,positive)]" in text
    assert "ReadSchema: struct<review:string,category:string,sentiment:string>" in text


def test_aggregation_is_partial_before_the_rating_shuffle(spark):
    text = plan(movie_stats.run_movie_rating_stats(spark, tables_dir("sf0.01")))
    assert "partial_avg" in text and "partial_count" in text
