"""Invariants over whole tables and strict-mode failures."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import normalized, tables_dir
from ratelens.plans import catalog, movie_stats, reports, review_labels, review_words
from ratelens.session import path_exists
from ratelens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_and_aspect_counts_have_the_same_total(spark, folder):
    reviews = Tables(spark, tables_dir(folder)).reviews
    by_category = review_labels.review_count_by_category(reviews).agg(F.sum("cnt")).first()[0]
    by_aspect = review_labels.review_count_by_aspect(reviews).agg(F.sum("cnt")).first()[0]
    assert by_category == by_aspect == reviews.where("id IS NOT NULL").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_words_hold_no_stop_word_and_no_empty_word(spark, folder):
    t = Tables(spark, tables_dir(folder))
    words = review_words.review_clean_words(t.reviews, t.stopwords)
    assert words.join(t.stopwords, "word", "left_semi").count() == 0
    assert words.where("word IS NULL OR word = ''").count() == 0


def test_results_do_not_depend_on_how_lines_are_split_into_files(spark):
    t = Tables(spark, tables_dir("odd"))
    one_file = t.ratings.withColumn("source_file", F.lit("all.txt"))
    assert normalized([tuple(r) for r in movie_stats.movie_rating_stats(one_file, t.movies)
                       .collect()]) == \
        normalized([tuple(r) for r in movie_stats.movie_rating_stats(t.ratings, t.movies)
                    .collect()])


def test_strict_genre_report_fails_on_a_bad_rating(spark):
    t = Tables(spark, tables_dir("odd"))
    with pytest.raises(catalog.BadRatingLine):
        reports.genre_rating_report(t.ratings, t.movies, strict=True)


def test_strict_age_report_fails_on_an_unusable_age(spark):
    t = Tables(spark, tables_dir("odd"))
    with pytest.raises(movie_stats.BadAge):
        reports.age_band_rating_report(t.ratings, t.users, t.movies, strict=True)


def test_strict_suite_writes_nothing_when_it_fails(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ratelens-suite-"), "reports")
    with pytest.raises(catalog.BadRatingLine):
        reports.rating_report_suite(spark, tables_dir("odd"), out, strict=True)
    assert not any(path_exists(spark, f"{out}/{name}") for name in reports.RATING_REPORTS)


def test_suite_counts_match_the_reports(spark):
    folder = tables_dir("odd")
    t = Tables(spark, folder)
    out = os.path.join(tempfile.mkdtemp(prefix="ratelens-suite-"), "reports")
    got = {r.report: r.n_lines for r in reports.rating_report_suite(spark, folder, out).collect()}
    assert got["movie"] == reports.movie_rating_report(t.ratings, t.movies).count()
    assert got["genre"] == movie_stats.genre_rating_stats(t.ratings, t.movies).count()
    assert got["gender"] == movie_stats.movie_rating_by_gender(t.ratings, t.users, t.movies).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_summary_reports_equal_the_separate_reports(spark, folder):
    t = Tables(spark, tables_dir(folder))
    shared = reports.reports_from_summary(
        reports.movie_summary(t.ratings, t.users, t.movies), t.movies)
    separate = {
        "movie": reports.movie_rating_report(t.ratings, t.movies),
        "genre": reports.genre_rating_report(t.ratings, t.movies),
        "gender": reports.gender_rating_report(t.ratings, t.users, t.movies),
        "age_band": reports.age_band_rating_report(t.ratings, t.users, t.movies),
    }
    for name, df in separate.items():
        assert normalized([tuple(r) for r in shared[name].collect()]) == \
            normalized([tuple(r) for r in df.collect()]), name
