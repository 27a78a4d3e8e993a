"""Small hand-built tables with the awkward rows: ties, unknown keys, repeated
lines and keys, bad numbers, band bounds, untidy labels and null ids."""

from __future__ import annotations

import pytest

from ratelens.plans import catalog, movie_stats, review_labels, review_words, word_pairs
from ratelens.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, REVIEWS_SCHEMA, USERS_SCHEMA

RATING_ROWS = [
    # file a
    ("1", "10", "5.0", 1, "a", 1), ("2", "10", "4.0", 2, "a", 2), ("3", "10", "3.0", 3, "a", 3),
    ("4", "10", "4.5", 4, "a", 4), ("6", "10", "3.5", 5, "a", 5), ("1", "9", "4.0", 6, "a", 6),
    ("2", "9", "4.0", 7, "a", 7), ("5", "9", "4.0", 8, "a", 8),
    # file b: a repeated rating, an unknown user, an unknown movie, a missing
    # time, a missing rating and a word instead of a number
    ("5", "9", "4.0", 8, "b", 1), ("8", "9", "4.0", 9, "b", 2), ("2", "30", "4.0", 10, "b", 3),
    ("2", "30", " 4.0 ", 11, "b", 4), ("4", "30", "4", 12, "b", 5), ("5", "30", "4.50", None, "b", 6),
    ("7", "50", "2.0", 13, "b", 7), ("1", "99", "1.0", 14, "b", 8), ("1", "10", "", None, "b", 9),
    ("1", "10", "great", 15, "b", 10), ("1", "10", "NaN", 16, "b", 11),
]
MOVIE_ROWS = [
    ("10", "Alpha (2001)", "Drama|Comedy", 1), ("9", "Superseded (1990)", "Western", 2),
    ("9", "Beta (2002)", "Drama", 3), ("30", "Gamma", "The (2003)", 4),
    ("40", "Unrated (2004)", "Horror", 5), ("50", "Delta (2005)", "Comedy|", 6),
]
USER_ROWS = [
    ("1", "F", "18", "1", "00001", 1), ("2", "M", "19", "1", "00002", 2),
    ("3", "F", "35", "1", "00003", 3), ("4", "M", "36", "1", "00004", 4),
    ("5", "M", "50", "1", "00005", 5), ("6", "F", "51", "1", "00006", 6),
    ("7", "X", "-1", "1", "00007", 7),
]
# Review sentences made up for the test (in a Latin-script tonal language).
REVIEW_ROWS = [
    (1, "Phòng SẠCH, phòng đẹp và rộng!", "GENERAL", "ROOMS", "positive", 1),
    (2, "Wi-Fi 10/10 ok,tốt", "QUALITY", "ROOMS", " Positive", 2),
    (3, "Phòng cũ và ồn", "QUALITY", "ROOMS", "negative", 3),
    (None, "Giá $5 rất cao", "PRICES", "HOTEL", "negative", 4),
    (5, "123 !!!", "GENERAL", "FACILITIES", "positive", 5),
    (6, "", "GENERAL", "SERVICE", "neutral", 6),
]
STOP_ROWS = [("và",), ("và",), ("Rất",), ("rất cao",)]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "ratings": spark.createDataFrame(RATING_ROWS, RATINGS_SCHEMA),
        "movies": spark.createDataFrame(MOVIE_ROWS, MOVIES_SCHEMA),
        "users": spark.createDataFrame(USER_ROWS, USERS_SCHEMA),
        "reviews": spark.createDataFrame(REVIEW_ROWS, REVIEWS_SCHEMA),
        "stopwords": spark.createDataFrame(STOP_ROWS, "word string"),
    }


def rounded(df, digits=4):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r)
                  for r in df.collect())


def test_movie_stats_count_repeats_and_keep_unknown_movies(tables):
    got = rounded(movie_stats.movie_rating_stats(tables["ratings"], tables["movies"]))
    assert got == [("10", "Alpha (2001)", 4.0, 5), ("30", "Gamma", 4.125, 4),
                   ("50", "Delta (2005)", 2.0, 1), ("9", "Beta (2002)", 4.0, 5),
                   ("99", "", 1.0, 1)]


def test_top_rated_movie_tie_goes_to_smallest_id_as_string(tables):
    got = movie_stats.top_rated_movie(tables["ratings"], tables["movies"]).collect()
    assert [r.movie_id for r in got] == ["10"]


def test_top_rated_movie_without_title_gives_nothing(spark, tables):
    movies = tables["movies"].where("movie_id <> '10'")
    got = movie_stats.top_rated_movie(tables["ratings"], movies).collect()
    assert got == []


def test_genre_means_weight_every_rating(tables):
    got = rounded(movie_stats.genre_rating_stats(tables["ratings"], tables["movies"]))
    assert got == [("", 1.0, 1), ("Comedy", 3.6667, 6), ("Drama", 4.0, 10),
                   ("The (2003)", 4.125, 4)]


def test_gender_means_fill_zero_and_keep_other_codes(tables):
    got = rounded(movie_stats.movie_rating_by_gender(tables["ratings"], tables["users"],
                                                     tables["movies"]))
    assert got == [("10", "Alpha (2001)", 4.25, 3.8333), ("30", "Gamma", 4.125, 0.0),
                   ("50", "Delta (2005)", 0.0, 0.0), ("9", "Beta (2002)", 4.0, 4.0),
                   ("99", "Unknown", 0.0, 1.0)]


def test_age_bands_have_inclusive_upper_bounds(tables):
    got = rounded(movie_stats.movie_rating_by_age_group(tables["ratings"], tables["users"],
                                                        tables["movies"]))
    assert got == [("10", "Alpha (2001)", 5.0, 3.5, 4.5, 3.5), ("30", "Gamma", 0.0, 4.0, 4.25, 0.0),
                   ("9", "Beta (2002)", 4.0, 4.0, 4.0, 0.0), ("99", "Unknown", 1.0, 0.0, 0.0, 0.0)]


def test_strict_load_fails_on_first_bad_line(tables):
    with pytest.raises(catalog.BadRatingLine, match="b:9"):
        catalog.load_ratings(tables["ratings"], strict=True)


def test_valid_and_invalid_lines_cover_input_once(tables):
    valid = catalog.load_ratings(tables["ratings"]).count()
    invalid = catalog.invalid_rating_lines(tables["ratings"])
    assert valid + invalid.count() == len(RATING_ROWS)
    assert sorted(r.reason for r in invalid.collect()) == ["missing", "not_a_number", "not_finite"]


def test_clean_words_delete_marks_and_drop_exact_stop_words(tables):
    got = review_words.review_clean_words(tables["reviews"], tables["stopwords"])
    words = sorted(r.word for r in got.collect())
    assert words == sorted("phòng sạch phòng đẹp rộng wifi oktốt phòng cũ ồn giá $ rất cao".split())


def test_counts_skip_null_ids_but_keep_the_group(tables):
    got = rounded(review_labels.review_count_by_category(tables["reviews"]))
    assert got == [("GENERAL", 3), ("PRICES", 0), ("QUALITY", 2)]


def test_top_aspects_use_tidy_labels_and_break_ties_by_name(tables):
    pos = review_labels.top_positive_aspect(tables["reviews"]).collect()
    neg = review_labels.top_negative_aspect(tables["reviews"]).collect()
    assert [tuple(r) for r in pos] == [("ROOMS", 2)]
    assert [tuple(r) for r in neg] == [("HOTEL", 1)]


def test_top_words_use_raw_labels_and_code_point_ties(tables):
    words = review_words.clean_words(tables["reviews"], tables["stopwords"])
    pos = rounded(review_words.top_positive_words(words, 2))
    neg = rounded(review_words.top_negative_words(words, 2))
    related = rounded(review_words.top_related_words(words, 2))
    assert pos == [("GENERAL", "phòng", 2), ("GENERAL", "rộng", 1)]
    assert neg == [("PRICES", "$", 1), ("PRICES", "cao", 1), ("QUALITY", "cũ", 1),
                   ("QUALITY", "phòng", 1)]
    assert related == [("GENERAL", "phòng", 2), ("GENERAL", "rộng", 1), ("PRICES", "$", 1),
                       ("PRICES", "cao", 1), ("QUALITY", "cũ", 1), ("QUALITY", "oktốt", 1)]


def test_results_do_not_depend_on_partitioning(tables):
    one = rounded(movie_stats.movie_rating_stats(tables["ratings"].coalesce(1), tables["movies"]))
    many = rounded(movie_stats.movie_rating_stats(tables["ratings"].repartition(7),
                                                  tables["movies"].repartition(3)))
    assert one == many


def test_titles_meet_in_any_spelling(spark):
    titles = ["Harbor, The (1998)", " The  harbor (1998)", "Harbor, The", "The Harbor", "Harbor", "Harbor, The (98)", None, "", " ", " "]
    movies = spark.createDataFrame([(str(i), title, None, i) for i, title in enumerate(titles)], MOVIES_SCHEMA)
    got = {(r.movie_id, r.title_key, r.n_movies) for r in catalog.same_title_movies(movies).collect()}
    assert got == {("0", "the harbor (1998)", 2), ("1", "the harbor (1998)", 2), ("2", "the harbor", 2), ("3", "the harbor", 2)}


def test_lift_counts_rare_pairs(spark):
    reviews = spark.createDataFrame([("khách sạn",)] * 5 + [("khách đến",), ("Sạn. khách",), (None,), ("a",), ("",)], "review string")
    pairs = word_pairs.word_pair_counts(reviews)
    got = [tuple(r) for r in word_pairs.compound_word_candidates(pairs).collect()]
    assert got == [("khách", "sạn", 5, 5 * 7 / (6 * 5))]
