"""Text readers and writers: exact round trips, refusal to overwrite, report lines."""

from __future__ import annotations

import os
import tempfile

import pytest

from ratelens.plans import reports
from ratelens.sources import text_files
from test_edge_cases import MOVIE_ROWS, RATING_ROWS, REVIEW_ROWS, STOP_ROWS
from ratelens.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, REVIEWS_SCHEMA


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ratelens-io-"), name)


def test_words_text_round_trip_keeps_nulls_as_empty_fields(spark):
    rows = [("phòng", "GENERAL", None, "positive"), ("$", None, "HOTEL", " Positive"),
            ("a|b", "STYLE&OPTIONS", "ROOM_AMENITIES", "")]
    words = spark.createDataFrame(rows, "word string, category string, aspect string, "
                                        "sentiment string")
    path = fresh("words")
    text_files.write_lines(reports.words_text_lines(words), "line", path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted(["phòng,GENERAL,,positive", "$,,HOTEL, Positive",
                            "a|b,STYLE&OPTIONS,ROOM_AMENITIES,"])
    back = reports.read_words_text(spark, path).collect()
    assert sorted(tuple(r) for r in back) == sorted(
        [("phòng", "GENERAL", None, "positive"), ("$", None, "HOTEL", " Positive"),
         ("a|b", "STYLE&OPTIONS", "ROOM_AMENITIES", None)])


def test_words_export_fails_if_words_are_missing_from_the_text(spark, sf001, monkeypatch):
    def write_less(df, line, path):
        text_files.write_lines(df.limit(3), line, path)

    monkeypatch.setattr(reports, "write_lines", write_less)
    with pytest.raises(ValueError, match="holds 3 words instead of"):
        reports.run_words_text_export(spark, sf001)


def test_writers_refuse_an_existing_folder(spark):
    path = fresh("out")
    df = spark.createDataFrame([("x",)], "line string")
    text_files.write_lines(df, "line", path)
    with pytest.raises(Exception, match="already exists"):
        text_files.write_lines(df, "line", path)


def test_delimited_scan_trims_and_skips_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="ratelens-in-")
    with open(os.path.join(folder, "ratings_1.txt"), "w") as f:
        f.write("1, 10, 4.5, 100\r\n2, 11,,\r\nbroken\r\n3,\t12 , 3.0\r\n")
    got = text_files.scan_delimited_text(spark, folder, ["user_id", "movie_id", "rating", "ts"],
                                         min_fields=3).collect()
    assert sorted((r.user_id, r.movie_id, r.rating, r.ts) for r in got) == [
        ("1", "10", "4.5", "100"), ("3", "12", "3.0", None)]


def test_movie_report_lines_are_numbered_in_id_order_with_result_last(spark):
    ratings = spark.createDataFrame(RATING_ROWS, RATINGS_SCHEMA)
    movies = spark.createDataFrame(MOVIE_ROWS, MOVIES_SCHEMA)
    report = reports.movie_rating_report(ratings, movies).orderBy("position").collect()
    assert [r.position for r in report] == [1, 2, 3, 4, 5, 6]
    assert report[0].line == "Alpha (2001)\tAverage rating: 4.00 (Total: 5)"
    assert report[1].line == "Gamma\tAverage rating: 4.13 (Total: 4)"
    assert report[4].line == "\tAverage rating: 1.00 (Total: 1)"
    assert report[5].line == "RESULT\tAlpha (2001) is highest with 4.00"
    path = fresh("movie_report")
    reports.write_rating_report(reports.movie_rating_report(ratings, movies), path)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    written = []
    for name in files:
        with open(os.path.join(path, name), encoding="utf-8") as f:
            written.extend(f.read().splitlines())
    assert written == [r.line for r in report]


def test_review_suite_reports_each_output(spark):
    folder = tempfile.mkdtemp(prefix="ratelens-tables-")
    spark.createDataFrame(REVIEW_ROWS, REVIEWS_SCHEMA).write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame(STOP_ROWS, "word string").write.parquet(f"{folder}/stopwords.parquet")
    out = fresh("suite")
    got = dict((r.output, r.n_rows) for r in
               reports.review_report_suite(spark, folder, out).collect())
    assert got["words"] == 14
    assert got["category_counts"] == 3
    assert got["top_positive_aspect"] == 1
    with pytest.raises(FileExistsError):
        reports.review_report_suite(spark, folder, out)


def test_typed_semicolon_load_cuts_at_every_separator_and_nulls_bad_fields(spark):
    folder = tempfile.mkdtemp(prefix="ratelens-reviews-")
    # review lines made up for the test; the second review holds a separator
    with open(os.path.join(folder, "reviews.txt"), "w", encoding="utf-8") as f:
        f.write("1;Phòng đẹp;GENERAL;ROOMS;positive\n"
                "2;tốt; rẻ;PRICES;HOTEL;negative\n"
                "x;;QUALITY;;neutral\n")
    got = text_files.scan_typed_csv(
        spark, folder, "id int, review string, category string, aspect string, sentiment string")
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (1, "Phòng đẹp", "GENERAL", "ROOMS", "positive"),
        (2, "tốt", " rẻ", "PRICES", "HOTEL"),
        (None, None, "QUALITY", None, "neutral")], key=str)


def test_forced_title_broadcast_is_a_broadcast_join(spark):
    import contextlib
    import io
    from ratelens.plans import movie_stats
    ratings = spark.createDataFrame(RATING_ROWS, RATINGS_SCHEMA)
    movies = spark.createDataFrame(MOVIE_ROWS, MOVIES_SCHEMA)
    stats = ratings.groupBy("movie_id").count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        movie_stats.attach_titles(stats, movies, "", broadcast_titles=True).explain()
    assert "BroadcastHashJoin" in out.getvalue()
