"""Deliveries of text files: loads and updates against reference SQL, odd lines, reruns and stops."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_same_rows, duck_for, normalized, tables_dir
from ratelens.plans import deliveries as d
from ratelens.sources.published_table import PublishedTable
from ratelens.sources.tables import FILE_LINES_SCHEMA, MOVIES_SCHEMA, Tables
from ratelens.sources.text_files import read_lines, scan_typed_csv

JOBS = [
    (d.run_rating_text_files_load, d.RATING_TEXT_FILES_LOAD_SQL),
    (d.run_review_text_files_load, d.REVIEW_TEXT_FILES_LOAD_SQL),
    (d.run_movie_catalogue_update, d.MOVIE_CATALOGUE_UPDATE_SQL),
    (d.run_rating_delivery_update, d.RATING_DELIVERY_UPDATE_SQL),
    (d.run_review_delivery_update, d.REVIEW_DELIVERY_UPDATE_SQL),
    (d.run_rating_text_load, d.RATING_TEXT_LOAD_SQL),
    (d.run_stopword_list_load, d.STOPWORD_LIST_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, folder, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


def lines(spark, kind: str, *texts: str, file: str = "a.txt"):
    return spark.createDataFrame([(file, i, kind, text) for i, text in enumerate(texts, 1)], FILE_LINES_SCHEMA)


def rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def test_rating_lines_keep_positions_and_skip_short_lines(spark, tmp_path):
    out = str(tmp_path / "raw")
    d.store_by_kind(d.rating_file_rows(lines(
        spark, "ratings", "1, 10, 4.5, 100\r", "2,11,,\r", "", "3,\t12 , x, 1a,9", "4, 1, 5\r\r", "5,6, ,,", ",,3")), out)
    assert rows(d.raw_table(spark, out, "ratings")) == normalized([
        ("1", "10", "4.5", 100, "a.txt", 1), ("3", "12", "x", None, "a.txt", 4), ("4", "1", "5", None, "a.txt", 5),
        ("5", "6", "", None, "a.txt", 6), ("", "", "3", None, "a.txt", 7)])


def test_review_lines_give_a_row_each(spark, tmp_path):
    # review lines made up for the test
    texts = ["1;Phòng \"đẹp;GENERAL;ROOMS;positive;x\r", "", "\r", "1a; ;;HOTEL", ""]
    got = d.review_file_rows(lines(spark, "reviews", *texts)).drop("source_file", "kind")
    assert rows(got) == normalized([(1, 1, "Phòng \"đẹp", "GENERAL", "ROOMS", "positive"), (2, *[None] * 5), (3, *[None] * 5),
                                    (4, None, " ", None, "HOTEL", None), (5, *[None] * 5)])
    (tmp_path / "reviews.csv").write_bytes("\n".join(texts[:4]).encode())
    assert scan_typed_csv(spark, str(tmp_path), "id int, review string").count() == 4


def test_lines_are_numbered_across_the_parts_of_a_file(spark, tmp_path):
    texts = {f"{name}.txt": [f"{name}{i}" * (i % 7) for i in range(count)] for name, count in (("a", 900), ("b", 3), ("c", 400))}
    for name, own in texts.items():
        (tmp_path / name).write_text("\n".join(own) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_lines(spark, str(tmp_path)).collect()
        loaded = d.delivered_files(spark, {"words": str(tmp_path / "a.txt"), "stopwords": [str(tmp_path / "b.txt")]}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, i, text) for name, own in texts.items() for i, text in enumerate(own, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {(r.kind, r.source_file) for r in loaded} == {("words", "a.txt"), ("stopwords", "b.txt")} and len(loaded) == 903


def test_catalogue_survives_a_stop_and_a_rerun(spark, tmp_path):
    movies = spark.createDataFrame([("1", "Old", "A", 1), (" 2", None, None, 2), ("3", "Same", None, 3), ("4", "Kept", "", 4)],
                                   MOVIES_SCHEMA)
    new = d.rating_file_rows(lines(spark, "movies", "1,Older,A", "1,New,A", "2, ,", "3,Same", "5,Added,B"))
    table = PublishedTable(spark, str(tmp_path / "catalogue"), d.CATALOGUE_SCHEMA)
    want = [("1", "New", "A", "changed"), ("2", "", None, "changed"), ("3", "Same", None, "unchanged"),
            ("4", "Kept", "", "kept"), ("5", "Added", "B", "added")]
    movies.write.parquet(f"{table.root}/v=00000001")
    os.remove(f"{table.root}/v=00000001/_SUCCESS")  # a publication that stopped half-way
    assert table.version() == 0 and table.read().count() == 0
    assert rows(d.update_catalogue(table, movies, new)) == normalized(want)
    again = d.update_catalogue(table, movies, new)
    assert table.version() == 2
    assert rows(again) == normalized([(*row[:3], "kept" if row[0] == "4" else "unchanged") for row in want])


def test_a_delivery_is_taken_in_once(spark, odd, tmp_path):
    t, root = Tables(spark, odd), str(tmp_path)
    first = rows(d.update_ratings(t.ratings, t.movies, t.file_lines, root))
    stored = [d.line_table(spark, f"{root}/{name}", schema) for name, schema in
              (("ratings", d.RATINGS_SCHEMA), ("rejected", d.REJECTED_SCHEMA))]
    sizes = [table.read().count() for table in stored]
    assert rows(d.update_ratings(t.ratings, t.movies, t.file_lines, root)) == first
    assert [table.read().count() for table in stored] == sizes
    delivered = d.rating_file_rows(t.file_lines).where("kind = 'ratings'").count()
    assert sizes[0] == t.ratings.count() + delivered
    reasons = {r.reason for r in stored[1].read().select("reason").distinct().collect()}
    assert {"too_few_fields", "missing", "not_a_number"} <= reasons

    once = rows(d.update_reviews(t.reviews, t.stopwords, t.file_lines, f"{root}/reviews"))
    assert rows(d.update_reviews(t.reviews, t.stopwords, t.file_lines, f"{root}/reviews")) == once
    assert spark.read.parquet(f"{root}/reviews/reviews/v=*/data").count() == t.reviews.count() + t.file_lines.where("kind = 'reviews'").count()
