"""Input that arrives late or is written oddly; all rows are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest

from ratelens.plans import catalog
from ratelens.sources.tables import RATINGS_SCHEMA
from ratelens.streaming import ratings_stream

DAY = 86_400


def rating(value: str | None, line: int, ts: int | None = 0, file: str = "a.txt") -> tuple:
    return ("1", "1", value, ts, file, line)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_daily_counts_do_not_depend_on_the_order_of_files(spark, order):
    files = [[rating("4", 1, 10), rating("2", 2, 900 * DAY), rating("x", 3, 10)],
             [rating("5", 1, 20, "b.txt"), rating("3", 2, 1800 * DAY, "b.txt"), rating("1", 3, None, "b.txt")]]
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    for number in order:  # one run per file, as after a restart
        spark.createDataFrame(files[number], RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        ratings_stream.stream_daily_counts(spark, folder, f"{work}/checkpoint", f"{work}/table")
    got = {(str(r.day), r.n_ratings, r.avg_rating) for r in ratings_stream.daily_counts_result(spark, f"{work}/table").collect()}
    assert got == {("1970-01-01", 2, 4.5), ("1972-06-19", 1, 2.0), ("1974-12-06", 1, 3.0)}


def test_odd_numbers_are_rejected_once(spark):
    values = ["3.5", " 4 ", "3.5\u0085", "3.5\u2028", "9" * 400, "NaN", None, "3.5\n"]
    lines = spark.createDataFrame([rating(value, i) for i, value in enumerate(values)], RATINGS_SCHEMA)
    loaded = {r.line_no: r.rating for r in catalog.load_ratings(lines).collect()}
    rejected = sorted(r.line_no for r in catalog.invalid_rating_lines(lines).collect())
    assert loaded == {0: 3.5, 1: 4.0, 7: 3.5}  # a final line feed is trimmed
    assert rejected == [2, 3, 4, 5, 6]
