"""Jobs keep little per task and store what several steps read."""

from __future__ import annotations

import re
import tempfile

from ratelens.functions.text import distinct_words
from ratelens.plans import approximate, catalog
from ratelens.sources.tables import RATINGS_SCHEMA, Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_file_audit_counts_lines_without_a_row_for_each(spark):
    numbers = [0, 1, 63, 64, 64, 127, 128, 5000, 5000, 5000]
    ratings = spark.createDataFrame([("u", "m", "4", 7, "a", n) for n in numbers], RATINGS_SCHEMA)
    audit = catalog.rating_file_audit(ratings)
    assert [(r.n_rows, r.n_copies) for r in audit.collect()] == [(10, 3)]
    assert not re.search(r"keys=\[[^]]*line_no", plan(audit))


def test_distinct_raters_use_sketches_that_grow(spark):
    rows = [(user, "m", "4", 7, "a", n) for n, user in enumerate(["", " ", "1", "2", "2"])]
    got = approximate.distinct_raters_per_movie_approx(spark.createDataFrame(rows, RATINGS_SCHEMA))
    assert [tuple(r) for r in got.collect()] == [("m", 3)]
    assert "hll_sketch" in plan(got)


def test_copies_are_dropped_after_lines_are_dealt_out(spark, odd):
    reading = plan(catalog.rating_lines_dedup(Tables(spark, odd).ratings)).rpartition("Exchange")[2]
    assert "Scan" in reading and "Aggregate" not in reading


def test_words_of_a_review_are_made_distinct_in_its_row(spark):
    text = spark.createDataFrame([("Good, good food 5",), (None,)], "review string")
    assert [r[0] for r in text.select(distinct_words("review")).collect()] == [["good", "food"], []]
