"""Similar words and the test of recommendations against plain versions."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_for, tables_dir
from ratelens.plans import recommendation_backtest as backtest
from ratelens.plans import similar_words as sw
from ratelens.sources.tables import RATINGS_SCHEMA, Tables


@pytest.mark.parametrize("folder,block_words", [("odd", 1024), ("odd", 60), ("sf0.001", 1024)])
def test_similar_words_equal_reference_sql(spark, folder, block_words):
    path = tables_dir(folder)
    found = sw.similar_words(Tables(spark, path).reviews, block_words=block_words)
    assert assert_same_rows(found, duck_for(path), sw.SIMILAR_WORDS_SQL) > 0


def test_words_in_equal_surroundings_are_similar(spark, monkeypatch):
    monkeypatch.setattr(sw, "TILE_CONTEXTS", 2)
    texts = ["the red cat sat"] * 3 + ["The red kat sat!"] * 3 + ["a dog ran off", None, "", "lone"]
    reviews = spark.createDataFrame([(text,) for text in texts], "review string")
    best = {r.word: (r.similar_word, r.similarity) for r in sw.similar_words(reviews, n=1, min_count=3).collect()}
    assert best["cat"] == ("kat", 1.0) and best["kat"] == ("cat", 1.0) and "dog" not in best
    assert sw.similar_words(reviews.limit(0)).count() == 0


def test_neighbours_are_counted_both_ways_after_one_shuffle(spark):
    reviews = spark.createDataFrame([("b a a",), ("A b",), ("c",), ("",), (None,)], "review string")
    counts = sw.neighbour_counts(reviews)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(tuple(r) for r in counts.collect()) == [("a", "a", 2), ("a", "b", 3), ("b", "a", 3)]


def test_the_length_of_a_profile_is_not_added_up_again_for_each_entry(spark):
    reviews = spark.createDataFrame([("a b c a b d",), ("a b c a b d",), (None,), ("",)], "review string")
    profiles = sw.word_profiles(reviews, 1)
    assert "aggregate(" not in profiles._jdf.queryExecution().optimizedPlan().toString()
    found = {r.word: r for r in profiles.collect()}
    assert set(found) == {"a", "b", "c", "d"}
    assert all(abs(sum(weight ** 2 for weight in r.weights) - 1) < 1e-12 for r in found.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_popular_hits_equal_reference_sql(spark, folder, tmp_path):
    path = tables_dir(folder)
    users = backtest.recommendation_backtest(Tables(spark, path).ratings, str(tmp_path))
    assert assert_same_rows(users.drop("model_hits"), duck_for(path), backtest.POPULAR_HITS_SQL) > 0
    assert users.where("model_hits > least(n_new, 10)").isEmpty()
    rates = spark.read.parquet(f"{tmp_path}/hit_rates").first()
    assert 0 < rates.popular_hit_rate < 1 and rates.model_hit_rate > 0.8 * rates.popular_hit_rate


def test_the_model_learns_that_old_ratings_fade(spark, tmp_path):
    """Movies of the last weeks before each cutoff are what users rate next; an old favourite is not."""
    cutoff, day = backtest.CUTOFF, backtest.DAY
    rows = [(f"old{i}", "classic", "5", cutoff - 200 * day) for i in range(40)]
    for i in range(20):
        rows += [(f"a{i}", "spring", "4", cutoff - 100 * day), (f"b{i}", "x", "4", cutoff - 400 * day), (f"b{i}", "spring", "4", cutoff - 80 * day)]
        rows += [(f"c{i}", "winter", "4", cutoff - 5 * day), (f"d{i}", "x", "4", cutoff - 400 * day), (f"d{i}", "winter", "4", cutoff + day)]
    ratings = spark.createDataFrame([(*row, "f", at) for at, row in enumerate(rows)], RATINGS_SCHEMA)
    users = backtest.recommendation_backtest(ratings, str(tmp_path), n=1)
    assert {(r.n_new, r.popular_hits, r.model_hits) for r in users.collect()} == {(1, 0, 1)}
    assert backtest.recommendation_backtest(ratings.limit(0), str(tmp_path / "none")).count() == 0
