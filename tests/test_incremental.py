"""Merges of rating files give the batch result in any order, write only what
the new files add, skip files merged before, and ignore what a stopped merge or
fold left behind."""

from __future__ import annotations

import tempfile

from table_checks import duck_for, normalized, tables_dir
from ratelens.plans import incremental as inc
from ratelens.sources.tables import Tables


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def _files(ratings):
    names = sorted(r.source_file for r in ratings.select("source_file").distinct().collect())
    return [ratings.where(ratings.source_file == name) for name in names]


def test_movie_totals_in_any_order_and_rerun_is_a_no_op(spark):
    folder = tables_dir("odd")
    ratings = Tables(spark, folder).ratings
    files = _files(ratings)
    want = normalized(duck_for(folder).execute(inc.MOVIE_STATS_INCREMENTAL_MERGE_SQL).fetchall())
    assert len(files) > 1

    for order in (files, files[::-1]):
        table = inc.movie_totals_table(spark, tempfile.mkdtemp(prefix="ratelens-kt-"))
        assert [table.merge(lines, inc.movie_totals) for lines in order] == [1] * len(files)
        assert table.merge(ratings, inc.movie_totals) == 0
        assert table.current_version() == len(files)
        assert _rows(inc.movie_totals_result(table)) == want


def test_a_merge_writes_only_the_new_files_keys(spark):
    schema = "user_id string, movie_id string, rating string, ts string, source_file string, line_no bigint"
    first = spark.createDataFrame([("u", f"m{i}", "4", "1", "a", i) for i in range(50)], schema)
    second = spark.createDataFrame([("u", "m1", "2", "1", "b", 1), ("v", "m1", "x", "1", "b", 2)], schema)
    table = inc.movie_totals_table(spark, tempfile.mkdtemp(prefix="ratelens-kt-"))
    table.merge(first, inc.movie_totals)
    table.merge(first.unionByName(second), inc.movie_totals)
    assert [tuple(r) for r in spark.read.parquet(f"{table.root}/v=00000002/data").collect()] == [("m1", 2.0, 1, 1)]
    got = {r.movie_id: tuple(r)[1:] for r in inc.movie_totals_result(table).collect()}
    assert len(got) == 50 and got["m1"] == (6.0, 2, 3.0, 2) and got["m2"] == (4.0, 1, 4.0, 1)


def test_half_written_folders_are_ignored_and_replaced(spark):
    folder = tables_dir("odd")
    ratings = Tables(spark, folder).ratings
    table = inc.latest_ratings_table(spark, tempfile.mkdtemp(prefix="ratelens-kt-"))
    table.merge(_files(ratings)[0], inc.latest_ratings)
    # a merge and a fold that stopped after writing their rows but before listing their files
    stray = spark.createDataFrame([("u", "m", 1.0, 1, "x", 1)], inc.LATEST_RATING_SCHEMA)
    stray.write.parquet(f"{table.root}/v=00000002/data")
    stray.write.parquet(f"{table.root}/base=00000001/data")
    assert table.current_version() == 1
    table.fold()
    table.merge(ratings, inc.latest_ratings)
    want = normalized(duck_for(folder).execute(inc.USER_MOVIE_LATEST_RATING_SQL).fetchall())
    assert _rows(inc.latest_ratings_result(table)) == want
    table.fold()
    assert table.merge(ratings, inc.latest_ratings) == 0
    assert _rows(inc.latest_ratings_result(table)) == want
