"""Sessions, retention, shifts and adjusted means against plain versions, for any cut into parts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck_for, tables_dir
from ratelens.plans import rating_history as rh
from ratelens.plans.adjusted_ratings import NotConverged, bucketed_pairs, movie_rating_adjusted, pairs_with_steps, through_users
from ratelens.plans.catalog import counted_ratings
from ratelens.session import reliable_checkpoint
from ratelens.sources.tables import RATINGS_SCHEMA, Tables

JOBS = [(rh.run_user_rating_history, rh.USER_RATING_HISTORY_SQL),
        (rh.run_user_retention_by_cohort, rh.USER_RETENTION_BY_COHORT_SQL),
        (rh.run_movie_rating_shift, rh.MOVIE_RATING_SHIFT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, folder, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck_for(path), sql, digits=7)


def test_an_active_user_spans_parts(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(f" {'u' if i % 4 else i % 3}", str(i % 2), str(i % 9 / 2), int(rng.integers(0, 400_000)), f"f{i % 3}", i) for i in range(900)]
    rows += rows[:200:7] + [("u", "1", "5", None, "g", 1), ("u", "1", "x", 5, "g", 2)]
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    ratings.write.parquet(str(tmp_path / "ratings.parquet"))
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{tmp_path}/ratings.parquet/*.parquet')")
    for parts in (1, 7, 40):
        assert_same_rows(rh.user_rating_history(ratings, parts=parts), con, rh.USER_RATING_HISTORY_SQL)
        assert_same_rows(rh.movie_rating_shift(ratings, parts=parts), con, rh.MOVIE_RATING_SHIFT_SQL, digits=7)


def test_shifts_of_odd_movies(spark):
    """A movie without an id, one rated the same throughout and one rated in a single second have no shift."""
    levels = [1, 1, 1, 1, 1, 5, 5, 5, 5, 5]
    rows = [("u", movie, str(value), 0 if movie == "once" else at, str(movie), at)
            for movie in ("shifts", None, "once") for at, value in enumerate(levels)]
    rows += [("u", "even", "3", at, "even", at) for at in range(12)] + rows[:4] * 3
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    for parts in (1, 9):
        assert [tuple(r) for r in rh.movie_rating_shift(ratings, parts=parts).collect()] == [("shifts", 5, 5, 1.0, 5, 5.0, 1.0)]
    assert rh.movie_rating_shift(ratings.limit(0)).count() == 0


def test_shifts_are_found_where_the_ordered_lines_lie(spark):
    ratings = Tables(spark, tables_dir("odd")).ratings
    plan = rh.movie_rating_shift(ratings, parts=4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(part") == 1


def effects_solved_densely(rows, penalty: float) -> dict[str, float]:
    users, movies = (sorted({row[at] for row in rows}) for at in (0, 1))
    design = np.zeros((len(rows), len(users) + len(movies)))
    for line, (user, movie, _) in enumerate(rows):
        design[line, users.index(user)] = design[line, len(users) + movies.index(movie)] = 1
    values = np.array([row[2] for row in rows])
    system = design.T @ design + penalty * np.eye(design.shape[1])
    effects = np.linalg.solve(system, design.T @ (values - values.mean()))
    return dict(zip(movies, values.mean() + effects[len(users):]))


@pytest.mark.parametrize("penalty", [5.0, 0.5])
def test_adjusted_means_equal_a_dense_solution(spark, penalty):
    lines = Tables(spark, tables_dir("odd")).ratings.where("line_no % 23 = 0")
    rows = [tuple(r) for r in counted_ratings(lines).select("user_id", "movie_id", "rating").collect()]
    want = effects_solved_densely(rows, penalty)
    got = {r.movie_id: r for r in movie_rating_adjusted(lines, penalty).collect()}
    assert set(got) == set(want)
    assert max(abs(got[movie].adjusted_avg / value - 1) for movie, value in want.items()) < 1e-3
    for movie in list(want)[:50]:
        own = [rating for _, rated, rating in rows if rated == movie]
        assert got[movie].n_ratings == len(own) and abs(got[movie].avg_rating - np.mean(own)) < 1e-9


def test_adjusted_means_report_missing_convergence(spark):
    ratings = Tables(spark, tables_dir("odd")).ratings.limit(2000)
    with pytest.raises(NotConverged, match="after 1 steps"):
        movie_rating_adjusted(ratings, max_steps=1)
    assert movie_rating_adjusted(ratings.limit(0)).count() == 0
    one = spark.createDataFrame([("1", "1", "4", 1, "a", 1)] * 3, RATINGS_SCHEMA)
    assert [tuple(r) for r in movie_rating_adjusted(one).collect()] == [("1", 4.0, 4.0, 3)]


def test_a_step_of_adjusted_means_moves_no_pairs(spark):
    rows = [(f"u{u}", f"m{m}", str(1 + u % 5), 0, "a", u * 9 + m) for u in range(30) for m in range(9)]
    ratings = spark.createDataFrame(rows, "user_id string, movie_id string, rating string, ts bigint, source_file string, line_no bigint")
    name, _, _ = bucketed_pairs(ratings, 5.0)
    pairs = spark.table(name)
    state = reliable_checkpoint(pairs.select("movie_id").distinct().withColumn("step", F.lit(1.0)))
    taken = through_users(pairs_with_steps(pairs, state, 9), F.col("n") * F.col("step"))
    plan = taken._jdf.queryExecution().executedPlan().toString()
    spark.sql(f"DROP TABLE {name}")
    assert "hashpartitioning(movie_id" in plan and plan.count("hashpartitioning(") == 1
