"""Movie means corrected for lenient and harsh raters.

Each rating is the overall mean plus an effect of its user and one of its movie;
both are fitted together by least squares, with a penalty that keeps effects of
few ratings small. Given the movie effects, the best user effects are known, so
only a linear system over movies is left. Conjugate gradients solve it: each step
is one pass over the distinct (user, movie) pairs, which are stored in buckets by
user. Only one number per movie is sent to them, so that a step needs no shuffle
of pairs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.plans.catalog import counted_ratings
from ratelens.session import reliable_checkpoint, scratch_path
from ratelens.sources.tables import Tables

SENT_MOVIES = 5_000_000  # with more movies, the planner chooses how steps and pairs meet


class NotConverged(RuntimeError):
    """The effects were still changing after the allowed number of steps."""


def bucketed_pairs(ratings: DataFrame, penalty: float) -> tuple[str, float, float]:
    """Store the counted ratings per (user, movie), bucketed by user.

    Returns the table's name, the mean of all ratings and their standard
    deviation. ``share`` is the part of the user's effect that a rating carries.
    """
    spark = ratings.sparkSession
    counted = counted_ratings(ratings).select("user_id", "movie_id", "rating")
    mean, spread = counted.agg(F.avg("rating"), F.stddev_pop("rating")).first()
    own = Window.partitionBy("user_id")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (counted.groupBy("user_id", "movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("above"))
             .repartition(buckets, "user_id")
             .withColumn("share", F.col("n") / (F.sum("n").over(own) + F.lit(penalty))))
    name = f"rating_pairs_{uuid.uuid4().hex[:12]}"
    (pairs.write.bucketBy(buckets, "user_id").sortBy("user_id")
     .option("path", scratch_path(spark, "rating_pairs")).saveAsTable(name))
    return name, mean or 0.0, spread or 0.0


def through_users(pairs: DataFrame, value) -> DataFrame:
    """Per movie, what its raters' effects take up when each pair adds ``value`` to its user."""
    return (pairs.select("movie_id", (F.col("share") * F.sum(value).over(Window.partitionBy("user_id"))).alias("taken"))
            .groupBy("movie_id").agg(F.sum("taken").alias("taken")))


def pairs_with_steps(pairs: DataFrame, state: DataFrame, movies: int) -> DataFrame:
    """The stored pairs with the ``step`` of their movie, still in buckets by user."""
    steps = state.select("movie_id", "step")
    return pairs.join(F.broadcast(steps) if movies <= SENT_MOVIES else steps, "movie_id")


def movie_rating_adjusted(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-4,
                          max_steps: int = 100) -> DataFrame:
    """Per rated movie: ``adjusted_avg``, the plain ``avg_rating`` and ``n_ratings``.

    Stops once no effect can be further from its exact value than ``tolerance``
    standard deviations of the ratings: the system's smallest eigenvalue is at
    least ``penalty``, so the remaining residual bounds the error. Raises
    ``NotConverged`` if ``max_steps`` don't suffice.
    """
    spark = ratings.sparkSession
    name, mean, spread = bucketed_pairs(ratings, penalty)
    try:
        pairs = spark.table(name)
        totals = pairs.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("above").alias("above"))
        right = F.col("above") - F.col("taken")
        weight = F.col("n") + F.lit(penalty)
        state = reliable_checkpoint(totals.join(through_users(pairs, F.col("above")), "movie_id").select(
            "movie_id", "n", "above", weight.alias("weight"), F.lit(0.0).alias("effect"),
            right.alias("residual"), (right / weight).alias("step")))
        left, size, movies = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / F.col("weight")),
                                       F.count(F.lit(1))).first()
        steps = 0
        while (left or 0.0) ** 0.5 > penalty * tolerance * spread:
            if steps == max_steps:
                raise NotConverged(f"after {steps} steps, effects may still be off by {left ** 0.5 / penalty:.3g}")
            moved = through_users(pairs_with_steps(pairs, state, movies), F.col("n") * F.col("step"))
            state = reliable_checkpoint(state.join(moved, "movie_id").withColumn(
                "change", F.col("weight") * F.col("step") - F.col("taken")).drop("taken"))
            along = size / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
            state = (state.withColumn("effect", F.col("effect") + F.lit(along) * F.col("step"))
                     .withColumn("residual", F.col("residual") - F.lit(along) * F.col("change")).drop("change"))
            left, smaller = state.agg(F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / F.col("weight"))).first()
            state = state.withColumn("step", F.col("residual") / F.col("weight") + F.lit(smaller / size) * F.col("step"))
            size, steps = smaller, steps + 1
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # only its name; the stored files stay
    return state.select("movie_id", (F.lit(mean) + F.col("effect")).alias("adjusted_avg"),
                        (F.lit(mean) + F.col("above") / F.col("n")).alias("avg_rating"), F.col("n").alias("n_ratings"))


def run_movie_rating_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_adjusted(Tables(spark, tables_dir).ratings)
