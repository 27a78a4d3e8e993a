"""A test of recommendations on the past.

Ratings before a cutoff are known, later ones show what users chose to rate
next. Two lists are tested: the movies with the most raters, and a model that
lets old ratings fade. How fast they fade is learned from known ratings alone,
by the same test at an earlier cutoff. Each user is offered the first movies of
a list that they haven't rated yet. All users share one order of movies, so a
movie's place in a user's list is its rank less the movies before it that the
user knows; users and movies are never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.position import with_position
from ratelens.plans import sqlparts as S
from ratelens.plans.catalog import counted_ratings
from ratelens.session import scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table

DAY = 86_400
CUTOFF = 1_704_067_200  # 2024-01-01 UTC
HALF_LIVES = (30, 180, 3650)  # days after which a rating counts half
TRIAL_DAYS = 90  # known ratings of so many last days choose among them


def first_choices(lines: DataFrame, cutoff: int) -> DataFrame:
    """One row per user and movie: ``known``, the time of the last rating before ``cutoff``, or null if all are later."""
    return lines.groupBy("user_id", "movie_id").agg(F.max(F.when(F.col("ts") < cutoff, F.col("ts"))).alias("known"))


def faded_raters(cutoff: int, half_life: int) -> Column:
    age = (F.lit(cutoff) - F.col("known")) / F.lit(float(half_life * DAY))
    return F.round(F.sum(F.pow(F.lit(0.5), age)), 6)


def foreseen(choices: DataFrame, lists: dict[str, Column], n: int) -> DataFrame:
    """Per user with known and new movies: ``n_new``, and for each list how many new movies are among its first ``n``.

    ``lists`` maps a name to the aggregate over a movie's known ratings that the
    list is sorted by, largest first, ties to the smaller ``movie_id``.
    """
    scores = choices.where("known is not null").groupBy("movie_id").agg(*[score.alias(name) for name, score in lists.items()])
    ranked = choices
    for name in lists:
        places = with_position(scores.select("movie_id", name), [F.col(name).desc(), F.col("movie_id").asc()], f"{name}_rank")
        ranked = ranked.join(places.drop(name), "movie_id", "left")
    is_known = F.col("known").isNotNull()
    for name in lists:
        before = F.count_if(is_known).over(Window.partitionBy("user_id").orderBy(F.col(f"{name}_rank").asc_nulls_last())
                                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = ranked.withColumn(name, ~is_known & (F.col(f"{name}_rank") - before <= n))
    users = ranked.groupBy("user_id").agg(F.count_if(is_known).alias("n_known"), F.count_if(~is_known).alias("n_new"),
                                          *[F.count_if(name).alias(name) for name in lists])
    return users.where("n_known > 0 and n_new > 0").drop("n_known")


def learned_half_life(lines: DataFrame, cutoff: int, n: int) -> int:
    """The half-life that foresees most of the last ``TRIAL_DAYS`` days before ``cutoff``; the longest if none does better."""
    trial = cutoff - TRIAL_DAYS * DAY
    choices = store_table(first_choices(lines.where(F.col("ts") < cutoff), trial), scratch_path(lines.sparkSession, "trial_choices"))
    hits = foreseen(choices, {f"days_{days}": faded_raters(trial, days) for days in HALF_LIVES}, n).agg(
        *[F.sum(f"days_{days}").alias(str(days)) for days in HALF_LIVES]).first()
    return max(HALF_LIVES, key=lambda days: (hits[str(days)] or 0, days))


def recommendation_backtest(ratings: DataFrame, out_dir: str, cutoff: int = CUTOFF, n: int = 10) -> DataFrame:
    """Per user with ratings before ``cutoff`` and first ratings after it: how many of those movies each list foresaw.

    Lines without a time or a valid rating don't count; repeats count once. The
    hit rates of both lists over all users, and the half-life that the model
    learned, are written to ``out_dir/hit_rates``.
    """
    lines = counted_ratings(ratings).where("ts is not null")
    half_life = learned_half_life(lines, cutoff, n)
    choices = store_table(first_choices(lines, cutoff), f"{out_dir}/choices")
    lists = {"popular_hits": F.count(F.lit(1)), "model_hits": faded_raters(cutoff, half_life)}
    users = store_table(foreseen(choices, lists, n), f"{out_dir}/users")
    users.agg(F.sum("n_new").alias("n_new"), (F.sum("popular_hits") / F.sum("n_new")).alias("popular_hit_rate"),
              (F.sum("model_hits") / F.sum("n_new")).alias("model_hit_rate"), F.lit(half_life).alias("half_life_days")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/hit_rates")
    return users


def run_recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many newly rated movies recommendations foresaw, beside a plain list of popular movies."""
    return recommendation_backtest(Tables(spark, tables_dir).ratings, scratch_path(spark, "backtest"))


POPULAR_HITS_SQL = f"""WITH {S.COUNTED},
choices AS (SELECT user_id, movie_id, min(ts) < {CUTOFF} AS known FROM counted WHERE ts IS NOT NULL GROUP BY ALL),
popular AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place FROM choices WHERE known GROUP BY 1),
users AS (SELECT user_id FROM choices GROUP BY 1 HAVING bool_or(known) AND NOT bool_and(known)),
offered AS (SELECT user_id, movie_id FROM users, popular WHERE NOT EXISTS (
              SELECT 1 FROM choices c WHERE c.user_id = users.user_id AND c.movie_id = popular.movie_id AND known)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10)
SELECT user_id, count(*) AS n_new, count(o.movie_id) AS popular_hits
FROM choices c SEMI JOIN users USING (user_id) LEFT JOIN offered o USING (user_id, movie_id) WHERE NOT known GROUP BY 1"""
