"""Per-movie and per-genre rating statistics.

Each job aggregates the rating lines first and attaches titles and genres to
the (much smaller) aggregate afterwards, so the large side is reduced by
partial aggregation in every task before any shuffle, and a movie holding a
third of all lines costs one row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.numeric import AGE_BAND_LABELS
from ratelens.operators.aggregate import avg_count, segmented_means, sum_count, weighted_regroup
from ratelens.operators.topn import argmax_min_support
from ratelens.plans import sqlparts as S
from ratelens.plans.catalog import (counted_ratings, current_movies, current_users,
                                    load_ratings, movie_titles)
from ratelens.sources.tables import Tables

GENDER_SEGMENTS = (("M", "male_avg"), ("F", "female_avg"))
AGE_BAND_SEGMENTS = tuple(zip(AGE_BAND_LABELS, ("avg_0_18", "avg_18_35", "avg_35_50",
                                                 "avg_50_plus")))


def attach_titles(df: DataFrame, movies: DataFrame, unlisted: str,
                  broadcast_titles: bool = False) -> DataFrame:
    """Add the current title of each movie; ``unlisted`` for ids not in the catalogue.

    The title lookup runs after aggregation on one row per movie. The join
    strategy is left to the planner and adaptive execution, which broadcast
    the catalogue only when its measured size is under the broadcast
    threshold; ``broadcast_titles`` forces it for catalogues known to be small.
    """
    titles = movie_titles(movies).withColumn("_listed", F.lit(True))
    if broadcast_titles:
        titles = F.broadcast(titles)
    joined = df.join(titles, "movie_id", "left")
    title = F.when(F.col("_listed").isNull(), F.lit(unlisted)).otherwise(F.col("title"))
    return joined.withColumn("title", title).drop("_listed")


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and number of counted ratings per rated movie, with its title.

    Grouped by id, never by title; unlisted movies get the empty title.
    """
    stats = avg_count(counted_ratings(ratings), ["movie_id"], "rating")
    return attach_titles(stats, movies, "").select("movie_id", "title", "avg_rating",
                                                   "n_ratings")


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_count: int = 5) -> DataFrame:
    """The movie with the highest unrounded mean among those with at least
    ``min_count`` ratings and a positive mean; ties go to the smallest id.

    When the winner has no title the result is empty: the runner-up is not
    promoted, so the title test comes after the limit.
    """
    stats = avg_count(counted_ratings(ratings), ["movie_id"], "rating")
    best = argmax_min_support(stats, "avg_rating", "movie_id", "n_ratings", min_count)
    return (attach_titles(best, movies, "")
            .where(F.col("title").isNotNull() & (F.col("title") != ""))
            .select("movie_id", "title", "avg_rating", "n_ratings"))


def movie_genre_items(movies: DataFrame) -> DataFrame:
    """(movie_id, genres) of current movies, with a listed flag for the join."""
    return current_movies(movies).select("movie_id", "genres", F.lit(True).alias("_listed"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame, strict: bool = False) -> DataFrame:
    """Mean and count per genre item; a rating counts once per item of its movie.

    Ratings are summed per movie first and the sums are spread over genre
    items afterwards, so the mean weights every rating (it is not a mean of
    movie means) and the explode runs on one row per movie. Unlisted movies
    fall in the empty genre; a field of only pipes gives no genre.
    """
    per_movie = sum_count(load_ratings(ratings, strict), ["movie_id"], "rating")
    joined = per_movie.join(movie_genre_items(movies), "movie_id", "left")
    items = F.when(F.col("_listed").isNull(), F.array(F.lit(""))).otherwise(F.col("genres"))
    spread = joined.select(F.explode(items).alias("genre"), "rating_sum", "n_ratings")
    return weighted_regroup(spread, ["genre"]).select("genre", "avg_rating", "n_ratings")


def rated_by_known_users(ratings: DataFrame, users: DataFrame, user_filter=None) -> DataFrame:
    """Counted rating lines joined to the current row of their (known) user.

    The users side has one row per user; the planner broadcasts it when its
    measured size allows and otherwise shuffles both sides, with adaptive
    skew handling splitting the partitions of very active users.
    """
    cu = current_users(users)
    if user_filter is not None:
        cu = cu.where(user_filter)
    return counted_ratings(ratings).join(cu.drop("line_no"), "user_id", "inner")


def movie_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, mean rating of raters with gender exactly 'M' and exactly 'F'.

    Lines of unknown users or users with a null or empty gender are left out;
    any other code creates the movie's row but feeds neither mean. Empty
    means are 0.0; unlisted movies are titled 'Unknown'.
    """
    joined = rated_by_known_users(ratings, users,
                                  F.col("gender").isNotNull() & (F.col("gender") != ""))
    means = segmented_means(joined, "movie_id", F.col("gender"), "rating", GENDER_SEGMENTS)
    return attach_titles(means, movies, "Unknown").select(
        "movie_id", "title", "male_avg", "female_avg")


def movie_rating_by_age_group(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                              strict: bool = False) -> DataFrame:
    """Per movie, mean rating in the bands 0-18, 18-35, 35-50 and 50+ (0.0 if empty).

    Only lines of known users with an age other than -1 count. In strict
    mode a user line whose age is not a whole number raises.
    """
    if strict:
        check_strict_ages(users)
    joined = rated_by_known_users(ratings, users, F.col("age_band").isNotNull())
    means = segmented_means(joined, "movie_id", F.col("age_band"), "rating", AGE_BAND_SEGMENTS)
    return attach_titles(means, movies, "Unknown").select(
        "movie_id", "title", "avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")


class BadAge(ValueError):
    """Raised in strict mode when a user's age is not a whole number."""


def check_strict_ages(users: DataFrame) -> None:
    cu = current_users(users)
    bad = (cu.join(users.select(F.col("line_no"), F.col("age").alias("raw_age")), "line_no")
           .where(F.col("age").isNull()).orderBy("line_no").limit(1).collect())
    if bad:
        raise BadAge(f"user {bad[0].user_id}: age {bad[0].raw_age!r} is not a whole number")


def run_movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return movie_rating_stats(t.ratings, t.movies)


def run_top_rated_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_rated_movie(t.ratings, t.movies)


def run_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_rating_stats(t.ratings, t.movies)


def run_movie_rating_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return movie_rating_by_gender(t.ratings, t.users, t.movies)


def run_movie_rating_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return movie_rating_by_age_group(t.ratings, t.users, t.movies)


MOVIE_RATING_STATS_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES}
SELECT c.movie_id, CASE WHEN m.movie_id IS NULL THEN '' ELSE m.title END AS title,
       avg(c.rating) AS avg_rating, count(*) AS n_ratings
FROM counted c LEFT JOIN cur_movies m USING (movie_id)
GROUP BY c.movie_id, m.movie_id, m.title"""

TOP_RATED_MOVIE_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES},
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
          FROM counted GROUP BY movie_id),
best AS (SELECT * FROM stats WHERE n_ratings >= 5 AND avg_rating > 0
         ORDER BY avg_rating DESC, movie_id ASC LIMIT 1)
SELECT b.movie_id, m.title, b.avg_rating, b.n_ratings
FROM best b JOIN cur_movies m USING (movie_id) WHERE m.title <> ''"""

GENRE_RATING_STATS_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES},
items AS (SELECT c.rating, CASE WHEN m.movie_id IS NULL THEN [''] ELSE {S.genre_items('m.genres')} END AS g
          FROM counted c LEFT JOIN cur_movies m USING (movie_id))
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM items, unnest(g) AS t(genre) GROUP BY genre"""

MOVIE_RATING_BY_GENDER_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES}, {S.CURRENT_USERS},
j AS (SELECT c.movie_id, c.rating, u.gender FROM counted c JOIN cur_users u USING (user_id)
      WHERE u.gender IS NOT NULL AND u.gender <> '')
SELECT j.movie_id, CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE m.title END AS title,
  coalesce(avg(rating) FILTER (WHERE gender = 'M'), 0.0) AS male_avg,
  coalesce(avg(rating) FILTER (WHERE gender = 'F'), 0.0) AS female_avg
FROM j LEFT JOIN cur_movies m USING (movie_id) GROUP BY j.movie_id, m.movie_id, m.title"""

MOVIE_RATING_BY_AGE_GROUP_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES}, {S.CURRENT_USERS},
j AS (SELECT c.movie_id, c.rating, {S.age_band('u.age')} AS band
      FROM counted c JOIN cur_users u USING (user_id) WHERE u.age IS NOT NULL AND u.age <> -1)
SELECT j.movie_id, CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE m.title END AS title,
  coalesce(avg(rating) FILTER (WHERE band = '0-18'), 0.0) AS avg_0_18,
  coalesce(avg(rating) FILTER (WHERE band = '18-35'), 0.0) AS avg_18_35,
  coalesce(avg(rating) FILTER (WHERE band = '35-50'), 0.0) AS avg_35_50,
  coalesce(avg(rating) FILTER (WHERE band = '50+'), 0.0) AS avg_50_plus
FROM j LEFT JOIN cur_movies m USING (movie_id) GROUP BY j.movie_id, m.movie_id, m.title"""
