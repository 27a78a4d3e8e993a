"""Keeping keyed result tables current by merging new rating files.

New files are reduced to one row per key (partial aggregation), and only these
rows are written. A merge thus costs about as much as the new files, whatever
the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.latest import latest_per_key
from ratelens.plans import sqlparts as S
from ratelens.plans.catalog import counted_ratings
from ratelens.session import scratch_path
from ratelens.sources.keyed_table import KeyedTable
from ratelens.sources.tables import Tables

MOVIE_TOTALS_SCHEMA = "movie_id string, rating_sum double, n_ratings bigint, files bigint"
LATEST_RATING_SCHEMA = ("user_id string, movie_id string, rating double, ts bigint, "
                        "source_file string, line_no bigint")


def summed_totals(totals: DataFrame) -> DataFrame:
    """Add up the totals that a movie has from several merges."""
    return totals.groupBy("movie_id").agg(*[F.sum(name).alias(name) for name in ("rating_sum", "n_ratings", "files")])


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: sum and number of counted ratings, and number of files with one."""
    per_file = counted_ratings(ratings).groupBy("movie_id", "source_file").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings"))
    return summed_totals(per_file.select("movie_id", "rating_sum", "n_ratings", F.lit(1).cast("bigint").alias("files")))


def latest_lines(lines: DataFrame) -> DataFrame:
    """Per (user, movie) the latest line: by time with null first, then file, then line."""
    order = F.struct(F.col("ts").isNotNull(), F.coalesce("ts", F.lit(0)), "source_file", "line_no")
    return latest_per_key(lines.withColumn("_order", order), ["user_id", "movie_id"], "_order").drop("_order")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest counted rating line of each (user, movie)."""
    return latest_lines(counted_ratings(ratings).select(
        "user_id", "movie_id", "rating", "ts", "source_file", "line_no"))


def movie_totals_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, MOVIE_TOTALS_SCHEMA, summed_totals)


def latest_ratings_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, LATEST_RATING_SCHEMA, latest_lines)


def movie_totals_result(table: KeyedTable) -> DataFrame:
    return table.read().select("movie_id", "rating_sum", "n_ratings",
                               (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
                               "files")


def latest_ratings_result(table: KeyedTable) -> DataFrame:
    return table.read().select("user_id", "movie_id", "rating", "ts")


def run_movie_stats_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = movie_totals_table(spark, scratch_path(spark, "movie_totals"))
    table.merge(Tables(spark, tables_dir).ratings, movie_totals)
    return movie_totals_result(table)


def run_user_movie_latest_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = latest_ratings_table(spark, scratch_path(spark, "latest_ratings"))
    table.merge(Tables(spark, tables_dir).ratings, latest_ratings)
    return latest_ratings_result(table)


MOVIE_STATS_INCREMENTAL_MERGE_SQL = f"""WITH {S.COUNTED}
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS n_ratings,
       sum(rating) / count(*) AS avg_rating, count(DISTINCT source_file) AS files
FROM counted GROUP BY movie_id"""

USER_MOVIE_LATEST_RATING_SQL = f"""WITH {S.COUNTED}
SELECT user_id, movie_id, rating, ts FROM counted
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY ts DESC NULLS LAST, source_file DESC, line_no DESC) = 1"""
