"""Streaming jobs over rating files as they arrive.

Every job takes the folder (or glob) the rating files land in, a checkpoint
folder and an output folder; run again with the same folders it picks up
only files it has not taken yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.plans import catalog, movie_stats
from ratelens.plans import sqlparts as S
from ratelens.plans.catalog import counted_ratings, invalid_rating_lines
from ratelens.plans.movie_stats import attach_titles
from ratelens.plans.rating_insights import SECONDS_PER_DAY
from ratelens.session import path_exists, scratch_path
from ratelens.sources.tables import RATINGS_SCHEMA, Tables
from ratelens.streaming.runner import (changelog_writer, file_stream, read_changelog, run_until_done,
                                       single_file_source, stream_append,
                                       stream_changelog_aggregate)


def ingest_ratings(spark: SparkSession, source: str, checkpoint: str, ratings_table: str,
                   quarantine_table: str, max_files_per_trigger: int | None = None) -> None:
    """Validate streamed rating lines: typed valid lines go to the ratings
    table, rejected lines with a reason to the quarantine table.

    One query reads each new file once; every micro-batch is kept in memory
    while both of its outputs are written into ``batch_id=N`` folders, which
    a replayed batch overwrites, so a restart neither loses nor doubles lines.
    """
    lines = file_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counted_ratings(batch).write.mode("overwrite").parquet(
                f"{ratings_table}/batch_id={batch_id}")
            invalid_rating_lines(batch).write.mode("overwrite").parquet(
                f"{quarantine_table}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_until_done(spark, lambda: (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()))


INGESTED_SCHEMA = ("user_id string, movie_id string, rating double, ts bigint, "
                   "source_file string, line_no bigint")


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The rows appended by all batches of an ingest table."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.parquet(table).select("user_id", "movie_id", "rating", "ts",
                                            "source_file", "line_no")


def stream_movie_stats(spark: SparkSession, source: str, checkpoint: str, table: str,
                       max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> None:
    """Keep per-movie rating sums and counts current in a changelog table."""
    lines = file_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    agg = (counted_ratings(lines).groupBy("movie_id")
           .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")))
    stream_changelog_aggregate(spark, agg, checkpoint, table, state_partitions)


def movie_stats_result(spark: SparkSession, table: str, movies: DataFrame) -> DataFrame:
    """Current per-movie mean and count from the changelog, with titles."""
    current = read_changelog(spark, table, ["movie_id"],
                             "movie_id string, rating_sum double, n_ratings bigint")
    stats = current.select("movie_id", (F.col("rating_sum") / F.col("n_ratings"))
                           .alias("avg_rating"), "n_ratings")
    return attach_titles(stats, movies, "").select("movie_id", "title", "avg_rating", "n_ratings")


def stream_daily_counts(spark: SparkSession, source: str, checkpoint: str, table: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Store each micro-batch's rating sums and counts per UTC day.

    Sums add up whatever order the files arrive in, so the stream keeps no
    state and no line is ever too late.
    """
    lines = file_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    day = F.date_from_unix_date(F.floor(F.col("ts") / SECONDS_PER_DAY).cast("int"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = (counted_ratings(batch).where(F.col("ts").isNotNull()).groupBy(day.alias("day"))
                .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")))
        changelog_writer(table)(sums, batch_id)

    run_until_done(spark, lambda: (
        lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()))


def daily_counts_result(spark: SparkSession, table: str) -> DataFrame:
    """Count and mean per day over all batches stored so far."""
    schema = "day date, rating_sum double, n_ratings bigint"
    sums = (spark.read.schema(schema).parquet(table) if path_exists(spark, table)
            else spark.createDataFrame([], schema))
    current = sums.groupBy("day").agg(F.sum("rating_sum").alias("rating_sum"),
                                      F.sum("n_ratings").alias("n_ratings"))
    return current.select("day", "n_ratings",
                          (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"))


def stream_dedup_lines(spark: SparkSession, source: str, checkpoint: str, table: str,
                       max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> None:
    """Append each (source_file, line_no) once; positions seen are kept in
    state across restarts, so a late re-delivery is still dropped."""
    lines = file_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    stream_append(spark, lines.dropDuplicates(["source_file", "line_no"]), checkpoint, table,
               state_partitions)


def _parts(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/_checkpoint", f"{base}/out"


def _state_partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def run_rating_file_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = _parts(spark, "rating_ingest")
    ingest_ratings(spark, single_file_source(tables_dir, "ratings"), checkpoint,
                   f"{out}/ratings", f"{out}/quarantine")
    return read_ingested(spark, f"{out}/ratings")


def run_movie_rating_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = _parts(spark, "movie_stats_stream")
    stream_movie_stats(spark, single_file_source(tables_dir, "ratings"), checkpoint, out,
                       state_partitions=_state_partitions(spark))
    return movie_stats_result(spark, out, Tables(spark, tables_dir).movies)


def run_daily_rating_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = _parts(spark, "daily_counts_stream")
    stream_daily_counts(spark, single_file_source(tables_dir, "ratings"), checkpoint, out)
    return daily_counts_result(spark, out)


def run_rating_lines_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, out = _parts(spark, "dedup_stream")
    stream_dedup_lines(spark, single_file_source(tables_dir, "ratings"), checkpoint, out,
                       state_partitions=_state_partitions(spark))
    return spark.read.schema(RATINGS_SCHEMA).parquet(out)


RATING_FILE_INGEST_STREAM_SQL = catalog.LOAD_RATINGS_SQL
MOVIE_RATING_STATS_STREAM_SQL = movie_stats.MOVIE_RATING_STATS_SQL
RATING_LINES_DEDUP_STREAM_SQL = catalog.RATING_LINES_DEDUP_SQL
DAILY_RATING_COUNTS_STREAM_SQL = f"""WITH {S.COUNTED}
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n_ratings,
       avg(rating) AS avg_rating FROM counted WHERE ts IS NOT NULL GROUP BY 1"""
