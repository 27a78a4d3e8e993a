"""Streams give the batch result however the input is split into files and
batches, and a restart neither skips nor repeats input."""

from __future__ import annotations

import os
import tempfile

from table_checks import normalized, tables_dir
from ratelens.plans import catalog, movie_stats
from ratelens.sources.tables import Tables
from ratelens.streaming import ratings_stream


def _rows(df, digits=9):
    return normalized([tuple(r) for r in df.collect()], digits)


def _split_ratings(spark, folder_in: str, landing: str) -> list[str]:
    """Write the rating table as one Parquet folder per rating file."""
    ratings = Tables(spark, folder_in).ratings
    names = sorted(r.source_file for r in ratings.select("source_file").distinct().collect())
    staged = []
    for name in names:
        path = os.path.join(landing, f"stage_{name}")
        ratings.where(ratings.source_file == name).coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _land(staged: str, landing_dir: str) -> None:
    """Make a staged file visible to the stream by hard-linking it into the landing folder."""
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(os.path.join(staged, name), os.path.join(landing_dir, os.path.basename(staged) + name))


def test_movie_stats_stream_survives_restart_between_files(spark):
    source = tables_dir("odd")
    work = tempfile.mkdtemp(prefix="ratelens-stream-")
    staged = _split_ratings(spark, source, work)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    checkpoint, table = os.path.join(work, "ck"), os.path.join(work, "table")
    movies = Tables(spark, source).movies

    _land(staged[0], landing)
    ratings_stream.stream_movie_stats(spark, landing, checkpoint, table, max_files_per_trigger=1,
                                      state_partitions=4)
    _land(staged[1], landing)
    ratings_stream.stream_movie_stats(spark, landing, checkpoint, table, max_files_per_trigger=1,
                                      state_partitions=4)
    ratings_stream.stream_movie_stats(spark, landing, checkpoint, table, state_partitions=4)

    got = ratings_stream.movie_stats_result(spark, table, movies)
    want = movie_stats.movie_rating_stats(Tables(spark, source).ratings, movies)
    assert _rows(got) == _rows(want)


def test_dedup_stream_drops_copies_arriving_in_a_later_batch(spark):
    source = tables_dir("odd")
    work = tempfile.mkdtemp(prefix="ratelens-dedup-")
    ratings = Tables(spark, source).ratings
    landing = os.path.join(work, "landing")
    # the whole table first, then the same lines again as a late re-delivery
    ratings.coalesce(1).write.parquet(os.path.join(work, "first"))
    ratings.limit(500).coalesce(1).write.parquet(os.path.join(work, "again"))
    os.makedirs(landing)
    checkpoint, table = os.path.join(work, "ck"), os.path.join(work, "table")
    _land(os.path.join(work, "first"), landing)
    ratings_stream.stream_dedup_lines(spark, landing, checkpoint, table, state_partitions=4)
    _land(os.path.join(work, "again"), landing)
    ratings_stream.stream_dedup_lines(spark, landing, checkpoint, table, state_partitions=4)
    got = spark.read.parquet(table)
    assert _rows(got) == _rows(catalog.rating_lines_dedup(ratings))


def test_ingest_stream_splits_lines_once_across_restarts(spark):
    source = tables_dir("odd")
    work = tempfile.mkdtemp(prefix="ratelens-ingest-")
    staged = _split_ratings(spark, source, work)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(work, "ck")
    valid, rejected = os.path.join(work, "valid"), os.path.join(work, "rejected")
    for path in staged:
        _land(path, landing)
        ratings_stream.ingest_ratings(spark, landing, checkpoint, valid, rejected,
                                      max_files_per_trigger=1)
    ratings_stream.ingest_ratings(spark, landing, checkpoint, valid, rejected)
    ratings = Tables(spark, source).ratings
    assert _rows(ratings_stream.read_ingested(spark, valid)) == \
        _rows(catalog.load_ratings(ratings))
    got_rejected = spark.read.parquet(rejected).drop("batch_id")
    assert _rows(got_rejected) == _rows(catalog.invalid_rating_lines(ratings))
