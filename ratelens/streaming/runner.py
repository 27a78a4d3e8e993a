"""Running Structured Streaming jobs to completion and reading their results.

Streams read rating or review files as they land in a folder. A query runs
with ``availableNow``: it takes every file present, in as many micro-batches
as ``max_files_per_trigger`` allows, and stops; the next run resumes from the
checkpoint, so a stop between runs neither skips nor repeats input.

Aggregates leave the stream in update mode through ``foreachBatch`` into a
changelog table: each micro-batch writes the new values of the keys it
touched into its own ``batch_id=N`` folder, replacing that folder if a failed
batch is run again, so replays are idempotent. The current result is the
latest row per key across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators.latest import latest_per_key
from ratelens.session import path_exists


def file_stream(spark: SparkSession, source: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def single_file_source(folder: str, name: str) -> str:
    """A glob naming one table file, for streaming a file that sits among others."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def run_until_done(spark: SparkSession, writer_factory: Callable[[], object],
                   state_partitions: int | None = None) -> None:
    """Start a query with ``availableNow`` and wait until it has taken all input.

    ``state_partitions`` fixes the number of state-store partitions of a new
    stateful query (it is stored in the checkpoint and kept on restart); the
    session's own setting is restored once the query has started.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer_factory()
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's rows into ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row per key across all batches of a changelog table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(path)
    return latest_per_key(changes, keys, order="batch_id").drop("batch_id")


def stream_changelog_aggregate(spark: SparkSession, aggregated: DataFrame, checkpoint: str,
                               table: str, state_partitions: int | None = None) -> None:
    """Run a streaming aggregate in update mode into a changelog table."""
    run_until_done(spark, lambda: (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()), state_partitions)


def stream_append(spark: SparkSession, stream: DataFrame, checkpoint: str, table: str,
                  state_partitions: int | None = None) -> None:
    """Run a stream in append mode into a Parquet table (exactly once via the sink log)."""
    run_until_done(spark, lambda: (
        stream.writeStream.outputMode("append").format("parquet")
        .option("path", table).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()), state_partitions)
