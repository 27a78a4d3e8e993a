"""Dense 1-based positions in a global sort order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.session import reliable_checkpoint


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be total).

    ``row_number()`` over an unpartitioned window would pull every row into
    one task. Instead the rows are range-partitioned and sorted, numbered
    inside each range partition, and shifted by the row counts of the
    partitions before them; only one small row per partition is gathered.
    The sorted rows are checkpointed first so the partition ids the offsets
    are computed from cannot change between the two uses.
    """
    sorted_df = reliable_checkpoint(df.orderBy(*order)
                                    .withColumn("_part", F.spark_partition_id()))
    numbered = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                        .cast("bigint"))
            .drop("_part", "_local", "_offset"))
