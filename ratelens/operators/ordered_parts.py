"""Running values along a key's rows in order, however many rows a key has.

A window over a whole key puts all its rows into one task. Here the rows are
range-partitioned by key and order instead, so that a large key spans several
parts. A window then covers one key within one part, and what earlier parts of
the key add up to is carried over in a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratelens.session import scratch_path
from ratelens.sources.text_files import store_table


def ordered_parts(df: DataFrame, key: str, order: list[str], parts: int | None = None) -> DataFrame:
    """``df`` stored with the number ``part`` of the range that each row is in."""
    ranged = df.repartitionByRange(*([parts] if parts else []), key, *order)
    return store_table(ranged.withColumn("part", F.spark_partition_id()), scratch_path(df.sparkSession, "ordered"))


def in_part(key: str, order: list[str]) -> WindowSpec:
    return Window.partitionBy("part", key).orderBy(*order)


def carried(per_part: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """For each part of a key that spans several, ``values`` computed from all the key's parts.

    ``per_part`` has one row per key and part; ``values`` are window expressions
    over it (``by_part``, ``earlier``). Only the first and the last key of a part
    can go on in another one, so the result has at most two rows per part.
    """
    spans = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    return (per_part.select(key, "part", spans.alias("spans"), *[value.alias(name) for name, value in values.items()])
            .where("spans").drop("spans"))


def by_part(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("part")


def earlier(key: str) -> WindowSpec:
    """All parts of the key before the current one."""
    return by_part(key).rowsBetween(Window.unboundedPreceding, -1)
