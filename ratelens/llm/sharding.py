"""Dealing documents into shards of nearly equal size, equal texts together.

Groups of equal texts are placed by longest processing time: the largest group
first, each into the shard with the least load, which a heap yields. One task
can do that for ``held_groups`` groups. Of more, each bucket of groups is first
packed by the same rule into ``lots`` bundles, and the bundles are then placed
like groups, over as many levels as it takes.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.store import read_table, stored

SALTS = 64  # parts of a group of equal texts, so that a very large one is joined in many tasks
SLOT_ROWS = 1 << 16  # rows of a shard that one task numbers


def least_loaded(keys: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each group: larger ones first, equal ones by key, each where the load is least."""
    loads = [(0, number) for number in range(bins)]
    placed = np.empty(len(sizes), np.int64)
    for group in np.lexsort((keys, -sizes)).tolist():
        load, number = loads[0]
        placed[group] = number
        heapq.heapreplace(loads, (load + int(sizes[group]), number))
    return placed


def into_bins(bins: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
        placed = least_loaded(groups["key"].to_numpy(), groups["size"].to_numpy(), bins)
        return groups.assign(bin=key[0] * bins + placed)[["key", "size", "bin"]]

    return run


def placed_groups(groups: DataFrame, shards: int, held_groups: int = 1 << 18, lots: int = 1 << 12) -> DataFrame:
    """The shard of every row of ``groups`` (key, size): ``key``, ``shard``."""
    buckets = max(1, -(-groups.count() // held_groups))
    dealt = groups.groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"))
    schema = "key bigint, size bigint, bin bigint"
    if buckets == 1:
        return dealt.applyInPandas(into_bins(shards), schema).select("key", F.col("bin").cast("int").alias("shard"))
    bundled = stored(dealt.applyInPandas(into_bins(lots), schema), "shard-lots")
    bundles = stored(bundled.groupBy(F.col("bin").alias("key")).agg(F.sum("size").alias("size")), "shard-bundles")
    shard_of = placed_groups(bundles, shards, held_groups, lots).withColumnRenamed("key", "bin")
    return bundled.join(shard_of, "bin").select("key", "shard")


def text_keys(id_col: str, text_col: str) -> list[Column]:
    """Group of equal texts, and part of that group, of a row.

    Different texts with one hash would only stay together as well.
    """
    return [F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("key"),
            F.pmod(F.xxhash64(id_col), F.lit(SALTS)).alias("salt")]


def group_shards(rows: DataFrame, shards: int, held_groups: int = 1 << 18) -> DataFrame:
    """The shard of each part of a group of equal texts, from rows of ``key``, ``salt`` and ``size``."""
    parts = stored(rows.groupBy("key", "salt").agg(F.sum("size").alias("size")), "shard-parts")
    groups = stored(parts.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    return parts.select("key", "salt").join(placed_groups(groups, shards, held_groups), "key")


def with_slots(rows: DataFrame, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Number the rows of each shard 0, 1, ... without gaps, in blocks of about ``slot_rows``."""
    blocks = F.lit(max(1, rows.count() // slot_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
    order = Window.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return rows.withColumn("at", F.row_number().over(order)).join(first, ["shard", "block"]).withColumn(
        "slot", F.col("first") + F.col("at") - 1)


def sharded(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
            held_groups: int = 1 << 18) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    The size is the text's UTF-8 bytes plus one. Equal texts share a shard, a
    null text counting as empty, so a group above a shard's fair share makes
    that shard larger. Null and repeated ids are numbered like others; an empty
    table gives no rows. Reruns agree.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                              (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
                              F.crc32(text).alias("text_crc32"), *text_keys(id_col, text_col)), "shard-rows")
    placed = stored(rows.join(group_shards(rows, shards, held_groups), ["key", "salt"])
                    .select("doc_id", "size", "text_crc32", "shard"), "shard-places")
    return with_slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each document, as the struct ``document``, into the folder of its shard below ``path``."""
    rows = docs.select(*text_keys(id_col, text_col), F.struct("*").alias("document"),
                       (F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + F.lit(1).cast("bigint")).alias("size"))
    (rows.join(group_shards(rows, shards), ["key", "salt"]).select("shard", "document")
     .write.partitionBy("shard").parquet(path))


def run_sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return sharded(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
