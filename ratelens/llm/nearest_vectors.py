"""Nearest vectors by inner product: a block matrix join with exact results.

Queries and candidates are dealt into blocks, and each pair of blocks is one
task of bounded size. A tile multiplies int8 codes of both blocks; the rounding
errors of the codes bound how far each product can be off. Candidates whose
upper bound stays below the k-th best lower bound of their query are out, the
others are computed again in double precision. Heaps merge the lists of a
query's tiles, up to ``MERGE_WIDTH`` at a time.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.store import read_table, stored

FOUND = "query_block int, part bigint, query_id bigint, vec_id bigint, score double"
MERGE_WIDTH = 64


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """int8 codes and the step of each row: vector = step * code, off by half a step at most."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    return np.rint(vectors / np.maximum(step, np.finfo(float).tiny)).astype(np.int8), step[:, 0]


def nearest_in_tile(k: int):
    """The ``k`` nearest of one candidate block for each query of one query block."""

    def run(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        _, query_block, part = key
        found = []
        if len(queries) and len(candidates):
            x, ids = np.array(candidates["vector"].tolist(), np.float64), candidates["vec_id"].to_numpy()
            x_code, x_step = codes(x)
            exact = np.float32 if x.shape[1] <= 1024 else np.float64  # whole sums stay exact
            x_tile, x_sum = x_code.T.astype(exact), np.abs(x).sum(axis=1)
            for start in range(0, len(queries), 256):
                some = queries.iloc[start:start + 256]
                q, own = np.array(some["vector"].tolist(), np.float64), some["vec_id"].to_numpy()
                q_code, q_step = codes(q)
                near = (q_code.astype(exact) @ x_tile) * (q_step[:, None] * x_step)
                off = (q_step[:, None] * x_sum + (np.abs(q_code.astype(float)).sum(axis=1) * q_step)[:, None] * x_step) / 2
                off = off * (1 + 1e-6) + np.abs(near) * 1e-6
                near[own[:, None] == ids] = -np.inf
                low = near - off
                least = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(q), -np.inf)
                for i, (mine, bound) in enumerate(zip(own, least)):
                    left = np.flatnonzero((near[i] + off[i] >= bound) & (near[i] > -np.inf))
                    score = (x[left] * q[i]).sum(axis=1)
                    best = np.lexsort((ids[left], -score))[:k]
                    found.append(pd.DataFrame({"query_id": mine, "vec_id": ids[left][best], "score": score[best]}))
        out = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return out.assign(query_block=query_block, part=part)[["query_block", "part", "query_id", "vec_id", "score"]]

    return run


def merge_lists(k: int):
    """The ``k`` best of several lists for each query, by heap."""

    def run(key: tuple, lists: pd.DataFrame) -> pd.DataFrame:
        best = [(query, vec, -score) for query, rows in lists.groupby("query_id")
                for score, vec in heapq.nsmallest(k, zip(-rows["score"], rows["vec_id"]))]
        out = pd.DataFrame(best, columns=["query_id", "vec_id", "score"])
        return out.assign(query_block=key[0], part=key[1])[["query_block", "part", "query_id", "vec_id", "score"]]

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", query_rows: int = 2048, block_rows: int = 8192) -> DataFrame:
    """For each query its ``k`` nearest other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The result is exact: largest inner product first, ties to the smaller id,
    all candidates if there are fewer than ``k``. Vectors that are null, zero or
    hold a null or non-finite component, and rows without id, take no part.
    Vectors of unlike length are never compared. Rows repeating an id are one
    vector if equal; a query never finds its own id.
    """
    good = stored(vectors.select(F.col(id_col).cast("bigint").alias("vec_id"),
                                 F.col(vector_col).cast("array<double>").alias("vector"),
                                 is_query.alias("is_query"))
                  .where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
                  .withColumn("dims", F.size("vector")).dropDuplicates(["vec_id", "vector"]), "vectors")
    rows, queries = good.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, -(-rows // block_rows)), max(1, -(-queries // query_rows))

    def dealt(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name)

    def all_of(count: int, kind: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast(kind), F.lit(count - 1).cast(kind)))

    left = good.where("is_query").select("dims", "vec_id", "vector", dealt("query_block", query_blocks),
                                         all_of(blocks, "bigint").alias("part"))
    right = good.select(*[F.col(name).alias(name) for name in ("dims", "vec_id", "vector")], dealt("part", blocks).cast("bigint").alias("part"),
                        all_of(query_blocks, "int").alias("query_block"))
    keys = ["dims", "query_block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(nearest_in_tile(k), FOUND)
    while True:
        found = found.withColumn("part", F.floor(F.col("part") / MERGE_WIDTH)).groupBy(
            "query_block", "part").applyInPandas(merge_lists(k), FOUND)
        blocks = -(-blocks // MERGE_WIDTH)
        if blocks == 1:
            break
    return found.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))).alias("best")).select(
        "query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
