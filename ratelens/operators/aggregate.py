"""Grouped aggregations used by the rating and review jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def avg_count(df: DataFrame, keys: Sequence[str], value: str,
              avg_name: str = "avg_rating", count_name: str = "n_ratings") -> DataFrame:
    """Mean and number of rows per key (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(avg_name),
                                 F.count(F.lit(1)).alias(count_name))


def sum_count(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum and number of rows per key, kept apart so they can be regrouped."""
    return df.groupBy(*keys).agg(F.sum(value).alias("rating_sum"),
                                 F.count(F.lit(1)).alias("n_ratings"))


def weighted_regroup(df: DataFrame, keys: Sequence[str], total: str = "rating_sum",
                     n: str = "n_ratings", avg_name: str = "avg_rating") -> DataFrame:
    """Regroup partial sums and counts: the mean weights every row, not every group."""
    return df.groupBy(*keys).agg(
        (F.sum(total) / F.sum(n)).alias(avg_name),
        F.sum(n).cast("bigint").alias(n))


def segmented_means(df: DataFrame, key: str, segment: Column, value: str,
                    segments: Sequence[tuple[str, str]], fill: float = 0.0) -> DataFrame:
    """Mean of ``value`` per key for each listed segment, as one column each.

    ``segments`` pairs a segment value with its output column. Conditional
    averages need one shuffle where ``pivot`` needs two, and every key with
    any row gets a row even when no listed segment matches. Empty cells are
    ``fill``.
    """
    aggs = [F.coalesce(F.avg(F.when(segment == F.lit(code), F.col(value))),
                       F.lit(fill)).alias(name) for code, name in segments]
    return df.groupBy(key).agg(*aggs)


def count_by(df: DataFrame, keys: Sequence[str], counted: str | None = None,
             name: str = "cnt") -> DataFrame:
    """Rows per key; with ``counted``, only rows where that column is non-null.

    Null keys form their own group, and a group can count 0.
    """
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))
