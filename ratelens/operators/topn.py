"""Global and per-group top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str | None = None) -> DataFrame:
    """At most ``n`` rows per group, first by ``order``.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which keeps only
    the first ``n`` rows per group inside each task before the shuffle, so a
    huge group never travels whole. Ties are broken by ``order`` only; make it
    total for a deterministic result.
    """
    rank_col = rank_name or "_rank"
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)
    return ranked if rank_name else ranked.drop(rank_col)


def top_n_global(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``: a TakeOrderedAndProject, each task
    sending only its own first ``n`` rows to the final merge."""
    return df.orderBy(*order).limit(n)


def argmax_min_support(stats: DataFrame, score: str, key: str, count: str,
                       min_count: int) -> DataFrame:
    """The row with the highest ``score`` among those with ``count >= min_count``
    and a positive score; ties go to the smallest ``key``."""
    return top_n_global(
        stats.where((F.col(count) >= min_count) & (F.col(score) > 0)),
        [F.col(score).desc(), F.col(key).asc()], 1)
