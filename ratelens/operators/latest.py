"""Keep the last-written row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    ``max_by`` over a struct of the other columns is a declarative aggregate,
    so each task keeps one candidate per key before the shuffle and a key that
    is listed many times costs no more than one listed once.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(order)).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]))
