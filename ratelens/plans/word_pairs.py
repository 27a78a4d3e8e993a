"""Neighbouring words of reviews: which of them belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import text_words
from ratelens.plans import sqlparts as S
from ratelens.session import scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table


def word_pair_counts(reviews: DataFrame) -> DataFrame:
    """(first, second, cnt): how often two cleaned words stand next to each other; stop words stay."""
    words = reviews.select(text_words("review").alias("words"))
    follower = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = words.select(F.explode(F.arrays_zip(F.col("words").alias("first"), follower.alias("second"))).alias("pair"))
    return (pairs.where("pair.second is not null").groupBy("pair.first", "pair.second")
            .agg(F.count(F.lit(1)).alias("cnt")))


def compound_word_candidates(pairs: DataFrame, min_count: int = 5) -> DataFrame:
    """Pairs seen at least ``min_count`` times and their lift: 1 means that they meet by chance.

    Rare pairs count in the totals of their words. ``pairs`` is read for each
    total, so pass a stored table.
    """
    def total(side: str) -> DataFrame:
        return pairs.groupBy(side).agg(F.sum("cnt").alias(f"{side}_cnt"))

    everything = pairs.select(F.sum("cnt").cast("double")).scalar()
    lift = F.col("cnt") * everything / (F.col("first_cnt").cast("double") * F.col("second_cnt"))
    return (pairs.where(F.col("cnt") >= min_count).join(total("first"), "first").join(total("second"), "second")
            .select("first", "second", "cnt", lift.alias("lift")))


def run_compound_word_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring syllables that may form one word, since cleaning splits words into syllables."""
    pairs = store_table(word_pair_counts(Tables(spark, tables_dir).reviews), scratch_path(spark, "word_pairs"))
    return compound_word_candidates(pairs)


COMPOUND_WORD_CANDIDATES_SQL = f"""WITH texts AS (
  SELECT list_filter(string_split({S.clean_text('review')}, ' '), lambda x: x <> '') AS w FROM reviews),
pairs AS (SELECT w[i] AS first, w[i + 1] AS second, count(*) AS cnt FROM texts, range(1, len(w)) AS t(i) GROUP BY 1, 2)
SELECT first, second, cnt, cnt * (SELECT sum(cnt) FROM pairs) / (f * s) AS lift
FROM pairs JOIN (SELECT first, sum(cnt)::DOUBLE AS f FROM pairs GROUP BY 1) USING (first)
           JOIN (SELECT second, sum(cnt)::DOUBLE AS s FROM pairs GROUP BY 1) USING (second) WHERE cnt >= 5"""
