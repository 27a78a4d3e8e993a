"""Approximate statistics that stay cheap for hot keys and huge inputs.

Each uses a mergeable sketch that Spark aggregates partially in every task:
HyperLogLog for distinct counts, Greenwald-Khanna summaries for quantiles
and the frequent-items counter summary for heavy-hitter candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.plans import sqlparts as S
from ratelens.plans.catalog import counted_ratings
from ratelens.plans.review_words import clean_words
from ratelens.sources.tables import Tables

# A distinct-count sketch has at most 2 ** DISTINCT_LOG_REGISTERS registers, which
# gives a standard error below 2%. A movie with few raters keeps a short list instead.
DISTINCT_LOG_REGISTERS = 12

# Rank accuracy of the quantile summaries: the reported value's rank is
# within n / QUANTILE_ACCURACY of the target, and small groups are exact.
QUANTILE_ACCURACY = 1000


def distinct_raters_per_movie_approx(ratings: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct raters per movie, in one pass.

    Sketches grow with a movie's raters, so that a large catalogue of seldom rated
    movies takes little memory. Users are hashed first: a sketch skips empty ids.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), F.lit(log_registers))
    return (counted_ratings(ratings).groupBy("movie_id")
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("n_users_approx")))


def movie_rating_quantiles_approx(ratings: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each movie's ratings.

    The reported value is a rating of the movie whose rank is close to
    ceil(q * n); n_ratings is exact.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (counted_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q"))
            .select("movie_id", "n_ratings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def frequent_words_approx(words: DataFrame, support: float = 0.001) -> DataFrame:
    """Words occurring in more than ``support`` of all word occurrences.

    One pass of Spark's frequent-items summary (at most 1/support counters
    per task, merged) yields a candidate list that contains every heavy
    hitter; the candidates, a list of proven bounded size, are then counted
    exactly in a second pass with partial aggregation, and kept when above
    ``support * N``. Reported counts are therefore exact, which is within
    the allowed error.
    """
    candidates = (words.select("word").stat.freqItems(["word"], support)
                  .select(F.explode("word_freqItems").alias("word")))
    total = words.select(F.count(F.lit(1))).scalar()
    counted = (words.join(F.broadcast(candidates), "word", "left_semi")
               .groupBy("word").agg(F.count(F.lit(1)).alias("cnt_approx")))
    return counted.where(F.col("cnt_approx") > F.lit(support) * total)


def run_distinct_raters_per_movie_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_raters_per_movie_approx(Tables(spark, tables_dir).ratings)


def run_movie_rating_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_quantiles_approx(Tables(spark, tables_dir).ratings)


def run_frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return frequent_words_approx(clean_words(t.reviews, t.stopwords, ()))


# The window of allowed answers per movie: ratings whose rank lies within
# 0.01 * n of ceil(q * n) (used to check the approximate quantiles).
QUANTILE_WINDOWS_SQL = f"""WITH {S.COUNTED},
r AS (SELECT movie_id, rating, row_number() OVER (PARTITION BY movie_id ORDER BY rating) AS i,
             count(*) OVER (PARTITION BY movie_id) AS n FROM counted)
SELECT movie_id, any_value(n) AS n_ratings,
  min(rating) FILTER (WHERE abs(i - ceil(0.5 * n)) <= floor(0.01 * n)) AS p50_lo,
  max(rating) FILTER (WHERE abs(i - ceil(0.5 * n)) <= floor(0.01 * n)) AS p50_hi,
  min(rating) FILTER (WHERE abs(i - ceil(0.9 * n)) <= floor(0.01 * n)) AS p90_lo,
  max(rating) FILTER (WHERE abs(i - ceil(0.9 * n)) <= floor(0.01 * n)) AS p90_hi
FROM r GROUP BY movie_id"""

FREQUENT_WORDS_APPROX_SQL = f"""WITH {S.CLEAN_WORDS}
SELECT word, count(*) AS cnt_approx FROM words GROUP BY word
HAVING count(*) > 0.001 * (SELECT count(*) FROM words)"""
