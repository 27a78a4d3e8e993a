"""A digest to read: the reviews that best represent what guests say about each aspect.

A review represents its group if it shares many words with the other reviews of
the group for its length. How many reviews of the group hold each word is
counted first; what a review shares with all others is then a sum over its own
words, and no two reviews are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import distinct_words, tidy_label
from ratelens.operators.topn import top_n_per_group
from ratelens.plans import sqlparts as S
from ratelens.plans.review_words import remove_stopwords
from ratelens.session import scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table

GROUP = ("aspect", "sentiment")


def aspect_review_digest(reviews: DataFrame, stopwords: DataFrame, n: int = 3) -> DataFrame:
    """Per aspect and sentiment the ``n`` most representative reviews, best first.

    Of equal texts in a group only the first line is ranked, though all count.
    """
    spark = reviews.sparkSession
    lines = (reviews.withColumn("sentiment", tidy_label("sentiment")).where(F.col("sentiment").isin("positive", "negative"))
             .dropDuplicates(["line_no"]).withColumn("aspect", F.struct("aspect")))  # a struct is never null, so it joins
    tokens = lines.select(*GROUP, "line_no", F.explode(distinct_words("review")).alias("word"))
    words = store_table(remove_stopwords(tokens, stopwords), scratch_path(spark, "review_words"))
    holding = words.groupBy(*GROUP, "word").agg(F.count(F.lit(1)).alias("holding"))
    sizes = words.join(holding, [*GROUP, "word"]).groupBy(*GROUP, "line_no").agg(
        F.count(F.lit(1)).alias("size"), F.sum("holding").alias("shared"))
    groups = words.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("words"), F.count_distinct("line_no").alias("reviews"))
    mean = F.col("words") / F.col("reviews")
    scored = sizes.join(groups, [*GROUP]).select(
        "line_no", (2 * F.col("shared") / F.col("reviews") / (F.col("size") + mean)).alias("score"))
    texts = lines.join(scored, "line_no").groupBy(*GROUP, "review").agg(
        F.min("line_no").alias("line_no"), F.min_by("score", "line_no").alias("score"))
    best = top_n_per_group(texts, GROUP, [F.round("score", 12).desc(), F.col("line_no").asc()], n, "rank")
    return best.select("aspect.aspect", "sentiment", "rank", "line_no", "review", "score")


def run_aspect_review_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aspect_review_digest(t.reviews, t.stopwords)


ASPECT_REVIEW_DIGEST_SQL = f"""WITH lines AS (
  SELECT DISTINCT line_no, aspect, lower({S.trim('sentiment')}) AS sentiment, review FROM reviews
  WHERE lower({S.trim('sentiment')}) IN ('positive', 'negative')),
words AS (SELECT DISTINCT line_no, coalesce('=' || aspect, '') AS a, sentiment, word
          FROM lines, unnest(string_split({S.clean_text('review')}, ' ')) AS w(word)
          WHERE word <> '' AND word NOT IN (SELECT word FROM stopwords)),
holding AS (SELECT a, sentiment, word, count(*) AS holding FROM words GROUP BY ALL),
sizes AS (SELECT a, sentiment, line_no, count(*) AS s, sum(holding) AS shared FROM words JOIN holding USING (a, sentiment, word) GROUP BY ALL),
scored AS (SELECT line_no, a, sentiment, 2 * shared / count(*) OVER g / (s + avg(s) OVER g) AS score
           FROM sizes WINDOW g AS (PARTITION BY a, sentiment)),
firsts AS (SELECT l.*, s.a, s.score FROM lines l JOIN scored s USING (line_no)
           QUALIFY row_number() OVER (PARTITION BY s.a, l.sentiment, review ORDER BY line_no) = 1)
SELECT aspect, sentiment, CAST(row_number() OVER w AS INTEGER) AS rank, line_no, review, score FROM firsts
WINDOW w AS (PARTITION BY a, sentiment ORDER BY round(score, 12) DESC, line_no) QUALIFY rank <= 3"""
