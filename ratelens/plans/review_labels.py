"""Counts over the review labels: category, aspect and sentiment.

These read only the label columns and the id, so the Parquet scan skips the
review text entirely. Every count is a grouped aggregate with partial
aggregation; the few label values make the final shuffle tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.text import tidy_label, trim_ctrl
from ratelens.operators.aggregate import count_by
from ratelens.operators.topn import top_n_global
from ratelens.plans import sqlparts as S
from ratelens.session import scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table

TIDY_SENTIMENTS = ("positive", "negative", "neutral")


def review_count_by_category(reviews: DataFrame) -> DataFrame:
    """Rows with a non-null id per raw category (null is a group; counts can be 0)."""
    return count_by(reviews, ["category"], "id")


def review_count_by_aspect(reviews: DataFrame) -> DataFrame:
    """Rows with a non-null id per raw aspect (null is a group; counts can be 0)."""
    return count_by(reviews, ["aspect"], "id")


def top_aspects(reviews: DataFrame, sentiment: str, n: int = 1) -> DataFrame:
    """The ``n`` aspects with the most rows whose tidied sentiment is ``sentiment``.

    cnt counts rows with a non-null aspect; ties go to the smaller aspect,
    null last.
    """
    counts = count_by(reviews.where(tidy_label("sentiment") == sentiment), ["aspect"], "aspect")
    return top_n_global(counts, [F.col("cnt").desc(), F.col("aspect").asc_nulls_last()], n)


def top_positive_aspect(reviews: DataFrame, n: int = 1) -> DataFrame:
    return top_aspects(reviews, "positive", n)


def top_negative_aspect(reviews: DataFrame, n: int = 1) -> DataFrame:
    return top_aspects(reviews, "negative", n)


def category_aspect_counts(reviews: DataFrame) -> DataFrame:
    """Rows and rows with an id per (raw category, raw aspect)."""
    return reviews.groupBy("category", "aspect").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("id").alias("n_with_id"))


def sentiment_label_counts(reviews: DataFrame) -> DataFrame:
    """Rows per raw sentiment label, beside its tidied form."""
    return (reviews.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("sentiment", tidy_label("sentiment").alias("normalized"), "n_rows"))


def aspect_sentiment_matrix(reviews: DataFrame) -> DataFrame:
    """Per raw aspect: rows with tidy sentiment positive, negative, and all others."""
    tidy = tidy_label("sentiment")
    return (reviews.groupBy("aspect").agg(
        F.count_if(tidy == "positive").alias("n_positive"),
        F.count_if(tidy == "negative").alias("n_negative"),
        F.count(F.lit(1)).alias("_all"))
        .select("aspect", "n_positive", "n_negative",
                (F.col("_all") - F.col("n_positive") - F.col("n_negative")).alias("n_other")))


def category_sentiment_share(reviews: DataFrame) -> DataFrame:
    """Per raw category: rows with a tidy label and the positive and negative shares."""
    tidy = tidy_label("sentiment")
    labelled = reviews.where(tidy.isNotNull() & (tidy != "")).withColumn("_s", tidy)
    return labelled.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.avg(F.when(F.col("_s") == "positive", 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.when(F.col("_s") == "negative", 1.0).otherwise(0.0)).alias("negative_share"))


def _untidy(col: str):
    c = F.col(col)
    return c.isNotNull() & (c != F.upper(trim_ctrl(c)))


QUALITY_CHECKS = ("null_id", "null_review", "blank_review", "untidy_sentiment",
                  "null_sentiment", "untidy_category", "null_category", "untidy_aspect",
                  "null_aspect", "copied_line", "repeated_id")


def review_data_quality(reviews: DataFrame) -> DataFrame:
    """One row per defect check with the number of review rows failing it.

    All row-level checks are counted in one aggregation pass; repeated ids
    (non-null ids held by more than one distinct line) need a second.
    """
    s = F.col("sentiment")
    totals = reviews.agg(
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("review").isNull()).alias("null_review"),
        F.count_if(F.col("review").isNotNull() & (trim_ctrl("review") == "")).alias("blank_review"),
        F.count_if(s.isNotNull() & ~s.isin(*TIDY_SENTIMENTS)).alias("untidy_sentiment"),
        F.count_if(s.isNull()).alias("null_sentiment"),
        F.count_if(_untidy("category")).alias("untidy_category"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(_untidy("aspect")).alias("untidy_aspect"),
        F.count_if(F.col("aspect").isNull()).alias("null_aspect"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("copied_line"))
    repeated = (reviews.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.count_distinct("line_no").alias("_lines"))
                .where(F.col("_lines") > 1).select(F.count(F.lit(1)).alias("repeated_id")))
    wide = totals.withColumn("repeated_id", repeated.scalar())
    return wide.unpivot([], list(QUALITY_CHECKS), "check", "n_rows")


def repeated_review_texts(reviews: DataFrame) -> DataFrame:
    """Review texts found on two or more rows, with rows, lines, ids and first line.

    Texts are grouped exactly as written; the hash aggregate keeps one small
    buffer per text and task, so a text repeated on a third of all rows
    still moves only one row per task.
    """
    return (reviews.where(F.col("review").isNotNull() & (F.col("review") != ""))
            .groupBy("review").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.count_distinct("line_no").alias("n_lines"),
                                   F.count_distinct("id").alias("n_ids"),
                                   F.min("line_no").alias("first_line"))
            .where(F.col("n_rows") >= 2))


def run_repeated_review_texts(spark, tables_dir):
    return repeated_review_texts(Tables(spark, tables_dir).reviews)


def run_review_count_by_category(spark, tables_dir):
    return review_count_by_category(Tables(spark, tables_dir).reviews)


def run_review_count_by_aspect(spark, tables_dir):
    return review_count_by_aspect(Tables(spark, tables_dir).reviews)


def run_top_positive_aspect(spark, tables_dir):
    return top_positive_aspect(Tables(spark, tables_dir).reviews)


def run_top_negative_aspect(spark, tables_dir):
    return top_negative_aspect(Tables(spark, tables_dir).reviews)


def run_category_aspect_counts(spark, tables_dir):
    return category_aspect_counts(Tables(spark, tables_dir).reviews)


def run_sentiment_label_counts(spark, tables_dir):
    return sentiment_label_counts(Tables(spark, tables_dir).reviews)


def run_aspect_sentiment_matrix(spark, tables_dir):
    return aspect_sentiment_matrix(Tables(spark, tables_dir).reviews)


def run_category_sentiment_share(spark, tables_dir):
    return category_sentiment_share(Tables(spark, tables_dir).reviews)


def run_review_data_quality(spark, tables_dir):
    """Store the defect counts as a table and return it."""
    return store_table(review_data_quality(Tables(spark, tables_dir).reviews),
                       scratch_path(spark, "review_quality"))


_TIDY = f"lower({S.trim('sentiment')})"

REVIEW_COUNT_BY_CATEGORY_SQL = "SELECT category, count(id) AS cnt FROM reviews GROUP BY category"
REVIEW_COUNT_BY_ASPECT_SQL = "SELECT aspect, count(id) AS cnt FROM reviews GROUP BY aspect"

_TOP_ASPECT = """SELECT aspect, count(aspect) AS cnt FROM reviews WHERE {tidy} = '{label}'
GROUP BY aspect ORDER BY cnt DESC, aspect ASC NULLS LAST LIMIT 1"""
TOP_POSITIVE_ASPECT_SQL = _TOP_ASPECT.format(tidy=_TIDY, label="positive")
TOP_NEGATIVE_ASPECT_SQL = _TOP_ASPECT.format(tidy=_TIDY, label="negative")

CATEGORY_ASPECT_COUNTS_SQL = """SELECT category, aspect, count(*) AS n_rows, count(id) AS n_with_id
FROM reviews GROUP BY category, aspect"""

SENTIMENT_LABEL_COUNTS_SQL = f"""SELECT sentiment, {_TIDY} AS normalized, count(*) AS n_rows
FROM reviews GROUP BY sentiment"""

ASPECT_SENTIMENT_MATRIX_SQL = f"""SELECT aspect,
  count(*) FILTER (WHERE {_TIDY} = 'positive') AS n_positive,
  count(*) FILTER (WHERE {_TIDY} = 'negative') AS n_negative,
  count(*) FILTER (WHERE {_TIDY} IS NULL OR {_TIDY} NOT IN ('positive', 'negative')) AS n_other
FROM reviews GROUP BY aspect"""

CATEGORY_SENTIMENT_SHARE_SQL = f"""SELECT category, count(*) AS n_labelled,
  avg(CASE WHEN {_TIDY} = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share,
  avg(CASE WHEN {_TIDY} = 'negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM reviews WHERE {_TIDY} IS NOT NULL AND {_TIDY} <> '' GROUP BY category"""

REVIEW_DATA_QUALITY_SQL = f"""WITH t AS (SELECT
  count(*) FILTER (WHERE id IS NULL) AS null_id,
  count(*) FILTER (WHERE review IS NULL) AS null_review,
  count(*) FILTER (WHERE review IS NOT NULL AND {S.trim('review')} = '') AS blank_review,
  count(*) FILTER (WHERE sentiment IS NOT NULL AND sentiment NOT IN ('positive', 'negative', 'neutral')) AS untidy_sentiment,
  count(*) FILTER (WHERE sentiment IS NULL) AS null_sentiment,
  count(*) FILTER (WHERE category IS NOT NULL AND category <> upper({S.trim('category')})) AS untidy_category,
  count(*) FILTER (WHERE category IS NULL) AS null_category,
  count(*) FILTER (WHERE aspect IS NOT NULL AND aspect <> upper({S.trim('aspect')})) AS untidy_aspect,
  count(*) FILTER (WHERE aspect IS NULL) AS null_aspect,
  count(*) - count(DISTINCT line_no) AS copied_line,
  (SELECT count(*) FROM (SELECT id FROM reviews WHERE id IS NOT NULL GROUP BY id
                         HAVING count(DISTINCT line_no) > 1)) AS repeated_id
  FROM reviews)
SELECT "check", n_rows FROM t UNPIVOT (n_rows FOR "check" IN (null_id, null_review, blank_review, untidy_sentiment,
  null_sentiment, untidy_category, null_category, untidy_aspect, null_aspect, copied_line,
  repeated_id))"""

REPEATED_REVIEW_TEXTS_SQL = """SELECT review, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(DISTINCT id) AS n_ids, min(line_no) AS first_line
FROM reviews WHERE review IS NOT NULL AND review <> '' GROUP BY review HAVING count(*) >= 2"""
