"""Words of the reviews that stand in the same surroundings, such as synonyms and misspellings.

A word's profile says how much more often than by chance each other word stands
within two places of it. Profiles are compared as a matrix product in tiles: a
task holds the profiles of two blocks of words and returns the best partners of
each word, so pairs of words never become rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import text_words
from ratelens.operators.topn import top_n_per_group
from ratelens.plans import sqlparts as S
from ratelens.session import scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table

REACH = 2  # places before and after a word
TILE_CONTEXTS = 4096  # columns of a tile that are filled in at a time


def neighbour_counts(reviews: DataFrame) -> DataFrame:
    """(word, context, cnt): how often ``context`` stands within ``REACH`` places of ``word``; stop words stay.

    Being neighbours goes both ways, so two words are counted together once, in
    either order, and then listed for each of them.
    """
    words = reviews.select(text_words("review").alias("words"))
    pairs = F.concat(*[F.arrays_zip(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - away, F.lit(0))).alias("word"),
        F.slice("words", F.lit(1 + away), F.greatest(F.size("words") - away, F.lit(0))).alias("context"))
        for away in range(1, REACH + 1)])
    together = (words.select(F.explode(pairs).alias("pair"))
                .groupBy(F.least("pair.word", "pair.context").alias("a"), F.greatest("pair.word", "pair.context").alias("b"))
                .agg(F.count(F.lit(1)).alias("cnt")))
    one_way, other_way = (F.struct(F.col(word).alias("word"), F.col(context).alias("context")) for word, context in ("ab", "ba"))
    alike = F.col("a") == F.col("b")
    return together.select(
        F.explode(F.when(alike, F.array(one_way)).otherwise(F.array(one_way, other_way))).alias("pair"),
        F.when(alike, 2 * F.col("cnt")).otherwise(F.col("cnt")).alias("cnt")).select("pair.word", "pair.context", "cnt")


def word_profiles(reviews: DataFrame, min_count: int) -> DataFrame:
    """Per word with ``min_count`` occurrences its ``contexts`` (numbers) and their ``weights``, a vector of length 1."""
    spark = reviews.sparkSession
    counts = store_table(neighbour_counts(reviews), scratch_path(spark, "word_neighbours"))
    totals = store_table(counts.groupBy("word").agg(F.sum("cnt").cast("double").alias("total"))
                         .withColumn("number", F.monotonically_increasing_id()), scratch_path(spark, "word_totals"))
    frequent = (reviews.select(F.explode(text_words("review")).alias("word")).groupBy("word")
                .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= min_count).select("word"))
    contexts = totals.select(F.col("word").alias("context"), F.col("total").alias("context_total"), "number")
    everything = totals.select(F.sum("total")).scalar()
    weight = F.log(F.col("cnt") * everything / (F.col("total") * F.col("context_total")))
    weights = (counts.join(frequent, "word").join(totals.drop("number"), "word").join(contexts, "context")
               .select("word", "number", weight.alias("weight")).where("weight > 0"))
    profile = weights.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("number", "weight"))).alias("profile"),
                                          F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return profile.select(
        "word", F.col("profile.number").alias("contexts"),
        F.transform("profile.weight", lambda weight: weight / F.col("length")).alias("weights"))


def tile_partners(n: int):
    """The ``n`` most similar words of one block for each word of another."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("word", ignore_index=True)  # equal similarities then go to the smaller word
        sizes = tile["contexts"].str.len().to_numpy()
        row = np.repeat(np.arange(len(tile)), sizes)
        _, context = np.unique(np.concatenate(tile["contexts"].to_list()), return_inverse=True)
        weight = np.concatenate(tile["weights"].to_list())
        order = np.argsort(context, kind="stable")
        row, context, weight = row[order], context[order], weight[order]
        left, right = (np.flatnonzero(tile["side"] == side) for side in ("left", "right"))
        similarity = np.zeros((len(left), len(right)))
        for first in range(0, int(context[-1]) + 1, TILE_CONTEXTS):
            a, b = np.searchsorted(context, [first, first + TILE_CONTEXTS])
            dense = np.zeros((len(tile), TILE_CONTEXTS))
            dense[row[a:b], context[a:b] - first] = weight[a:b]
            similarity += dense[left] @ dense[right].T
        similarity = similarity.round(12)
        words = tile["word"].to_numpy()
        similarity[words[left][:, None] == words[right]] = 0
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :n]
        found = pd.DataFrame({"word": np.repeat(words[left], best.shape[1]), "similar_word": words[right][best].ravel(),
                              "similarity": np.take_along_axis(similarity, best, axis=1).ravel()})
        return found[found["similarity"] > 0]

    return run


def similar_words(reviews: DataFrame, n: int = 5, min_count: int = 20, block_words: int = 1024) -> DataFrame:
    """Each word's ``n`` most similar words by the cosine of their profiles, ties to the smaller word.

    Words that occur less than ``min_count`` times are not compared, but count in
    the profiles of others. Words that share no context give no row.
    """
    profiles = store_table(word_profiles(reviews, min_count), scratch_path(reviews.sparkSession, "word_profiles"))
    blocks = -(-profiles.count() // block_words) or 1
    own = F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = (profiles.select("*", F.lit("left").alias("side"), own.alias("block"), each.alias("other"))
             .unionByName(profiles.select("*", F.lit("right").alias("side"), each.alias("block"), own.alias("other"))))
    partners = tiles.groupBy("block", "other").applyInPandas(tile_partners(n), "word string, similar_word string, similarity double")
    return top_n_per_group(partners, ["word"], [F.col("similarity").desc(), F.col("similar_word").asc()], n)


def run_similar_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words used in the same surroundings, to tidy the vocabulary and the stop list."""
    return similar_words(Tables(spark, tables_dir).reviews)


SIMILAR_WORDS_SQL = f"""WITH texts AS (
  SELECT list_filter(string_split({S.clean_text('review')}, ' '), lambda x: x <> '') AS w FROM reviews),
ahead AS (SELECT w[i] AS a, w[i + d] AS b FROM texts, range(1, len(w)) AS t(i), (VALUES (1), (2)) AS s(d) WHERE i + d <= len(w)),
counts AS (SELECT a AS word, b AS context, count(*)::DOUBLE AS c
           FROM (SELECT a, b FROM ahead UNION ALL SELECT b, a FROM ahead) GROUP BY ALL),
totals AS (SELECT word, sum(c) AS total FROM counts GROUP BY 1),
frequent AS (SELECT word FROM (SELECT unnest(w) AS word FROM texts) GROUP BY 1 HAVING count(*) >= 20),
weights AS (SELECT c.word, context, ln(c * (SELECT sum(total) FROM totals) / (t.total * o.total)) AS x
            FROM counts c JOIN frequent USING (word) JOIN totals t USING (word) JOIN totals o ON o.word = context),
profiles AS (SELECT word, context, x / sqrt(sum(x * x) OVER (PARTITION BY word)) AS x FROM (SELECT * FROM weights WHERE x > 0)),
pairs AS (SELECT a.word, b.word AS similar_word, round(sum(a.x * b.x), 12) AS similarity
          FROM profiles a JOIN profiles b ON a.context = b.context AND a.word <> b.word GROUP BY ALL)
SELECT word, similar_word, similarity FROM pairs WHERE similarity > 0
QUALIFY row_number() OVER (PARTITION BY word ORDER BY similarity DESC, similar_word) <= 5"""
