"""Cleaning review text into words and the word analyses built on it.

Cleaning is a pipeline of built-in expressions inside one map stage:
lower-case, delete digits and marks, split on spaces, explode, drop stop
words. The stop-word list is joined as a left anti join; it is a short list,
so the planner's size check broadcasts it and the token rows are never
shuffled for it. Word counts then aggregate partially in every task before
their single shuffle, and per-group rankings keep only the first n rows per
group inside each task (WindowGroupLimit) before the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.text import WORD_SEPARATOR, clean_text, text_words, tidy_label
from ratelens.operators.topn import top_n_per_group
from ratelens.plans import sqlparts as S
from ratelens.sources.tables import Tables

LABELS = ("category", "aspect", "sentiment")
REPEAT_MARKS = 2 ** 26  # bits that mark repeated lines and ids


def review_tokens(reviews: DataFrame, keep: tuple[str, ...] = LABELS) -> DataFrame:
    """One row per word of each cleaned review, before stop-word removal."""
    pieces = F.split(clean_text("review"), WORD_SEPARATOR)
    return (reviews.select(F.explode(pieces).alias("word"), *keep)
            .where(F.col("word") != ""))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop tokens equal to some stop-word entry as written (exact match)."""
    return tokens.join(stopwords.select("word").distinct(), "word", "left_anti")


def clean_words(reviews: DataFrame, stopwords: DataFrame,
                keep: tuple[str, ...] = LABELS) -> DataFrame:
    """Cleaned, stop-word-free words, one row per occurrence, with ``keep`` columns."""
    return remove_stopwords(review_tokens(reviews, keep), stopwords)


def review_word_lists(reviews: DataFrame, stopwords: DataFrame, key: str = "line_no") -> DataFrame:
    """(key, words): each review's kept words in text order, one row per key.

    The stop-word anti join is broadcast, so a review's words stay in its
    task and the per-review list is completed by partial aggregation there.
    """
    pieces = F.split(clean_text("review"), WORD_SEPARATOR)
    tokens = (reviews.select(key, F.posexplode(pieces).alias("pos", "word"))
              .where(F.col("word") != ""))
    return (remove_stopwords(tokens, stopwords).groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_pw"))
            .select(key, F.col("_pw.word").alias("words")))


def review_clean_words(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """word, category, aspect, sentiment for every kept word occurrence."""
    return clean_words(reviews, stopwords).select("word", *LABELS)


def word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count("word").alias("cnt"))


def frequent_words(words: DataFrame, threshold: int = 500) -> DataFrame:
    """Words occurring strictly more than ``threshold`` times."""
    return word_counts(words).where(F.col("cnt") > threshold)


def top_words_per_category(words: DataFrame, n: int = 5,
                           sentiment: str | None = None) -> DataFrame:
    """The ``n`` most frequent words per raw category, ties by word.

    With ``sentiment``, only rows whose raw label equals it exactly count.
    """
    if sentiment is not None:
        words = words.where(F.col("sentiment") == sentiment)
    counts = words.groupBy("category", "word").agg(F.count("word").alias("cnt"))
    return top_n_per_group(counts, ["category"], [F.col("cnt").desc(), F.col("word").asc()], n)


def top_positive_words(words: DataFrame, n: int = 5) -> DataFrame:
    return top_words_per_category(words, n, "positive").select("category", "word", "cnt")


def top_negative_words(words: DataFrame, n: int = 5) -> DataFrame:
    return top_words_per_category(words, n, "negative").select("category", "word", "cnt")


def top_related_words(words: DataFrame, n: int = 5) -> DataFrame:
    return top_words_per_category(words, n).select("category", "word", "cnt")


def words_preview(words: DataFrame, n: int = 20) -> DataFrame:
    """A few cleaned word rows for a person to look at (any ``n`` rows)."""
    return words.select("word", *LABELS).limit(n)


def review_word_tfidf_by_category(words: DataFrame, n: int = 5) -> DataFrame:
    """Per category, the ``n`` words with the highest tf * ln(C / df).

    tf counts the word in the category, C is the number of categories with
    any word (a scalar subquery), df the number of categories holding it.
    """
    tf = (words.where(F.col("category").isNotNull())
          .groupBy("category", "word").agg(F.count(F.lit(1)).alias("tf")))
    n_categories = tf.select(F.count_distinct("category")).scalar()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "word").withColumn(
        "score", F.col("tf") * F.log(n_categories / F.col("df")))
    return top_n_per_group(scored, ["category"],
                           [F.col("score").desc(), F.col("tf").desc(), F.col("word").asc()],
                           n).select("category", "word", "tf", "score")


def review_bigrams_by_category(reviews: DataFrame, stopwords: DataFrame, n: int = 5) -> DataFrame:
    """Per category, the ``n`` most frequent pairs of adjacent kept words.

    Words keep their position in the review; stop words are dropped by the
    broadcast anti join, which leaves the words of a review in its task.
    Collecting (position, word) per review therefore completes inside the
    task (partial aggregation), the shuffle carries one array per review,
    and neighbours are zipped inside that array.
    """
    pieces = F.split(clean_text("review"), WORD_SEPARATOR)
    tokens = (reviews.withColumn("_row", F.monotonically_increasing_id())
              .select("_row", "category", F.posexplode(pieces).alias("pos", "word"))
              .where(F.col("word") != ""))
    kept = remove_stopwords(tokens, stopwords)
    per_review = (kept.groupBy("_row", "category")
                  .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_pw"))
                  .select("category", F.col("_pw.word").alias("w")))
    pairs = F.greatest(F.size("w") - 1, F.lit(0))
    bigrams = per_review.select(
        "category",
        F.explode(F.zip_with(F.slice("w", 1, pairs), F.slice("w", 2, pairs),
                             lambda a, b: F.concat(a, F.lit(" "), b))).alias("bigram"))
    counts = bigrams.groupBy("category", "bigram").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n_per_group(counts, ["category"], [F.col("cnt").desc(), F.col("bigram").asc()],
                           n).select("category", "bigram", "cnt")


def top_words_per_aspect(words: DataFrame, n: int = 5) -> DataFrame:
    """Per (raw aspect, tidy sentiment positive or negative), the ``n`` top words."""
    tidy = words.withColumn("sentiment", tidy_label("sentiment")).where(
        F.col("sentiment").isin("positive", "negative"))
    counts = tidy.groupBy("aspect", "sentiment", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n_per_group(counts, ["aspect", "sentiment"],
                           [F.col("cnt").desc(), F.col("word").asc()], n).select(
        "aspect", "sentiment", "word", "cnt")


def stopword_hits(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per distinct stop-word entry: how often it is listed and how many tokens it removes.

    Tokens are semi-joined to the (broadcast-sized) list and counted with
    partial aggregation; entries that never match get 0.
    """
    entries = stopwords.groupBy("word").agg(F.count(F.lit(1)).alias("n_entries"))
    hits = (review_tokens(reviews, ())
            .join(stopwords.select("word").distinct(), "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("hits")))
    return (entries.join(hits, "word", "left")
            .select("word", "n_entries", F.coalesce("hits", F.lit(0)).alias("hits")))


def word_sentiment_polarity(words: DataFrame, min_count: int = 100) -> DataFrame:
    """Per word with at least ``min_count`` uses: raw positive and negative uses
    and (pos - neg) / (pos + neg), null when both are 0."""
    counts = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("sentiment") == "positive").alias("n_positive"),
        F.count_if(F.col("sentiment") == "negative").alias("n_negative"))
    pos, neg = F.col("n_positive"), F.col("n_negative")
    return (counts.where(F.col("n_all") >= min_count)
            .withColumn("polarity", F.when(pos + neg > 0, (pos - neg) / (pos + neg))))


def _marked_repeats(reviews: DataFrame, *columns: str) -> DataFrame:
    """``reviews`` with ``<column>_repeats`` per column: true wherever its value occurs on several rows.

    The repeated values travel as bit maps of a fixed size, so no review is
    shuffled. A few values that occur once share a bit and are marked as well.
    """
    marked = reviews
    for column in columns:
        bit = F.pmod(F.xxhash64(column), F.lit(REPEAT_MARKS))
        marks = (reviews.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                 .groupBy(F.bitmap_bucket_number(bit).alias("_bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")))
        place = F.bitmap_bit_position(bit).cast("int")
        byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = (marked.join(F.broadcast(marks), F.bitmap_bucket_number(bit) == F.col("_bucket"), "left")
                  .withColumn(f"{column}_repeats", F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False)))
                  .drop("_bucket", "_bits"))
    return marked


def word_document_frequency(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per word: occurrences, distinct review lines and distinct non-null ids.

    A line or id on a single row counts once for each distinct word of that
    row, which needs no more than a sum per word in every task. Only rows whose
    line or id repeats compare (word, line) and (word, id) pairs.
    """
    marked = _marked_repeats(reviews.select("line_no", "id", "review"), "line_no", "id")
    # Each word once for its line, then every occurrence. An inner explode would clean each review twice,
    # the first time to see whether it has any words.
    listed = (marked.withColumn("words", F.split(clean_text("review"), WORD_SEPARATOR)).withColumn("once", F.array_distinct("words"))
              .select("line_no_repeats", (F.col("id_repeats") | F.col("id").isNull()).alias("no_id"),
                      F.size("once").alias("n_once"), F.concat("once", "words").alias("words")))
    words = remove_stopwords(
        listed.select("line_no_repeats", "no_id", "n_once", F.posexplode_outer("words").alias("pos", "word"))
        .where("word <> ''"), stopwords)
    for_line = F.col("pos") < F.col("n_once")
    single = words.groupBy("word").agg(
        F.count_if(~for_line).alias("n_occurrences"),
        F.count_if(for_line & ~F.col("line_no_repeats")).alias("n_lines"),
        F.count_if(for_line & ~F.col("no_id")).alias("n_ids"))
    repeated = remove_stopwords(
        marked.where("line_no_repeats or id_repeats")
        .select(F.when(F.col("line_no_repeats"), F.col("line_no")).alias("line_no"),
                F.when(F.col("id_repeats"), F.col("id")).alias("id"),
                F.explode(F.array_distinct(text_words("review"))).alias("word")), stopwords).groupBy("word").agg(
        F.lit(0).cast("bigint").alias("n_occurrences"),
        F.count_distinct("line_no").alias("n_lines"),
        F.count_distinct("id").alias("n_ids"))
    return single.unionByName(repeated).groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("n_occurrences", "n_lines", "n_ids")))


def review_length_stats(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per raw category: rows, rows without words, mean and largest word count.

    Every review row keeps at least one (possibly null) token through an
    outer explode, and stop words are flagged by a broadcast left join rather
    than removed, so reviews made only of stop words keep a row. Tokens stay
    in their task, so counting per review completes inside each task and
    only one row per review is shuffled.
    """
    pieces = F.split(clean_text("review"), WORD_SEPARATOR)
    tokens = (reviews.withColumn("_row", F.monotonically_increasing_id())
              .select("_row", "category", F.explode_outer(pieces).alias("word")))
    stops = stopwords.select("word").distinct().withColumn("_stop", F.lit(True))
    flagged = tokens.join(stops, "word", "left")
    kept = F.when((F.col("word") != "") & F.col("_stop").isNull(), 1)
    lengths = flagged.groupBy("_row", "category").agg(F.count(kept).alias("n_words"))
    return lengths.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("n_words") == 0).alias("n_empty"),
        F.avg("n_words").alias("avg_words"),
        F.max("n_words").cast("bigint").alias("max_words"))


def vocabulary_by_sentiment(words: DataFrame) -> DataFrame:
    """Per tidy sentiment: word occurrences and distinct words."""
    return (words.withColumn("sentiment", tidy_label("sentiment"))
            .groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("n_words"),
                 F.count_distinct("word").alias("n_distinct")))


def _words(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = LABELS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return clean_words(t.reviews, t.stopwords, keep)


def run_frequent_words(spark, tables_dir):
    return frequent_words(_words(spark, tables_dir, ()))


def run_top_positive_words(spark, tables_dir):
    return top_positive_words(_words(spark, tables_dir, ("category", "sentiment")))


def run_top_negative_words(spark, tables_dir):
    return top_negative_words(_words(spark, tables_dir, ("category", "sentiment")))


def run_words_preview(spark, tables_dir):
    return words_preview(_words(spark, tables_dir))


def run_review_word_tfidf_by_category(spark, tables_dir):
    return review_word_tfidf_by_category(_words(spark, tables_dir, ("category",)))


def run_review_bigrams_by_category(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return review_bigrams_by_category(t.reviews, t.stopwords)


def run_top_words_per_aspect(spark, tables_dir):
    return top_words_per_aspect(_words(spark, tables_dir, ("aspect", "sentiment")))


def run_stopword_hits(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return stopword_hits(t.reviews, t.stopwords)


def run_word_sentiment_polarity(spark, tables_dir):
    return word_sentiment_polarity(_words(spark, tables_dir, ("sentiment",)))


def run_word_document_frequency(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return word_document_frequency(t.reviews, t.stopwords)


def run_review_length_stats(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return review_length_stats(t.reviews, t.stopwords)


def run_vocabulary_by_sentiment(spark, tables_dir):
    return vocabulary_by_sentiment(_words(spark, tables_dir, ("sentiment",)))


REVIEW_CLEAN_WORDS_SQL = f"""WITH {S.CLEAN_WORDS}
SELECT word, category, aspect, sentiment FROM words"""

FREQUENT_WORDS_SQL = f"""WITH {S.CLEAN_WORDS}
SELECT word, count(*) AS cnt FROM words GROUP BY word HAVING count(*) > 500"""

_TOP_WORDS = """WITH {clean},
c AS (SELECT category, word, count(*) AS cnt FROM words {where} GROUP BY category, word)
SELECT category, word, cnt FROM c
QUALIFY row_number() OVER (PARTITION BY category ORDER BY cnt DESC, word) <= 5"""

TOP_POSITIVE_WORDS_SQL = _TOP_WORDS.format(clean=S.CLEAN_WORDS,
                                           where="WHERE sentiment = 'positive'")
TOP_NEGATIVE_WORDS_SQL = _TOP_WORDS.format(clean=S.CLEAN_WORDS,
                                           where="WHERE sentiment = 'negative'")
TOP_RELATED_WORDS_SQL = _TOP_WORDS.format(clean=S.CLEAN_WORDS, where="")

REVIEW_WORD_TFIDF_BY_CATEGORY_SQL = f"""WITH {S.CLEAN_WORDS},
tf AS (SELECT category, word, count(*) AS tf FROM words WHERE category IS NOT NULL
       GROUP BY category, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
s AS (SELECT category, word, tf, tf * ln((SELECT count(DISTINCT category) FROM tf) / df) AS score
      FROM tf JOIN df USING (word))
SELECT category, word, tf, score FROM s
QUALIFY row_number() OVER (PARTITION BY category ORDER BY score DESC, tf DESC, word) <= 5"""

REVIEW_BIGRAMS_BY_CATEGORY_SQL = f"""WITH {S.CLEAN_WORDS},
toks AS (SELECT w.word, r.category, r.rid, w.pos
  FROM (SELECT *, row_number() OVER () AS rid FROM reviews) r,
       unnest(string_split(regexp_replace(lower(r.review),
              '[0-9,.&@!%+/\\\\?'':()>^~*#=\\[\\]{{}}"-]', '', 'g'), ' ')) WITH ORDINALITY AS w(word, pos)
  WHERE w.word <> '' AND w.word NOT IN (SELECT word FROM stopwords)),
b AS (SELECT category, word || ' ' || lead(word) OVER (PARTITION BY rid ORDER BY pos) AS bigram
      FROM toks),
c AS (SELECT category, bigram, count(*) AS cnt FROM b WHERE bigram IS NOT NULL
      GROUP BY category, bigram)
SELECT category, bigram, cnt FROM c
QUALIFY row_number() OVER (PARTITION BY category ORDER BY cnt DESC, bigram) <= 5"""

TOP_WORDS_PER_ASPECT_SQL = f"""WITH {S.CLEAN_WORDS},
c AS (SELECT aspect, lower({S.trim('sentiment')}) AS sentiment, word, count(*) AS cnt FROM words
      WHERE lower({S.trim('sentiment')}) IN ('positive', 'negative') GROUP BY 1, 2, 3)
SELECT aspect, sentiment, word, cnt FROM c
QUALIFY row_number() OVER (PARTITION BY aspect, sentiment ORDER BY cnt DESC, word) <= 5"""

STOPWORD_HITS_SQL = """WITH toks AS (
  SELECT w.word FROM reviews r,
       unnest(string_split(regexp_replace(lower(r.review),
              '[0-9,.&@!%+/\\\\?'':()>^~*#=\\[\\]{}"-]', '', 'g'), ' ')) AS w(word)
  WHERE w.word <> ''),
e AS (SELECT word, count(*) AS n_entries FROM stopwords GROUP BY word),
h AS (SELECT word, count(*) AS hits FROM toks WHERE word IN (SELECT word FROM stopwords) GROUP BY word)
SELECT e.word, n_entries, coalesce(hits, 0) AS hits FROM e LEFT JOIN h USING (word)"""

WORD_SENTIMENT_POLARITY_SQL = f"""WITH {S.CLEAN_WORDS},
c AS (SELECT word, count(*) AS n_all, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
             count(*) FILTER (WHERE sentiment = 'negative') AS n_negative
      FROM words GROUP BY word HAVING count(*) >= 100)
SELECT *, CASE WHEN n_positive + n_negative > 0
          THEN (n_positive - n_negative) / (n_positive + n_negative) END AS polarity FROM c"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""WITH {S.CLEAN_WORDS}
SELECT word, count(*) AS n_occurrences, count(DISTINCT line_no) AS n_lines,
       count(DISTINCT id) AS n_ids FROM words GROUP BY word"""

REVIEW_LENGTH_STATS_SQL = """WITH sw AS (SELECT list(word) AS l FROM stopwords),
lens AS (SELECT r.category, coalesce(len(list_filter(string_split(regexp_replace(lower(r.review),
              '[0-9,.&@!%+/\\\\?'':()>^~*#=\\[\\]{}"-]', '', 'g'), ' '),
              lambda x: x <> '' AND NOT list_contains(sw.l, x))), 0) AS n
         FROM reviews r, sw)
SELECT category, count(*) AS n_reviews, count(*) FILTER (WHERE n = 0) AS n_empty,
       avg(n) AS avg_words, max(n) AS max_words FROM lens GROUP BY category"""

VOCABULARY_BY_SENTIMENT_SQL = f"""WITH {S.CLEAN_WORDS}
SELECT lower({S.trim('sentiment')}) AS sentiment, count(*) AS n_words,
       count(DISTINCT word) AS n_distinct FROM words GROUP BY 1"""
