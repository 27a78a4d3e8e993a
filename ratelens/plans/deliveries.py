"""Taking in deliveries of text files: ratings, movies, users, reviews, words, stop words.

A delivery is a table of unsplit lines with their file positions, or text files
that ``read_lines`` turns into one. Loading splits each line by the format of its
kind and writes one raw table per kind in a single pass. The update jobs then
bring the catalogue, the ratings, the reviews and the stop list up to date.
Files that were taken in before are skipped, and finished tables are published
in one step, so a job that stopped half-way can simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.numeric import rating_problem
from ratelens.functions.text import trim_ctrl
from ratelens.operators.latest import latest_per_key
from ratelens.plans import sqlparts as S
from ratelens.plans.catalog import counted_ratings
from ratelens.plans.review_words import clean_words, remove_stopwords, review_tokens, word_counts
from ratelens.session import scratch_path
from ratelens.sources.keyed_table import KeyedTable
from ratelens.sources.published_table import PublishedTable
from ratelens.sources.tables import RATINGS_SCHEMA, REVIEWS_SCHEMA, Tables
from ratelens.sources.text_files import filled_fields, read_lines, split_line

POSITION = ("source_file", "line_no", "kind")
# Fields of comma-separated files in order, and how many a line needs.
RATING_FILES = {"ratings": (("user_id", "movie_id", "rating", "ts"), 3),
                "movies": (("movie_id", "title", "genres"), 2),
                "users": (("user_id", "gender", "age", "occupation", "zip"), 2)}
# Fields of review, word and stop-word files in order, and their separator.
REVIEW_FILES = {"reviews": (("id", "text", "category", "aspect", "sentiment"), ";"),
                "words": (("text", "category", "aspect", "sentiment"), ","),
                "stopwords": (("text",), "\t")}
WHOLE_NUMBERS = ("ts", "id")
CATALOGUE_SCHEMA = "movie_id string, title string, genres string, change string"
REJECTED_SCHEMA = "source_file string, line_no bigint, kind string, line string, reason string"


def delivered_files(spark: SparkSession, paths: dict[str, str | list[str]]) -> DataFrame:
    """The lines of text files, given by kind: ``source_file``, ``line_no``, ``kind``, ``line``."""
    lines = [read_lines(spark, files).withColumn("kind", F.lit(kind)) for kind, files in paths.items()]
    return reduce(DataFrame.unionByName, lines).select(*POSITION, "line")


def of_kind(formats: dict, name: str, fields: str) -> Column:
    """The named field of each line, by the format of the line's kind; null where it has none."""
    value = F.lit(None).cast("string")
    for kind, (names, _) in formats.items():
        if name in names:
            value = F.when(F.col("kind") == kind, F.get(fields, F.lit(names.index(name)))).otherwise(value)
    if name in WHOLE_NUMBERS:
        value = F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("bigint"))
    return value.alias(name)


def field_names(formats: dict) -> list[str]:
    return list(dict.fromkeys(name for names, _ in formats.values() for name in names))


def enough_fields() -> Column:
    need = F.lit(None).cast("int")
    for kind, (_, count) in RATING_FILES.items():
        need = F.when(F.col("kind") == kind, count).otherwise(need)
    return F.size("fields") >= need


def rating_file_fields(file_lines: DataFrame) -> DataFrame:
    """Lines of rating, movie and user files with their trimmed ``fields``."""
    return file_lines.where(F.col("kind").isin(*RATING_FILES)).withColumn("fields", filled_fields("line", ","))


def rating_file_rows(file_lines: DataFrame) -> DataFrame:
    """One row per long enough line of a rating, movie or user file.

    Every comma splits, empty fields at the end don't count, fields are trimmed
    of characters up to U+0020. Ratings and ages stay as written.
    """
    return rating_file_fields(file_lines).where(enough_fields()).select(
        *POSITION, *[of_kind(RATING_FILES, name, "fields") for name in field_names(RATING_FILES)])


def review_file_rows(file_lines: DataFrame) -> DataFrame:
    """One row per line of a review, word or stop-word file, blank lines included.

    Every separator splits; fields are kept as written, empty ones as null.
    """
    fields = F.lit(None).cast("array<string>")
    for kind, (_, sep) in REVIEW_FILES.items():
        fields = F.when(F.col("kind") == kind, split_line("line", sep)).otherwise(fields)
    lines = file_lines.where(F.col("kind").isin(*REVIEW_FILES)).withColumn(
        "fields", F.transform(fields, lambda field: F.nullif(field, F.lit(""))))
    return lines.select(*POSITION, *[of_kind(REVIEW_FILES, name, "fields") for name in field_names(REVIEW_FILES)])


def store_by_kind(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows of each kind into a raw table of their own, ``<out_dir>/kind=<kind>``, in one pass.

    Columns that a kind lacks are null throughout and take no room. Returns all rows as stored.
    """
    rows.write.mode("errorifexists").partitionBy("kind").parquet(out_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(out_dir).select(*rows.columns)


def raw_table(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """One raw table of a stored delivery, with its own fields and file positions."""
    names = (RATING_FILES | REVIEW_FILES)[kind][0]
    types = ", ".join(f"{name} {'bigint' if name in WHOLE_NUMBERS else 'string'}" for name in names)
    return spark.read.schema(f"{types}, source_file string, line_no bigint").parquet(f"{out_dir}/kind={kind}")


# ---------------------------------------------------------------- catalogue

def delivered_movies(rows: DataFrame) -> DataFrame:
    """movie_id, title, genres: each movie's last delivered entry by file name, then line."""
    movies = rows.where(F.col("kind") == "movies").select(
        "movie_id", "title", "genres", F.struct("source_file", "line_no").alias("position"))
    return latest_per_key(movies, ["movie_id"], "position").drop("position")


def listed_movies(movies: DataFrame) -> DataFrame:
    """movie_id, title, genres as given: each movie's last line of the catalogue file."""
    return latest_per_key(movies.select(trim_ctrl("movie_id").alias("movie_id"), "title", "genres", "line_no"),
                          ["movie_id"]).drop("line_no")


def merged_catalogue(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """movie_id, title, genres, change: the delivered entry of each movie, else the current one."""
    old, new = F.struct("title", "genres").alias("old"), F.struct("title", "genres").alias("new")
    both = current.select("movie_id", old).join(delivered.select("movie_id", new), "movie_id", "full")
    entry = F.coalesce("new", "old")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed"))
    return both.select("movie_id", entry["title"].alias("title"), entry["genres"].alias("genres"), change.alias("change"))


def update_catalogue(table: PublishedTable, movies: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge delivered entries into the published catalogue, or into ``movies`` if there is none yet."""
    current = table.read() if table.version() else listed_movies(movies)
    return table.publish(merged_catalogue(current, delivered_movies(rows)))


# ---------------------------------------------------------------- ratings

def rejected_lines(file_lines: DataFrame) -> DataFrame:
    """Delivered rating and movie lines that can't be used, as written, with a reason."""
    lines = rating_file_fields(file_lines.where(F.col("kind").isin("ratings", "movies")))
    reason = (F.when(~enough_fields(), "too_few_fields")
              .when(F.col("kind") == "ratings", rating_problem(F.get("fields", F.lit(2)))))
    return lines.select(*POSITION, "line", reason.alias("reason")).where("reason is not null")


def line_table(spark: SparkSession, root: str, schema: str) -> KeyedTable:
    """A table of lines that takes in each file once."""
    return KeyedTable(spark, root, schema, lambda lines: lines)


def rating_changes(ratings: DataFrame, delivered: DataFrame, titles: DataFrame) -> DataFrame:
    """Number and mean of each movie's counted ratings, without and with the delivery."""
    lines = counted_ratings(ratings).select("movie_id", "rating", F.lit(True).alias("before")).unionByName(
        counted_ratings(delivered).select("movie_id", "rating", F.lit(False).alias("before")))
    stats = lines.groupBy("movie_id").agg(
        F.count_if("before").alias("n_before"), F.avg(F.when(F.col("before"), F.col("rating"))).alias("avg_before"),
        F.count(F.lit(1)).alias("n_after"), F.avg("rating").alias("avg_after"))
    listed = titles.select("movie_id", "title", F.lit(True).alias("listed"))
    title = F.when(F.col("listed"), F.col("title")).otherwise("")
    return stats.join(listed, "movie_id", "left").select(
        "movie_id", title.alias("title"), "n_before", "avg_before", "n_after", "avg_after")


def update_ratings(ratings: DataFrame, movies: DataFrame, file_lines: DataFrame, root: str) -> DataFrame:
    """Take a delivery into the tables below ``root`` and report each movie's ratings before and after.

    ``root`` holds the updated ``ratings``, the updated ``catalogue`` and the
    ``rejected`` lines. The first update starts them from the given tables.
    """
    spark = ratings.sparkSession
    rows = rating_file_rows(file_lines)
    delivered = rows.where(F.col("kind") == "ratings").select(*[name for name in ratings.columns])
    table = line_table(spark, f"{root}/ratings", RATINGS_SCHEMA)
    for lines in (ratings, delivered):
        table.merge(lines, lambda new: new)
    line_table(spark, f"{root}/rejected", REJECTED_SCHEMA).merge(rejected_lines(file_lines), lambda new: new)
    catalogue = update_catalogue(PublishedTable(spark, f"{root}/catalogue", CATALOGUE_SCHEMA), movies, rows)
    return rating_changes(ratings, delivered, catalogue)


# ---------------------------------------------------------------- reviews

def word_changes(reviews: DataFrame, stopwords: DataFrame, new_words: DataFrame) -> DataFrame:
    """Occurrences of each cleaned word before a delivery, and after it in ``new_words``.

    Words of the earlier reviews are counted first; the stop list then removes
    counts, not occurrences.
    """
    before = remove_stopwords(word_counts(review_tokens(reviews, ())), stopwords)
    return before.withColumnRenamed("cnt", "cnt_before").join(
        word_counts(new_words).withColumnRenamed("cnt", "cnt_after"), "word", "full").select(
        "word", F.coalesce("cnt_before", F.lit(0)).alias("cnt_before"), F.coalesce("cnt_after", F.lit(0)).alias("cnt_after"))


def update_reviews(reviews: DataFrame, stopwords: DataFrame, file_lines: DataFrame, root: str) -> DataFrame:
    """Take a delivery into the tables below ``root`` and report each word's count before and after.

    ``root`` holds the updated ``reviews`` and ``stopwords``, each with the file
    that a line came from, and the ``words`` of all reviews under the new stop list.
    """
    spark = reviews.sparkSession
    rows = review_file_rows(file_lines)
    first = F.lit("").alias("source_file")  # the lines that were there before any delivery
    tables = {
        "reviews": (REVIEWS_SCHEMA, reviews, rows.where(F.col("kind") == "reviews").withColumnRenamed("text", "review")),
        "stopwords": ("word string", stopwords, rows.where("kind = 'stopwords' and text is not null")
                      .withColumnRenamed("text", "word"))}
    updated = {}
    for name, (schema, old, new) in tables.items():
        table = line_table(spark, f"{root}/{name}", f"{schema}, source_file string")
        table.merge(old.select("*", first), lambda lines: lines)
        table.merge(new.select(*old.columns, "source_file"), lambda lines: lines)
        updated[name] = table.read()
    words = PublishedTable(spark, f"{root}/words", "word string, category string, aspect string, sentiment string")
    return word_changes(reviews, stopwords, words.publish(clean_words(updated["reviews"], updated["stopwords"])))


# ---------------------------------------------------------------- jobs

def run_rating_text_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the delivered rating, movie and user files as three raw tables; return all their rows."""
    return store_by_kind(rating_file_rows(Tables(spark, tables_dir).file_lines), scratch_path(spark, "rating_files"))


def run_review_text_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the delivered review, word and stop-word files as three raw tables; return all their rows."""
    return store_by_kind(review_file_rows(Tables(spark, tables_dir).file_lines), scratch_path(spark, "review_files"))


def run_movie_catalogue_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the catalogue with the delivered entries merged in, and what became of each movie."""
    t = Tables(spark, tables_dir)
    return update_catalogue(PublishedTable(spark, scratch_path(spark, "catalogue"), CATALOGUE_SCHEMA),
                            t.movies, rating_file_rows(t.file_lines))


def run_rating_delivery_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the delivered ratings and movies in; each movie's number and mean of ratings before and after."""
    t = Tables(spark, tables_dir)
    return update_ratings(t.ratings, t.movies, t.file_lines, scratch_path(spark, "rating_update"))


def run_review_delivery_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the delivered reviews and stop words in; each word's count before and after."""
    t = Tables(spark, tables_dir)
    return update_reviews(t.reviews, t.stopwords, t.file_lines, scratch_path(spark, "review_update"))


def run_rating_text_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid, typed ratings of the delivered rating files."""
    rows = rating_file_rows(Tables(spark, tables_dir).file_lines).where(F.col("kind") == "ratings")
    return counted_ratings(rows).select("user_id", "movie_id", "rating", "ts")


def run_stopword_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries of the delivered stop-word files, as written."""
    rows = review_file_rows(Tables(spark, tables_dir).file_lines)
    return rows.where(F.col("kind") == "stopwords").select(F.col("text").alias("word"))


def _field(names: dict[str, int], trimmed: bool) -> str:
    """The field of a line at the place that its kind gives it."""
    value = S.trim("f[{}]") if trimmed else "nullif(f[{}], '')"
    return "CASE kind " + " ".join(f"WHEN '{kind}' THEN {value.format(at)}" for kind, at in names.items()) + " END"


RATING_FILE_LINES = f"""delivered AS (
  SELECT source_file, line_no, kind, {_field({"ratings": 1, "users": 1}, True)} AS user_id,
         {_field({"ratings": 2, "movies": 1}, True)} AS movie_id, {_field({"ratings": 3}, True)} AS rating,
         TRY_CAST(regexp_extract({_field({"ratings": 4}, True)}, '^[0-9]+$') AS BIGINT) AS ts,
         {_field({"movies": 2}, True)} AS title, {_field({"movies": 3}, True)} AS genres,
         {_field({"users": 2}, True)} AS gender, {_field({"users": 3}, True)} AS age,
         {_field({"users": 4}, True)} AS occupation, {_field({"users": 5}, True)} AS zip
  FROM (SELECT *, string_split(rtrim(regexp_replace(line, '\\r$', ''), ','), ',') AS f FROM file_lines)
  WHERE (kind = 'ratings' AND len(f) >= 3) OR (kind IN ('movies', 'users') AND len(f) >= 2))"""

RATING_TEXT_FILES_LOAD_SQL = f"WITH {RATING_FILE_LINES} SELECT * FROM delivered"

REVIEW_FILE_LINES = f"""delivered AS (
  SELECT source_file, line_no, kind, TRY_CAST(regexp_extract({_field({"reviews": 1}, False)}, '^[0-9]+$') AS BIGINT) AS id,
         {_field({"reviews": 2, "words": 1, "stopwords": 1}, False)} AS text,
         {_field({"reviews": 3, "words": 2}, False)} AS category, {_field({"reviews": 4, "words": 3}, False)} AS aspect,
         {_field({"reviews": 5, "words": 4}, False)} AS sentiment
  FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''),
                               CASE kind WHEN 'reviews' THEN ';' WHEN 'words' THEN ',' ELSE chr(9) END) AS f
        FROM file_lines) WHERE kind IN ('reviews', 'words', 'stopwords'))"""

REVIEW_TEXT_FILES_LOAD_SQL = f"WITH {REVIEW_FILE_LINES} SELECT * FROM delivered"

MERGED_CATALOGUE = f"""{RATING_FILE_LINES}, {S.CURRENT_MOVIES},
new_movies AS (SELECT movie_id, title, genres FROM delivered WHERE kind = 'movies'
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY source_file DESC, line_no DESC) = 1),
catalogue AS (
  SELECT movie_id, CASE WHEN n.movie_id IS NULL THEN c.title ELSE n.title END AS title,
         CASE WHEN n.movie_id IS NULL THEN c.genres ELSE n.genres END AS genres,
         CASE WHEN c.movie_id IS NULL THEN 'added' WHEN n.movie_id IS NULL THEN 'kept'
              WHEN c.title IS NOT DISTINCT FROM n.title AND c.genres IS NOT DISTINCT FROM n.genres THEN 'unchanged'
              ELSE 'changed' END AS change
  FROM cur_movies c FULL JOIN new_movies n USING (movie_id))"""

MOVIE_CATALOGUE_UPDATE_SQL = f"WITH {MERGED_CATALOGUE} SELECT * FROM catalogue"

RATING_DELIVERY_UPDATE_SQL = f"""WITH {MERGED_CATALOGUE}, {S.COUNTED},
lines AS (SELECT movie_id, rating, true AS old FROM counted UNION ALL
          SELECT movie_id, TRY_CAST(rating AS DOUBLE), false FROM delivered WHERE kind = 'ratings' AND {S.is_decimal('rating')})
SELECT movie_id, CASE WHEN any_value(c.movie_id) IS NULL THEN '' ELSE first(c.title) END AS title,
       count(*) FILTER (WHERE old) AS n_before, avg(rating) FILTER (WHERE old) AS avg_before,
       count(*) AS n_after, avg(rating) AS avg_after
FROM lines LEFT JOIN catalogue c USING (movie_id) GROUP BY movie_id"""

REVIEW_DELIVERY_UPDATE_SQL = f"""WITH {REVIEW_FILE_LINES},
texts AS (SELECT review, true AS old FROM reviews UNION ALL SELECT text, false FROM delivered WHERE kind = 'reviews'),
pieces AS (SELECT old, unnest(string_split({S.clean_text('review')}, ' ')) AS word FROM texts),
added AS (SELECT text AS word FROM delivered WHERE kind = 'stopwords' AND text IS NOT NULL),
counts AS (
  SELECT word, count(*) FILTER (WHERE old AND word NOT IN (SELECT word FROM stopwords)) AS cnt_before,
         count(*) FILTER (WHERE word NOT IN (SELECT word FROM stopwords) AND word NOT IN (SELECT word FROM added)) AS cnt_after
  FROM pieces WHERE word <> '' GROUP BY word)
SELECT * FROM counts WHERE cnt_before + cnt_after > 0"""

RATING_TEXT_LOAD_SQL = f"""WITH {RATING_FILE_LINES}
SELECT user_id, movie_id, TRY_CAST(rating AS DOUBLE) AS rating, ts FROM delivered
WHERE kind = 'ratings' AND {S.is_decimal('rating')}"""

STOPWORD_LIST_LOAD_SQL = f"WITH {REVIEW_FILE_LINES} SELECT text AS word FROM delivered WHERE kind = 'stopwords'"
