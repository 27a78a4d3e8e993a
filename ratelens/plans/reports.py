"""Whole report jobs: compute, render as text lines and write to new folders.

Rating reports render ``key<TAB>value`` lines with means to two decimals,
half rounded up. Review reports write unquoted comma-separated lines and
read the cleaned words from a table stored once by the cleaning job.
Every job refuses to write into an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.format import (AGE_BAND_LINE, BEST_MOVIE_KEY, BEST_MOVIE_LINE,
                                       GENDER_LINE, GENRE_LINE, MOVIE_LINE, report_line, two_decimals)
from ratelens.operators.position import with_position
from ratelens.plans import review_labels as labels
from ratelens.plans import sqlparts as S
from ratelens.plans import review_words as words_jobs
from ratelens.operators.aggregate import weighted_regroup
from ratelens.operators.topn import argmax_min_support
from ratelens.plans.catalog import check_strict, counted_ratings, current_users, movie_titles
from ratelens.plans.movie_stats import (AGE_BAND_SEGMENTS, GENDER_SEGMENTS, check_strict_ages,
                                        genre_rating_stats, movie_genre_items,
                                        movie_rating_by_age_group, movie_rating_by_gender,
                                        movie_rating_stats, top_rated_movie)
from ratelens.session import path_exists, reliable_checkpoint, scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table, write_delimited, write_lines

RATING_REPORTS = ("movie", "genre", "gender", "age_band")


def movie_rating_report(ratings: DataFrame, movies: DataFrame, min_count: int = 5) -> DataFrame:
    """(position, line): one line per rated movie in byte order of its id, then
    the optional ``RESULT`` line naming the best movie.

    Positions come from a distributed numbering (range partitions plus
    per-partition offsets), not from a window over all movies.
    """
    stats = movie_rating_stats(ratings, movies)
    lines = stats.select(
        "movie_id",
        report_line(F.col("title"), F.format_string(MOVIE_LINE, two_decimals("avg_rating"),
                                                   F.col("n_ratings"))).alias("line"))
    numbered = with_position(lines, [F.col("movie_id").asc()]).select("position", "line")
    n_movies = counted_ratings(ratings).select(F.count_distinct("movie_id")).scalar()
    best = top_rated_movie(ratings, movies, min_count).select(
        (n_movies + 1).cast("bigint").alias("position"),
        report_line(F.lit(BEST_MOVIE_KEY), F.format_string(
            BEST_MOVIE_LINE, F.col("title"), two_decimals("avg_rating"))).alias("line"))
    return numbered.unionByName(best)


def genre_rating_report(ratings: DataFrame, movies: DataFrame, strict: bool = False) -> DataFrame:
    """(genre, line): genre, a tab, the weighted mean and the number of pairs."""
    stats = genre_rating_stats(ratings, movies, strict)
    return stats.select("genre", report_line(F.col("genre"), F.format_string(
        GENRE_LINE, two_decimals("avg_rating"), F.col("n_ratings"))).alias("line"))


def gender_rating_report(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """(movie_id, line): title, a tab, the male and female means (0.00 if none)."""
    stats = movie_rating_by_gender(ratings, users, movies)
    return stats.select("movie_id", report_line(F.col("title"), F.format_string(
        GENDER_LINE, two_decimals("male_avg"), two_decimals("female_avg"))).alias("line"))


def age_band_rating_report(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                           strict: bool = False) -> DataFrame:
    """(movie_id, line): title, a tab, the four age-band means (0.00 if empty)."""
    stats = movie_rating_by_age_group(ratings, users, movies, strict)
    return stats.select("movie_id", report_line(F.col("title"), F.format_string(
        AGE_BAND_LINE, *[two_decimals(c) for c in
                         ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")])).alias("line"))


def write_rating_report(report: DataFrame, path: str) -> None:
    """Write a report's lines; the movie report in position order."""
    order = ["position"] if "position" in report.columns else None
    write_lines(report, "line", path, order)


def movie_summary(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per rated movie with everything the four rating reports need.

    The rating lines are scanned and joined to the current users once; one
    grouped aggregate then yields the overall sum and count, the gender means
    (lines of known users with a non-empty gender) and the age-band means
    (lines of known users with a usable age), with counts telling whether a
    movie belongs in the gender and age reports. The result is checkpointed
    (one small row per movie) so the four reports reuse it.
    """
    users_now = current_users(users).select(
        "user_id", "gender", "age_band", F.lit(True).alias("_known"))
    lines = counted_ratings(ratings).join(users_now, "user_id", "left")
    gendered = F.col("_known").isNotNull() & F.col("gender").isNotNull() & (F.col("gender") != "")
    aged = F.col("_known").isNotNull() & F.col("age_band").isNotNull()

    def mean_if(cond):
        return F.coalesce(F.avg(F.when(cond, F.col("rating"))), F.lit(0.0))

    summary = lines.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(gendered).alias("n_gendered"),
        *[mean_if(gendered & (F.col("gender") == code)).alias(name)
          for code, name in GENDER_SEGMENTS],
        F.count_if(aged).alias("n_aged"),
        *[mean_if(aged & (F.col("age_band") == band)).alias(name)
          for band, name in AGE_BAND_SEGMENTS])
    titles = movie_titles(movies).withColumn("_listed", F.lit(True))
    return reliable_checkpoint(summary.join(titles, "movie_id", "left"))


def reports_from_summary(summary: DataFrame, movies: DataFrame,
                         min_count: int = 5) -> dict[str, DataFrame]:
    """The movie, genre, gender and age-band reports built from ``movie_summary``."""
    listed = F.col("_listed").isNotNull()
    movie_lines = summary.select(
        "movie_id", report_line(F.when(listed, F.col("title")).otherwise(F.lit("")),
                               F.format_string(MOVIE_LINE, two_decimals("avg_rating"),
                                               F.col("n_ratings"))).alias("line"))
    numbered = with_position(movie_lines, [F.col("movie_id").asc()]).select("position", "line")
    best = argmax_min_support(summary, "avg_rating", "movie_id", "n_ratings", min_count).where(
        listed & F.col("title").isNotNull() & (F.col("title") != ""))
    result = best.select(
        (summary.select(F.count(F.lit(1))).scalar() + 1).cast("bigint").alias("position"),
        report_line(F.lit(BEST_MOVIE_KEY), F.format_string(
            BEST_MOVIE_LINE, F.col("title"), two_decimals("avg_rating"))).alias("line"))
    genre_items = F.when(listed, F.col("genres")).otherwise(F.array(F.lit("")))
    spread = (summary.join(movie_genre_items(movies).drop("_listed"), "movie_id", "left")
              .select(F.explode(genre_items).alias("genre"), "rating_sum", "n_ratings"))
    genre = weighted_regroup(spread, ["genre"]).select(
        "genre", report_line(F.col("genre"), F.format_string(
            GENRE_LINE, two_decimals("avg_rating"), F.col("n_ratings"))).alias("line"))
    report_title = F.when(listed, F.col("title")).otherwise(F.lit("Unknown"))
    gender = summary.where(F.col("n_gendered") > 0).select(
        "movie_id", report_line(report_title, F.format_string(
            GENDER_LINE, two_decimals("male_avg"), two_decimals("female_avg"))).alias("line"))
    age = summary.where(F.col("n_aged") > 0).select(
        "movie_id", report_line(report_title, F.format_string(
            AGE_BAND_LINE, *[two_decimals(name) for _, name in AGE_BAND_SEGMENTS])).alias("line"))
    return {"movie": numbered.unionByName(result), "genre": genre, "gender": gender,
            "age_band": age}


def rating_report_suite(spark: SparkSession, input_dir: str, output_dir: str,
                        strict: bool = False) -> DataFrame:
    """Run the four rating reports over one input folder, each into its own new
    folder below ``output_dir``, and return (report, n_lines) per report.

    All output folders are checked before anything is written; in strict
    mode a bad rating or age fails the run before any output exists. The
    rating lines are read once for all four reports (``movie_summary``).
    """
    targets = {name: f"{output_dir.rstrip('/')}/{name}" for name in RATING_REPORTS}
    existing = [p for p in targets.values() if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output folder already exists: {existing[0]}")
    t = Tables(spark, input_dir)
    if strict:
        check_strict(t.ratings)
        check_strict_ages(t.users)
    reports = reports_from_summary(movie_summary(t.ratings, t.users, t.movies), t.movies)
    for name, report in reports.items():
        write_rating_report(report, targets[name])
    return _written_counts(spark, targets, "report", "n_lines")


def _written_counts(spark: SparkSession, targets: dict[str, str], name_col: str,
                    count_col: str) -> DataFrame:
    """One row per written folder with its number of text lines (read back)."""
    parts = [spark.read.text(path).agg(F.count(F.lit(1)).alias(count_col))
             .select(F.lit(name).alias(name_col), count_col) for name, path in targets.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def store_words(spark: SparkSession, reviews: DataFrame, stopwords: DataFrame, path: str,
                preview: int = 0) -> DataFrame:
    """Clean the reviews once, store the words table and return a scan of it.

    With ``preview`` > 0 the first rows of the stored table are printed.
    """
    stored = store_table(words_jobs.review_clean_words(reviews, stopwords), path)
    if preview:
        stored.show(preview, truncate=False)
    return stored


def review_count_report(words: DataFrame, reviews: DataFrame, threshold: int = 500) -> DataFrame:
    """(output, label, cnt): frequent words, rows per category, rows per aspect."""
    return (words_jobs.frequent_words(words, threshold)
            .select(F.lit("words").alias("output"), F.col("word").alias("label"), "cnt")
            .unionByName(labels.review_count_by_category(reviews).select(
                F.lit("category").alias("output"), F.col("category").alias("label"), "cnt"))
            .unionByName(labels.review_count_by_aspect(reviews).select(
                F.lit("aspect").alias("output"), F.col("aspect").alias("label"), "cnt")))


def aspect_sentiment_report(reviews: DataFrame) -> DataFrame:
    """(sentiment, aspect, cnt): the top aspect for tidy 'positive' and for 'negative'."""
    return (labels.top_positive_aspect(reviews).select(F.lit("positive").alias("sentiment"),
                                                       "aspect", "cnt")
            .unionByName(labels.top_negative_aspect(reviews).select(
                F.lit("negative").alias("sentiment"), "aspect", "cnt")))


def category_sentiment_words_report(words: DataFrame, n: int = 5) -> DataFrame:
    """(sentiment, category, word, cnt): top words per category for raw
    'positive' rows and for raw 'negative' rows."""
    return (words_jobs.top_positive_words(words, n).select(
        F.lit("positive").alias("sentiment"), "category", "word", "cnt")
        .unionByName(words_jobs.top_negative_words(words, n).select(
            F.lit("negative").alias("sentiment"), "category", "word", "cnt")))


REVIEW_OUTPUTS = ("words", "frequent_words", "category_counts", "aspect_counts",
                  "top_positive_aspect", "top_negative_aspect", "top_positive_words",
                  "top_negative_words", "top_related_words")


def review_report_suite(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean the reviews once, store the words, run every word and label report
    from the stored words, each into its own folder; return (output, n_rows)."""
    targets = {name: f"{output_dir.rstrip('/')}/{name}" for name in REVIEW_OUTPUTS}
    existing = [p for p in targets.values() if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output folder already exists: {existing[0]}")
    t = Tables(spark, input_dir)
    reviews = t.reviews
    words = store_words(spark, reviews, t.stopwords, targets["words"])
    outputs = {
        "frequent_words": words_jobs.frequent_words(words),
        "category_counts": labels.review_count_by_category(reviews),
        "aspect_counts": labels.review_count_by_aspect(reviews),
        "top_positive_aspect": labels.top_positive_aspect(reviews),
        "top_negative_aspect": labels.top_negative_aspect(reviews),
        "top_positive_words": words_jobs.top_positive_words(words),
        "top_negative_words": words_jobs.top_negative_words(words),
        "top_related_words": words_jobs.top_related_words(words),
    }
    for name, df in outputs.items():
        write_delimited(df, targets[name])
    counts = {"words": spark.read.parquet(targets["words"])}
    counts.update({name: spark.read.text(targets[name]) for name in outputs})
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("output"),
                                                              "n_rows")
             for name, df in counts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def words_text_lines(words: DataFrame) -> DataFrame:
    """The hand-over text form of cleaned words: 'word,category,aspect,sentiment'."""
    from ratelens.functions.format import delimited_line
    return words.select(delimited_line(
        [F.col(c) for c in ("word", "category", "aspect", "sentiment")]).alias("line"))


def read_words_text(spark: SparkSession, path: str) -> DataFrame:
    """Read hand-over word lines back with the four-field schema."""
    from ratelens.sources.text_files import scan_typed_csv
    return scan_typed_csv(spark, path, "word string, category string, aspect string, "
                                       "sentiment string", sep=",")


# Jobs over a folder of raw tables, each writing into a new folder below the
# session's checkpoint root. The rows are stored first, so that writing the text
# and reading the returned rows do not compute them again.

def run_movie_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = store_table(movie_rating_report(t.ratings, t.movies), scratch_path(spark, "report_rows"))
    write_rating_report(report, scratch_path(spark, "movie_rating_report"))
    return report


def run_genre_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = store_table(genre_rating_report(t.ratings, t.movies), scratch_path(spark, "report_rows"))
    write_rating_report(report, scratch_path(spark, "genre_rating_report"))
    return report


def run_gender_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = store_table(gender_rating_report(t.ratings, t.users, t.movies), scratch_path(spark, "report_rows"))
    write_rating_report(report, scratch_path(spark, "gender_rating_report"))
    return report


def run_age_band_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    report = store_table(age_band_rating_report(t.ratings, t.users, t.movies), scratch_path(spark, "report_rows"))
    write_rating_report(report, scratch_path(spark, "age_band_rating_report"))
    return report


def run_rating_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_report_suite(spark, tables_dir, scratch_path(spark, "rating_reports"))


def run_review_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_report_suite(spark, tables_dir, scratch_path(spark, "review_reports"))


def run_review_clean_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaning job: store the words table once and show a preview."""
    t = Tables(spark, tables_dir)
    return store_words(spark, t.reviews, t.stopwords, scratch_path(spark, "words"), preview=20)


def _stored_words(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, str]:
    t = Tables(spark, tables_dir)
    out = scratch_path(spark, "review_job")
    words = store_words(spark, t.reviews, t.stopwords, f"{out}/clean_words")
    return words, t.reviews, out


def run_review_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    words, reviews, out = _stored_words(spark, tables_dir)
    report = store_table(review_count_report(words, reviews), scratch_path(spark, "report_rows"))
    for part in ("words", "category", "aspect"):
        write_delimited(report.where(F.col("output") == part).select("label", "cnt"),
                        f"{out}/{part}")
    return report


def run_aspect_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = Tables(spark, tables_dir).reviews
    out = scratch_path(spark, "aspect_sentiment_report")
    report = store_table(aspect_sentiment_report(reviews), scratch_path(spark, "report_rows"))
    for label in ("positive", "negative"):
        write_delimited(report.where(F.col("sentiment") == label).select("aspect", "cnt"),
                        f"{out}/{label}")
    return report


def run_category_sentiment_words_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    words, _, out = _stored_words(spark, tables_dir)
    report = store_table(category_sentiment_words_report(words), scratch_path(spark, "report_rows"))
    for label in ("positive", "negative"):
        write_delimited(report.where(F.col("sentiment") == label)
                        .select("category", "word", "cnt"), f"{out}/{label}")
    return report


def run_top_related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    words, _, out = _stored_words(spark, tables_dir)
    result = store_table(words_jobs.top_related_words(words), scratch_path(spark, "report_rows"))
    write_delimited(result, f"{out}/top_related_words")
    return result


def run_words_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hand-over lines into a new folder and return them as read back.

    Fails if reading them with the four-field schema does not give every word.
    """
    words, _, out = _stored_words(spark, tables_dir)
    path = f"{out}/words_text"
    write_lines(words_text_lines(words), "line", path)
    expected, found = words.count(), read_words_text(spark, path).where("word IS NOT NULL").count()
    if found != expected:
        raise ValueError(f"{path} holds {found} words instead of {expected}")
    return spark.read.text(path).withColumnRenamed("value", "line")


MOVIE_RATING_REPORT_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES},
stats AS (SELECT c.movie_id, CASE WHEN m.movie_id IS NULL THEN '' ELSE coalesce(m.title, '') END AS title,
                 sum(c.rating) AS s, count(*) AS n
          FROM counted c LEFT JOIN cur_movies m USING (movie_id) GROUP BY 1, 2),
best AS (SELECT * FROM stats WHERE n >= 5 AND s / n > 0 ORDER BY s / n DESC, movie_id LIMIT 1)
SELECT row_number() OVER (ORDER BY movie_id) AS position,
       title || chr(9) || 'Average rating: ' || {S.two_decimals('s', 'n')} || ' (Total: ' || n || ')' AS line
FROM stats
UNION ALL
SELECT (SELECT count(*) FROM stats) + 1,
       'RESULT' || chr(9) || title || ' is highest with ' || {S.two_decimals('s', 'n')}
FROM best WHERE title <> ''"""

GENRE_RATING_REPORT_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES},
items AS (SELECT c.rating, CASE WHEN m.movie_id IS NULL THEN [''] ELSE {S.genre_items('m.genres')} END AS g
          FROM counted c LEFT JOIN cur_movies m USING (movie_id)),
stats AS (SELECT genre, sum(rating) AS s, count(*) AS n FROM items, unnest(g) AS t(genre) GROUP BY genre)
SELECT genre, genre || chr(9) || 'Average rating: ' || {S.two_decimals('s', 'n')}
       || ' (Total ratings: ' || n || ')' AS line FROM stats"""

def _segment_2dp(cond: str) -> str:
    s = f"sum(rating) FILTER (WHERE {cond})"
    n = f"count(*) FILTER (WHERE {cond})"
    return f"CASE WHEN {n} = 0 THEN '0.00' ELSE {S.two_decimals(s, n)} END"


GENDER_RATING_REPORT_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES}, {S.CURRENT_USERS},
j AS (SELECT c.movie_id, c.rating, u.gender FROM counted c JOIN cur_users u USING (user_id)
      WHERE u.gender IS NOT NULL AND u.gender <> '')
SELECT j.movie_id, CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE coalesce(m.title, '') END
       || chr(9) || 'Male: ' || {_segment_2dp("gender = 'M'")} || ', Female: '
       || {_segment_2dp("gender = 'F'")} AS line
FROM j LEFT JOIN cur_movies m USING (movie_id) GROUP BY j.movie_id, m.movie_id, m.title"""

AGE_BAND_RATING_REPORT_SQL = f"""WITH {S.COUNTED}, {S.CURRENT_MOVIES}, {S.CURRENT_USERS},
j AS (SELECT c.movie_id, c.rating, {S.age_band('u.age')} AS band
      FROM counted c JOIN cur_users u USING (user_id) WHERE u.age IS NOT NULL AND u.age <> -1)
SELECT j.movie_id, CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE coalesce(m.title, '') END
       || chr(9) || '[0-18: ' || {_segment_2dp("band = '0-18'")}
       || ', 18-35: ' || {_segment_2dp("band = '18-35'")}
       || ', 35-50: ' || {_segment_2dp("band = '35-50'")}
       || ', 50+: ' || {_segment_2dp("band = '50+'")} || ']' AS line
FROM j LEFT JOIN cur_movies m USING (movie_id) GROUP BY j.movie_id, m.movie_id, m.title"""

RATING_REPORT_SUITE_SQL = f"""SELECT 'movie' AS report, count(*) AS n_lines FROM ({MOVIE_RATING_REPORT_SQL})
UNION ALL SELECT 'genre', count(*) FROM ({GENRE_RATING_REPORT_SQL})
UNION ALL SELECT 'gender', count(*) FROM ({GENDER_RATING_REPORT_SQL})
UNION ALL SELECT 'age_band', count(*) FROM ({AGE_BAND_RATING_REPORT_SQL})"""

REVIEW_COUNT_REPORT_SQL = f"""SELECT 'words' AS output, word AS label, cnt FROM ({words_jobs.FREQUENT_WORDS_SQL})
UNION ALL SELECT 'category', category, cnt FROM ({labels.REVIEW_COUNT_BY_CATEGORY_SQL})
UNION ALL SELECT 'aspect', aspect, cnt FROM ({labels.REVIEW_COUNT_BY_ASPECT_SQL})"""

ASPECT_SENTIMENT_REPORT_SQL = f"""SELECT 'positive' AS sentiment, aspect, cnt FROM ({labels.TOP_POSITIVE_ASPECT_SQL})
UNION ALL SELECT 'negative', aspect, cnt FROM ({labels.TOP_NEGATIVE_ASPECT_SQL})"""

CATEGORY_SENTIMENT_WORDS_REPORT_SQL = f"""SELECT 'positive' AS sentiment, category, word, cnt
FROM ({words_jobs.TOP_POSITIVE_WORDS_SQL})
UNION ALL SELECT 'negative', category, word, cnt FROM ({words_jobs.TOP_NEGATIVE_WORDS_SQL})"""

REVIEW_REPORT_SUITE_SQL = f"""SELECT 'words' AS output, count(*) AS n_rows FROM ({words_jobs.REVIEW_CLEAN_WORDS_SQL})
UNION ALL SELECT 'frequent_words', count(*) FROM ({words_jobs.FREQUENT_WORDS_SQL})
UNION ALL SELECT 'category_counts', count(*) FROM ({labels.REVIEW_COUNT_BY_CATEGORY_SQL})
UNION ALL SELECT 'aspect_counts', count(*) FROM ({labels.REVIEW_COUNT_BY_ASPECT_SQL})
UNION ALL SELECT 'top_positive_aspect', count(*) FROM ({labels.TOP_POSITIVE_ASPECT_SQL})
UNION ALL SELECT 'top_negative_aspect', count(*) FROM ({labels.TOP_NEGATIVE_ASPECT_SQL})
UNION ALL SELECT 'top_positive_words', count(*) FROM ({words_jobs.TOP_POSITIVE_WORDS_SQL})
UNION ALL SELECT 'top_negative_words', count(*) FROM ({words_jobs.TOP_NEGATIVE_WORDS_SQL})
UNION ALL SELECT 'top_related_words', count(*) FROM ({words_jobs.TOP_RELATED_WORDS_SQL})"""

WORDS_TEXT_EXPORT_SQL = f"""SELECT coalesce(word, '') || ',' || coalesce(category, '') || ','
  || coalesce(aspect, '') || ',' || coalesce(sentiment, '') AS line
FROM ({words_jobs.REVIEW_CLEAN_WORDS_SQL})"""

REVIEW_CLEAN_WORDS_SQL = words_jobs.REVIEW_CLEAN_WORDS_SQL
TOP_RELATED_WORDS_SQL = words_jobs.TOP_RELATED_WORDS_SQL
