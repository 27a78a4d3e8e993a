"""Loading and validating the rating files, the catalogue and the user table.

These are the building blocks every rating job starts from:

- ``counted_ratings``: rating lines whose rating is a finite decimal number,
  with trimmed ids and a parsed rating. Every repeat and copy counts.
- ``invalid_rating_lines``: the other lines, with a reason, so that together
  they cover the input exactly once.
- ``current_movies`` / ``current_users``: one row per id, the last line
  winning, with the genre list and age parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.numeric import (age_band, is_finite_decimal, parse_whole_number,
                                        rating_problem)
from ratelens.functions.text import trim_ctrl
from ratelens.operators.latest import latest_per_key
from ratelens.operators.multivalue import split_items
from ratelens.plans import sqlparts as S
from ratelens.session import scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table


class BadRatingLine(ValueError):
    """Raised in strict mode when a rating line does not hold a finite number."""


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Typed rating lines whose trimmed rating is a finite decimal number.

    Ids are trimmed of characters up to U+0020 and stay strings, so '007'
    and '7' differ. Values are not range-checked; repeats and copies stay.
    """
    return (ratings
            .where(is_finite_decimal("rating"))
            .select(trim_ctrl("user_id").alias("user_id"),
                    trim_ctrl("movie_id").alias("movie_id"),
                    trim_ctrl("rating").try_cast("double").alias("rating"),
                    "ts", "source_file", "line_no"))


def invalid_rating_lines(ratings: DataFrame) -> DataFrame:
    """Rating lines that fail the finite-decimal test, copied raw, with a reason."""
    return (ratings
            .withColumn("reason", rating_problem("rating"))
            .where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "user_id", "movie_id", "rating", "reason"))


def check_strict(ratings: DataFrame) -> None:
    """Fail on the first rating line (in file order) that is not a finite number."""
    bad = (invalid_rating_lines(ratings)
           .orderBy("source_file", "line_no").limit(1).collect())
    if bad:
        row = bad[0]
        raise BadRatingLine(f"{row.source_file}:{row.line_no}: bad rating {row.rating!r} "
                            f"({row.reason})")


def load_ratings(ratings: DataFrame, strict: bool = False) -> DataFrame:
    """Validated, typed ratings; in strict mode a bad line raises instead."""
    if strict:
        check_strict(ratings)
    return counted_ratings(ratings)


def write_rating_tables(ratings: DataFrame, out_dir: str,
                        strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load rating lines once into two tables below ``out_dir``: ``ratings``
    (typed, validated lines) and ``quarantine`` (rejected lines with a reason).

    In strict mode the first bad line fails the load before anything is
    written. Returns scans of the two stored tables.
    """
    typed = load_ratings(ratings, strict)
    stored = store_table(typed, f"{out_dir.rstrip('/')}/ratings")
    rejected = store_table(invalid_rating_lines(ratings), f"{out_dir.rstrip('/')}/quarantine")
    return stored, rejected


def current_movies(movies: DataFrame) -> DataFrame:
    """One row per trimmed movie id from its last catalogue line, genres parsed."""
    latest = latest_per_key(
        movies.select(trim_ctrl("movie_id").alias("movie_id"), "title", "genres", "line_no"),
        ["movie_id"])
    return latest.select("movie_id", "title", split_items("genres").alias("genres"), "line_no")


def movie_titles(movies: DataFrame) -> DataFrame:
    """movie_id and title of the last catalogue line of each id."""
    return latest_per_key(
        movies.select(trim_ctrl("movie_id").alias("movie_id"), "title", "line_no"),
        ["movie_id"]).select("movie_id", "title")


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre item of each current movie, with its 1-based position."""
    return (current_movies(movies)
            .select("movie_id", F.posexplode("genres").alias("pos", "genre"))
            .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"))


def current_users(users: DataFrame) -> DataFrame:
    """One row per trimmed user id from its last line, with age and band parsed."""
    latest = latest_per_key(
        users.select(trim_ctrl("user_id").alias("user_id"), "gender", "age",
                     "occupation", "zip", "line_no"),
        ["user_id"])
    age = parse_whole_number("age")
    return latest.select(
        "user_id", trim_ctrl("gender").alias("gender"), age.alias("age"),
        age_band(age).alias("age_band"), trim_ctrl("occupation").alias("occupation"),
        trim_ctrl("zip").alias("zip"), "line_no")


def rating_lines_dedup(ratings: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); copies of a position are identical.

    Lines are dealt out by position first, as a task that reads a large part of a
    file would otherwise remember every line of it.
    """
    place = ["source_file", "line_no"]
    return ratings.repartition(*place).dropDuplicates(place)


def orphan_rating_keys(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Movie and user ids used by rating lines with no catalogue or user entry.

    Lines are first counted per id (partial aggregation), so the anti join
    sees one row per id however hot it is.
    """
    def orphans(kind: str, column: str, dim: DataFrame, dim_col: str) -> DataFrame:
        used = (ratings.select(trim_ctrl(column).alias("id"))
                .groupBy("id").agg(F.count(F.lit(1)).alias("n_lines")))
        known = dim.select(trim_ctrl(dim_col).alias("id")).distinct()
        return used.join(known, "id", "left_anti").select(
            F.lit(kind).alias("kind"), "id", "n_lines")
    return (orphans("movie", "movie_id", movies, "movie_id")
            .unionByName(orphans("user", "user_id", users, "user_id")))


def rating_file_audit(ratings: DataFrame) -> DataFrame:
    """Per rating file: rows, valid and invalid ratings, copies, null times, time range.

    Distinct lines are marked as bits, 64 neighbouring lines to a number, so that
    a task keeps one small row per 64 lines instead of one per line.
    """
    valid = is_finite_decimal("rating")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("line_no", F.lit(64)).cast("int"))
    per_block = ratings.groupBy("source_file", F.floor(F.col("line_no") / 64).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(valid).alias("v"), F.bit_or(mark).alias("lines"),
        F.count_if(F.col("ts").isNull()).alias("z"),
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return (per_block.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"), F.sum("v").alias("n_valid"),
        (F.sum("n") - F.sum("v")).alias("n_invalid"),
        (F.sum("n") - F.sum(F.bit_count("lines"))).alias("n_copies"),
        F.sum("z").alias("n_null_ts"), F.min("lo").alias("min_ts"), F.max("hi").alias("max_ts")))


# Lines per block of the blocked running maximum in out_of_order_rating_lines.
ORDER_BLOCK_LINES = 1 << 20


def out_of_order_rating_lines(ratings: DataFrame, block_lines: int = ORDER_BLOCK_LINES) -> DataFrame:
    """Lines whose time is older than some earlier line of the same file.

    prior_max_ts is a running maximum in line order. A window over a whole
    file would put the file in one task, so lines are cut into blocks of
    ``block_lines``: the maximum of every earlier block is carried in from a
    small per-block table, and the running maximum inside a block is a
    window over that block alone.
    """
    positions = (ratings.where(F.col("ts").isNotNull())
                 .select("source_file", "line_no", "ts")
                 .dropDuplicates(["source_file", "line_no"])
                 .withColumn("_block", F.floor(F.col("line_no") / block_lines)))
    carry = (positions.groupBy("source_file", "_block").agg(F.max("ts").alias("_block_max"))
             .withColumn("_carry", F.max("_block_max").over(
                 Window.partitionBy("source_file").orderBy("_block")
                 .rowsBetween(Window.unboundedPreceding, -1)))
             .select("source_file", "_block", "_carry"))
    earlier = (Window.partitionBy("source_file", "_block").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    running = positions.withColumn("_inside", F.max("ts").over(earlier))
    return (running.join(carry, ["source_file", "_block"])
            .withColumn("prior_max_ts", F.greatest("_carry", "_inside"))
            .where(F.col("ts") < F.col("prior_max_ts"))
            .select("source_file", "line_no", "ts", "prior_max_ts",
                    (F.col("prior_max_ts") - F.col("ts")).alias("lag_seconds")))


def title_key(title: Column) -> Column:
    """A title in the form that its spellings share: ``Harbor, The (1998)`` gives ``the harbor (1998)``."""
    plain = F.regexp_replace(trim_ctrl(F.lower(title)), " +", " ")
    return F.regexp_replace(plain, r"(?s)\A(.*), the( \([0-9]{4}\))?\z", "the $1$2")


def same_title_movies(movies: DataFrame) -> DataFrame:
    """Current movies whose title another id has too, so that their ratings are split."""
    titled = movie_titles(movies).withColumn("title_key", title_key(F.col("title"))).where("title_key != ''")
    shared = titled.groupBy("title_key").agg(F.count(F.lit(1)).alias("n_movies")).where("n_movies > 1")
    return titled.join(shared, "title_key").select("title_key", "movie_id", "title", "n_movies")


def movie_catalog_versions(movies: DataFrame, block_lines: int = ORDER_BLOCK_LINES) -> DataFrame:
    """Every catalogue line as a version of its movie, marking the current one.

    version is 1 + the number of earlier lines of the same id, and
    valid_to_line the next line of the same id. Lines are cut into blocks of
    ``block_lines`` so that no window spans more than one block of one id:
    counts and first lines of earlier and later blocks come from a small
    per-(id, block) table, so an id listed very often is spread over tasks.
    """
    keyed = (movies.withColumn("movie_id", trim_ctrl("movie_id"))
             .withColumn("_block", F.floor(F.col("line_no") / block_lines)))
    by_block = Window.partitionBy("movie_id").orderBy("_block")
    blocks = (keyed.groupBy("movie_id", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"))
              .select("movie_id", "_block",
                      F.coalesce(F.sum("_n").over(by_block.rowsBetween(
                          Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                      F.lead("_first").over(by_block).alias("_next_first")))
    in_block = Window.partitionBy("movie_id", "_block").orderBy("line_no")
    nxt = F.coalesce(F.lead("line_no").over(in_block), F.col("_next_first"))
    return (keyed.join(blocks, ["movie_id", "_block"])
            .select("movie_id",
                    (F.col("_before") + F.row_number().over(in_block)).cast("int").alias("version"),
                    "title", "genres", F.col("line_no").alias("valid_from_line"),
                    nxt.alias("valid_to_line"), nxt.isNull().alias("is_current")))


def extend_catalog_history(history: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The catalogue history after appending later catalogue lines.

    Rows of ids that the new lines do not mention are kept as they are;
    only the ids they mention are renumbered, from their earlier versions
    plus the new lines.
    """
    touched = new_lines.select(trim_ctrl("movie_id").alias("movie_id")).distinct()
    kept = history.join(touched, "movie_id", "left_anti")
    earlier = (history.join(touched, "movie_id", "left_semi")
               .select("movie_id", "title", "genres", F.col("valid_from_line").alias("line_no")))
    redone = movie_catalog_versions(
        earlier.unionByName(new_lines.select("movie_id", "title", "genres", "line_no")))
    return kept.unionByName(redone)


def run_load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed ratings and the quarantine; return the typed table."""
    typed, _ = write_rating_tables(Tables(spark, tables_dir).ratings,
                                   scratch_path(spark, "rating_load"))
    return typed


def run_invalid_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed ratings and the quarantine; return the quarantine."""
    _, rejected = write_rating_tables(Tables(spark, tables_dir).ratings,
                                      scratch_path(spark, "rating_load"))
    return rejected


def run_current_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_table(current_movies(Tables(spark, tables_dir).movies),
                       scratch_path(spark, "current_movies"))


def run_current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_table(current_users(Tables(spark, tables_dir).users),
                       scratch_path(spark, "current_users"))


def run_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genres(Tables(spark, tables_dir).movies)


def run_rating_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_table(rating_lines_dedup(Tables(spark, tables_dir).ratings),
                       scratch_path(spark, "rating_lines"))


def run_orphan_rating_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_rating_keys(t.ratings, t.movies, t.users)


def run_rating_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_file_audit(Tables(spark, tables_dir).ratings)


def run_out_of_order_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_order_rating_lines(Tables(spark, tables_dir).ratings)


def run_movie_catalog_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_table(movie_catalog_versions(Tables(spark, tables_dir).movies),
                       scratch_path(spark, "catalog_history"))


def run_same_title_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_title_movies(Tables(spark, tables_dir).movies)


LOAD_RATINGS_SQL = f"""WITH {S.COUNTED}
SELECT user_id, movie_id, rating, ts, source_file, line_no FROM counted"""

INVALID_RATING_LINES_SQL = f"""SELECT source_file, line_no, user_id, movie_id, rating,
  CASE WHEN {S.trim('rating')} IS NULL OR {S.trim('rating')} = '' THEN 'missing'
       WHEN regexp_full_match(lower({S.trim('rating')}), '[+-]?(nan|inf|infinity)') THEN 'not_finite'
       ELSE 'not_a_number' END AS reason
FROM ratings WHERE NOT {S.is_decimal('rating')}"""

CURRENT_MOVIES_SQL = f"""WITH {S.CURRENT_MOVIES}
SELECT movie_id, title, {S.genre_items('genres')} AS genres, line_no FROM cur_movies"""

CURRENT_USERS_SQL = f"""WITH {S.CURRENT_USERS}
SELECT user_id, gender, age, {S.age_band('age')} AS age_band, occupation, zip, line_no
FROM cur_users"""

MOVIE_GENRES_SQL = f"""WITH {S.CURRENT_MOVIES},
items AS (SELECT movie_id, {S.genre_items('genres')} AS g FROM cur_movies)
SELECT movie_id, CAST(i AS INTEGER) AS position, g[i] AS genre
FROM items, range(1, len(g) + 1) AS t(i) WHERE g IS NOT NULL"""

RATING_LINES_DEDUP_SQL = """SELECT user_id, movie_id, rating, ts, source_file, line_no FROM ratings
QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1"""

ORPHAN_RATING_KEYS_SQL = f"""SELECT 'movie' AS kind, {S.trim('movie_id')} AS id, count(*) AS n_lines
FROM ratings WHERE {S.trim('movie_id')} NOT IN (SELECT {S.trim('movie_id')} FROM movies)
GROUP BY 2
UNION ALL
SELECT 'user', {S.trim('user_id')}, count(*) FROM ratings
WHERE {S.trim('user_id')} NOT IN (SELECT {S.trim('user_id')} FROM users) GROUP BY 2"""

RATING_FILE_AUDIT_SQL = f"""SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE {S.is_decimal('rating')}) AS n_valid,
  count(*) FILTER (WHERE NOT {S.is_decimal('rating')}) AS n_invalid,
  count(*) - count(DISTINCT line_no) AS n_copies,
  count(*) FILTER (WHERE ts IS NULL) AS n_null_ts, min(ts) AS min_ts, max(ts) AS max_ts
FROM ratings GROUP BY source_file"""

OUT_OF_ORDER_RATING_LINES_SQL = """WITH pos AS (
  SELECT DISTINCT source_file, line_no, ts FROM ratings WHERE ts IS NOT NULL),
run AS (SELECT *, max(ts) OVER (PARTITION BY source_file ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts FROM pos)
SELECT source_file, line_no, ts, prior_max_ts, prior_max_ts - ts AS lag_seconds
FROM run WHERE ts < prior_max_ts"""

MOVIE_CATALOG_VERSIONS_SQL = f"""SELECT {S.trim('movie_id')} AS movie_id,
  CAST(row_number() OVER w AS INTEGER) AS version, title, genres,
  line_no AS valid_from_line, lead(line_no) OVER w AS valid_to_line,
  lead(line_no) OVER w IS NULL AS is_current
FROM movies WINDOW w AS (PARTITION BY {S.trim('movie_id')} ORDER BY line_no)"""

SAME_TITLE_MOVIES_SQL = f"""WITH {S.CURRENT_MOVIES},
keyed AS (SELECT *, regexp_replace(regexp_replace({S.trim('lower(title)')}, ' +', ' ', 'g'),
                                   '^(.*), the( \\([0-9]{{4}}\\))?$', 'the \\1\\2', 's') AS title_key FROM cur_movies)
SELECT title_key, movie_id, title, count(*) OVER (PARTITION BY title_key) AS n_movies FROM keyed
WHERE title_key <> '' QUALIFY n_movies > 1"""
