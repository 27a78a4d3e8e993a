"""Ratings along time: sessions of a user, user retention, shifts of a movie's ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.ordered_parts import by_part, carried, earlier, in_part, ordered_parts
from ratelens.plans import sqlparts as S
from ratelens.plans.catalog import counted_ratings, rating_lines_dedup
from ratelens.sources.tables import Tables

SECONDS_PER_DAY = 86400
EQUAL_CUTS = 1e-9  # shares of explained deviation that count as equal


def timed_ratings(ratings: DataFrame) -> DataFrame:
    """Counted rating lines that have a time."""
    return counted_ratings(ratings).where(F.col("ts").isNotNull())


def user_rating_history(ratings: DataFrame, session_gap: int = 1800, parts: int | None = None) -> DataFrame:
    """Each user's ratings in time order, numbered, with the gap to the one before and the session.

    A session ends where the gap exceeds ``session_gap`` seconds. A very active
    user's lines span several range partitions (``parts`` of them in all):
    numbers, sessions and the last time are carried from one to the next.
    Copies of a line sort next to each other, so all but the first are dropped
    after numbering, without a shuffle of their own.
    """
    order = ["ts", "source_file", "line_no"]
    window = in_part("user_id", order)
    place = F.struct("source_file", "line_no")
    lines = (ordered_parts(timed_ratings(ratings), "user_id", order, parts)
             .withColumn("seq", F.dense_rank().over(window)).withColumn("gap", F.col("ts") - F.lag("ts").over(window))
             .withColumn("copy", F.coalesce(F.lag(place).over(window) == place, F.lit(False)))
             .withColumn("breaks", F.count_if(F.col("gap") > session_gap).over(window)))
    crossing = F.col("first_ts") - F.lag("last_ts").over(by_part("user_id")) > session_gap
    per_part = lines.groupBy("user_id", "part").agg(
        F.max("seq").alias("n"), F.max("breaks").alias("breaks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).withColumn("crossing", crossing)
    before = carried(per_part, "user_id", {
        "n_before": F.sum("n").over(earlier("user_id")), "last_before": F.lag("last_ts").over(by_part("user_id")),
        "breaks_before": F.sum("breaks").over(earlier("user_id")) + F.count_if("crossing").over(by_part("user_id"))})
    return (lines.where(~F.col("copy")).join(F.broadcast(before), ["user_id", "part"], "left").select(
        "user_id", (F.col("seq") + F.coalesce("n_before", F.lit(0))).cast("bigint").alias("seq"), "movie_id", "rating", "ts",
        F.coalesce("gap", F.col("ts") - F.col("last_before")).alias("gap_seconds"),
        (1 + F.col("breaks") + F.coalesce("breaks_before", F.lit(0))).cast("bigint").alias("session")))


def month_number(ts: Column) -> Column:
    """Calendar months (UTC) since year 0."""
    day = F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def user_retention_by_cohort(ratings: DataFrame) -> DataFrame:
    """How many users who began in a month rate again in each later month.

    One aggregation reduces each user to the set of their active months; the
    earliest is the cohort. All that follows is one row per user and month.
    """
    users = timed_ratings(ratings).groupBy("user_id").agg(F.collect_set(month_number(F.col("ts"))).alias("months"))
    active = (users.select(F.array_min("months").alias("began"), F.explode("months").alias("month"))
              .groupBy("began", (F.col("month") - F.col("began")).alias("months_later")).agg(F.count(F.lit(1)).alias("n_users")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_users"))).over(Window.partitionBy("began"))
    return active.select(
        F.make_date(F.floor(F.col("began") / 12).cast("int"), F.col("began") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later", size.alias("cohort_size"), "n_users", (F.col("n_users") / size).alias("retention"))


def movie_rating_shift(ratings: DataFrame, min_count: int = 5, parts: int | None = None) -> DataFrame:
    """The time that best divides each movie's ratings into an earlier and a later level.

    Running sums over a movie's lines in time order give both sides of every cut.
    A movie with very many ratings spans several range partitions. Each of them
    keeps only its best cuts, so that few rows are left to compare per movie. Of
    cuts that explain equally much the earliest counts.
    """
    once = rating_lines_dedup(timed_ratings(ratings).select("movie_id", "ts", "rating", "source_file", "line_no"))
    lines = ordered_parts(once.select("movie_id", "ts", "rating").where(F.col("movie_id").isNotNull()), "movie_id", ["ts"], parts)
    totals = {"n": F.count(F.lit(1)), "total": F.sum("rating"), "squares": F.sum(F.col("rating") ** 2),
              "least": F.min("rating"), "most": F.max("rating")}
    merged = {"n": F.sum("n"), "total": F.sum("total"), "squares": F.sum("squares"), "least": F.min("least"), "most": F.max("most")}
    movie, movie_in_part, in_order = Window.partitionBy("movie_id"), Window.partitionBy("part", "movie_id"), in_part("movie_id", ["ts"])
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    per_part = lines.groupBy("movie_id", "part").agg(*[value.alias(name) for name, value in totals.items()])
    across = carried(per_part, "movie_id", {f"{name}_carried": F.sum(name).over(earlier("movie_id")) for name in ("n", "total")}
                     | {f"{name}_across": value.over(movie) for name, value in merged.items()})
    moments = lines.select(
        "movie_id", "part", "ts", F.lag("ts").over(in_order).alias("ts_before"),
        *[totals[name].over(so_far).alias(f"{name}_so_far") for name in ("n", "total")],
        *[value.over(whole).alias(f"{name}_in_part") for name, value in totals.items()]
    ).where(~F.col("ts").eqNullSafe(F.col("ts_before")))
    sides = moments.join(F.broadcast(across), ["movie_id", "part"], "left").select(
        "movie_id", "part", "ts",
        *[(F.coalesce(f"{name}_so_far", F.lit(0)) + F.coalesce(f"{name}_carried", F.lit(0))).alias(f"{name}_before") for name in ("n", "total")],
        *[F.coalesce(f"{name}_across", f"{name}_in_part").alias(f"{name}_all") for name in totals])

    mean, left, right = F.col("total_all") / F.col("n_all"), F.col("avg_before"), F.col("avg_after")
    explained = ((F.col("n_before") * (left - mean) ** 2 + F.col("n_after") * (right - mean) ** 2)
                 / (F.col("squares_all") - F.col("total_all") * mean))
    cuts = (sides.withColumn("n_after", F.col("n_all") - F.col("n_before"))
            .where((F.col("n_before") >= min_count) & (F.col("n_after") >= min_count) & (F.col("least_all") < F.col("most_all")))
            .withColumn("avg_before", F.col("total_before") / F.col("n_before"))
            .withColumn("avg_after", (F.col("total_all") - F.col("total_before")) / F.col("n_after"))
            .select("movie_id", "part", F.col("ts").alias("shifted_at"), "n_before", "avg_before", "n_after", "avg_after",
                    explained.alias("explained")))
    for group in (movie_in_part, movie):
        cuts = cuts.withColumn("best", F.max("explained").over(group)).where(F.col("explained") >= F.col("best") - EQUAL_CUTS)
    row = F.struct("shifted_at", "n_before", "avg_before", "n_after", "avg_after", "explained")
    return cuts.groupBy("movie_id").agg(F.min(row).alias("cut")).select("movie_id", "cut.*")


def run_user_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_history(Tables(spark, tables_dir).ratings)


def run_user_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention_by_cohort(Tables(spark, tables_dir).ratings)


def run_movie_rating_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_shift(Tables(spark, tables_dir).ratings)


TIMED_ONCE = f"""{S.COUNTED},
timed AS (SELECT DISTINCT user_id, movie_id, rating, ts, source_file, line_no FROM counted WHERE ts IS NOT NULL)"""

USER_RATING_HISTORY_SQL = f"""WITH {TIMED_ONCE},
gaps AS (SELECT *, row_number() OVER w AS seq, ts - lag(ts) OVER w AS gap_seconds FROM timed
         WINDOW w AS (PARTITION BY user_id ORDER BY ts, source_file, line_no))
SELECT user_id, seq, movie_id, rating, ts, gap_seconds,
       1 + count(*) FILTER (WHERE gap_seconds > 1800) OVER (PARTITION BY user_id ORDER BY seq) AS session FROM gaps"""

USER_RETENTION_BY_COHORT_SQL = f"""WITH {S.COUNTED},
active AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(ts * 1000000))::DATE AS month FROM counted WHERE ts IS NOT NULL),
began AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM active)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       first(size) AS cohort_size, count(*) AS n_users, count(*) / first(size) AS retention
FROM began JOIN (SELECT cohort_month, count(DISTINCT user_id) AS size FROM began GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, month"""

MOVIE_RATING_SHIFT_SQL = f"""WITH {TIMED_ONCE},
sides AS (SELECT DISTINCT movie_id, ts AS shifted_at, count(*) OVER a AS n_before, avg(rating) OVER a AS avg_before,
                 count(*) OVER b AS n_after, avg(rating) OVER b AS avg_after, avg(rating) OVER m AS mean,
                 var_pop(rating) OVER m * count(*) OVER m AS deviation
          FROM timed WINDOW m AS (PARTITION BY movie_id),
            a AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            b AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
cuts AS (SELECT *, (n_before * (avg_before - mean) ** 2 + n_after * (avg_after - mean) ** 2) / deviation AS explained
         FROM sides WHERE n_before >= 5 AND n_after >= 5 AND deviation > 1e-9),
best AS (SELECT *, max(explained) OVER (PARTITION BY movie_id) AS most FROM cuts)
SELECT movie_id, shifted_at, n_before, avg_before, n_after, avg_after, explained FROM best WHERE explained >= most - 1e-9
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY shifted_at) = 1"""
