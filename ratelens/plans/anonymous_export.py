"""Publishing ratings without revealing the raters.

Raters get new numbers in random order, and only such personal details as enough
other raters share. The export holds no user ids, exact times or file positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.position import with_position
from ratelens.plans.catalog import current_users
from ratelens.plans.models import rating_positions
from ratelens.session import scratch_path
from ratelens.sources.tables import Tables
from ratelens.sources.text_files import store_table

DETAILS = ("gender", "age_band", "occupation", "zip_area")  # the last are given up first
SECONDS_PER_DAY = 86400


def rater_details(users: DataFrame) -> DataFrame:
    """Gender, age band, occupation and first character of the postal code; empty text is null."""
    now = current_users(users).withColumn("zip_area", F.substring("zip", 1, 1))
    return now.select("user_id", *[F.nullif(F.col(name), F.lit("")).alias(name) for name in DETAILS])


def kept_details(raters: DataFrame, k: int) -> DataFrame:
    """How many details each combination may keep: ``DETAILS`` and ``kept`` (4, 3, 2 or 0).

    Works on one row per combination, not per rater. Raters who keep more
    details don't count for those who are left over.
    """
    groups = raters.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("left")).withColumn("kept", F.lit(0))
    for count in (4, 3, 2):
        alike = F.sum("left").over(Window.partitionBy(*DETAILS[:count]))
        enough = (F.col("left") > 0) & (alike >= k)
        groups = (groups.withColumn("enough", enough).withColumn("kept", F.when(F.col("enough"), count).otherwise(F.col("kept")))
                  .withColumn("left", F.when(F.col("enough"), 0).otherwise(F.col("left"))))
    return groups.select(*DETAILS, "kept")


def numbered_raters(lines: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """user_id, rater_no and the details that each rater keeps.

    The numbers follow a random order, so they say nothing about the user ids.
    """
    raters = with_position(lines.select("user_id").distinct().withColumn("chance", F.rand()),
                           [F.col("chance"), F.col("user_id")], "rater_no").drop("chance")
    detailed = raters.join(rater_details(users), "user_id", "left")
    kept = kept_details(detailed, k).withColumnsRenamed({name: f"of_{name}" for name in DETAILS})
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in DETAILS]

    def detail(place: int, name: str) -> Column:
        return F.when(F.col("kept") > place, F.col(name)).alias(name)

    return detailed.join(kept, same).select("user_id", "rater_no", *[detail(i, name) for i, name in enumerate(DETAILS)])


def anonymous_ratings(ratings: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """One row per counted line: the rater's number and shared details, movie, rating and month."""
    lines = rating_positions(ratings)
    day = F.date_from_unix_date(F.floor(F.col("ts") / SECONDS_PER_DAY).cast("int"))
    return lines.join(numbered_raters(lines, users, k), "user_id").select(
        "rater_no", *DETAILS, "movie_id", "rating", F.trunc(day, "month").alias("month"))


def run_anonymous_ratings_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the export and return it."""
    t = Tables(spark, tables_dir)
    return store_table(anonymous_ratings(t.ratings, t.users), scratch_path(spark, "anonymous_ratings"))
