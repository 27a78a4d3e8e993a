"""The raw input tables, stored as Parquet under one folder.

Each table holds the fields of a delimited text file as its loader split them
(strings untrimmed and unparsed), plus the file position of every line:

- ratings: user_id, movie_id, rating (text), ts, source_file, line_no
- movies: movie_id, title, genres (pipe-separated), line_no
- users: user_id, gender, age (text), occupation, zip, line_no
- reviews: id, review, category, aspect, sentiment, line_no
- stopwords: word
- file_lines: source_file, line_no, kind, line (unsplit lines of delivered text files)

Readers return lazy scans, so the columns and filters of each job reach the
Parquet reader (``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = ("user_id string, movie_id string, rating string, ts bigint, "
                  "source_file string, line_no bigint")
MOVIES_SCHEMA = "movie_id string, title string, genres string, line_no bigint"
USERS_SCHEMA = ("user_id string, gender string, age string, occupation string, "
                "zip string, line_no bigint")
REVIEWS_SCHEMA = ("id bigint, review string, category string, aspect string, "
                  "sentiment string, line_no bigint")
STOPWORDS_SCHEMA = "word string"
FILE_LINES_SCHEMA = "source_file string, line_no bigint, kind string, line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
    "file_lines": FILE_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema applied on read."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the raw tables of one folder."""

    spark: SparkSession
    tables_dir: str

    @property
    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "ratings")

    @property
    def movies(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "movies")

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "users")

    @property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "reviews")

    @property
    def stopwords(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "stopwords")

    @property
    def file_lines(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "file_lines")
