"""Delimited text files: the hand-over format of the rating and review jobs.

Readers apply a fixed positional schema on read (nothing is inferred);
writers produce unquoted lines with nulls as empty fields. All of them are
plain ``spark.read`` / ``DataFrame.write`` calls, so files are split and
written in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ratelens.functions.format import delimited_line
from ratelens.functions.text import trim_ctrl


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Each line of some text files: ``source_file``, ``line_no`` from 1, ``line``.

    A large file is read in many tasks. Lines are numbered inside each part of a
    file, and the parts before it shift the numbers: one small row per part.
    """
    lines = (spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
             .select("_metadata.file_path", F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    earlier = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("file_path", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
             .select("file_path", "start", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1)
                     .alias("shift")))
    return lines.join(parts, ["file_path", "start"]).select(
        "source_file", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def split_line(line: Column | str, sep: str) -> Column:
    """All fields of a line, empty ones included, without a final carriage return."""
    return F.split(F.regexp_replace(line, r"\r\z", ""), re.escape(sep))


def filled_fields(line: Column | str, sep: str) -> Column:
    """The trimmed fields of a line up to the last that is not empty."""
    filled = F.rtrim(F.regexp_replace(line, r"\r\z", ""), F.lit(sep))
    return F.transform(F.split(filled, re.escape(sep)), trim_ctrl)


def typed_fields(fields: Column, schema: str) -> list[Column]:
    """Fields by position as typed columns; empty, missing and unreadable ones are null."""
    columns = []
    for i, field in enumerate(StructType.fromDDL(schema)):
        text = F.nullif(F.get(fields, F.lit(i)), F.lit(""))
        columns.append((text if field.dataType == StringType() else text.try_cast(field.dataType)).alias(field.name))
    return columns


def scan_delimited_text(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                        sep: str = ",", min_fields: int | None = None) -> DataFrame:
    """Read lines, split on every ``sep``, trim each field of characters up to U+0020.

    There is no header and no quoting: a separator inside a value splits it.
    Trailing empty fields are dropped before the length check, and lines
    with fewer than ``min_fields`` fields (default: all columns) are skipped.
    Missing fields are null. ``source_file`` names the file of each line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    need = len(columns) if min_fields is None else min_fields
    quoted = "\\" + sep if sep in r".[]{}()\*+?^$|" else sep
    lines = spark.read.text(paths).select(
        F.col("value"), F.col("_metadata.file_name").alias("source_file"))
    fields = F.split(F.regexp_replace("value", f"[{quoted}]+$", ""), f"[{quoted}]")
    parsed = lines.select(fields.alias("_f"), "source_file").where(F.size("_f") >= need)
    return parsed.select(*[trim_ctrl(F.get("_f", i)).alias(c) for i, c in enumerate(columns)],
                         "source_file")


def scan_typed_csv(spark: SparkSession, path: str | Sequence[str], schema: str,
                   sep: str = ";") -> DataFrame:
    """Typed load of separated text, one row per line, blank lines included.

    Every separator splits, quoted or not. Empty, missing or uncastable fields
    become null and extra fields are ignored."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*typed_fields(split_line("value", sep), schema))


def scan_word_list(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """A one-word-per-line list (such as stop words): the first tab-separated field."""
    return scan_typed_csv(spark, path, "word string", sep="\t")


def write_lines(df: DataFrame, line: str, path: str, order: Sequence[str] | None = None) -> None:
    """Write one text line per row; fails if ``path`` already exists.

    With ``order``, rows are range-partitioned and sorted so that the part
    files, read in name order, list the lines in that order.
    """
    out = df.orderBy(*order) if order else df
    out.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",",
                    columns: Sequence[str] | None = None) -> None:
    """Write unquoted, unescaped rows without a header; nulls are empty fields."""
    cols = [F.col(c) for c in (columns or df.columns)]
    write_lines(df.select(delimited_line(cols, sep).alias("_line")), "_line", path)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once (Parquet) and return a scan of it.

    Later jobs read the stored rows instead of recomputing them, and the
    lineage is cut at the stored table.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
