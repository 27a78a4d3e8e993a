"""Small corpora that tests build; all texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, source string, kept string, id string"


def documents(spark: SparkSession, *texts: str | None, sources: str = "") -> DataFrame:
    """One document per text, with columns named like those of the results."""
    rows = [(i, text, sources[i] if i < len(sources) else None, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def sentence(seed: int, words: int = 60) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(words))
