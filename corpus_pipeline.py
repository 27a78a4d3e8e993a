"""Preparation of a training corpus: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents left
so far and the folder of input tables, and returns the next documents. ``run``
writes every step's result to the shared checkpoint folder and reads it back,
so that a lost executor never repeats an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratelens.llm.exact_duplicates import without_exact_duplicates
from ratelens.llm.mixing import mix_documents
from ratelens.llm.near_duplicates import without_near_duplicates
from ratelens.llm.packing import TOKENIZER_FILE, packed_sequences
from ratelens.llm.store import read_table, stored
from ratelens.llm.toxicity import labelled_documents, toxicity_model, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return without_toxic(docs, toxicity_model(labelled_documents(spark, tables_dir), hash_col="text_hash"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles agree by 80 percent or more."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources reach their target shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
