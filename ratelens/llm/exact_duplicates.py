"""Exact duplicates: of equal texts, the row with the smallest id stays.

Texts are equal when they are identical after each run of white space became
one space; a null text counts as empty. Each task first folds the copies it
reads itself into one representative, so a text that a third of all rows share
reaches its owner once per task. Owners are partitions by length and content
hash. They insert whole texts into a radix trie whose terminal nodes hold the
smallest representative. There are enough owners for each to hold its share of
all texts; where one still grows beyond ``held_bytes``, it gives up its heaviest
subtree, and the next pass spreads those texts over more owners.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.radix_trie import RadixTrie
from ratelens.llm.store import read_table, stored

LAST = 2 ** 63 - 1


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def local_representatives(held_bytes: int):
    """Adds to each row the first row of its task with an equal text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            rows = batch.column("row").to_pylist()
            stands_for = [trie.slot(text.as_py(), row) for text, row in zip(texts, rows)]
            if trie.held > held_bytes:
                trie = RadixTrie()
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), batch.column("id"), batch.column("row"),
                 pa.array(stands_for, pa.int64())],
                names=["document", "id", "row", "representative"])

    return run


def owners(held_bytes: int):
    """Maps each representative to the smallest one with an equal text.

    Rows that still have a text were shed with their subtree and wait for
    another pass.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
            names=["representative", "owner", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for text, row in zip(texts, batch.column("representative").to_pylist()):
                equal = trie.slot(text.as_py(), [])
                if equal is None:
                    yield batch_of([(row, None, text.as_py().decode())])
                    continue
                equal.append(row)
                while trie.held > held_bytes and trie.strings > 1:
                    for spilled, rows in trie.shed():
                        yield batch_of([(row, None, spilled.decode()) for row in rows])
        merged = []
        for _, rows in trie.items():
            merged += [(row, min(rows), None) for row in rows]
            if len(merged) >= 10_000:
                yield batch_of(merged)
                merged = []
        yield batch_of(merged)

    return run


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     held_bytes: int = 128 << 20) -> DataFrame:
    """One row per input row: ``document`` (the row as a struct), ``id``,
    ``keep_id``, ``group_size`` and ``kept``.

    Exactly one row of each group is kept: the one with the smallest id, and of
    rows repeating that id, one of them. Null ids come after all others. An
    empty table gives no rows. ``document`` keeps any column of the input, so
    no name can clash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).cast("bigint").alias("id"),
                       normalised(F.col(text_col)).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    document = rows.schema["document"].dataType.simpleString()
    marked = stored(rows.mapInArrow(
        local_representatives(held_bytes),
        f"document {document}, id bigint, row bigint, representative bigint"), "representatives")

    waiting = marked.where("row = representative").select(
        "representative", normalised(F.col("document")[text_col]).alias("text"))
    size = marked.where("row = representative").agg(F.sum(F.octet_length(F.col("document")[text_col].cast("string")))).first()[0] or 0
    owned, owner_count = None, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // held_bytes + 1)
    while True:
        merged = stored(
            waiting.repartition(owner_count, F.length("text"), F.xxhash64("text", F.lit(owner_count)))
            .mapInArrow(owners(held_bytes), "representative bigint, owner bigint, text string"), "text-owners")
        done = merged.where("text is null").select("representative", "owner")
        owned = done if owned is None else owned.unionByName(done)
        waiting = merged.where("text is not null").select("representative", "text")
        if waiting.isEmpty():
            break
        owner_count *= 4

    copies = marked.groupBy("representative").agg(
        F.min(F.struct(F.coalesce("id", F.lit(LAST)).alias("order"), "row", "id")).alias("least"),
        F.count(F.lit(1)).alias("copies"))
    groups = owned.join(copies, "representative").groupBy("owner").agg(
        F.min("least").alias("least"), F.sum("copies").alias("group_size"))
    kept = owned.join(groups, "owner").select("representative", "least", "group_size")
    return marked.join(kept, "representative").select(
        "document", "id", F.col("least.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("least.row")).alias("kept"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns, with one row of each group of equal texts."""
    return exact_duplicates(docs, id_col, text_col).where("kept").select("document.*")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the one that stays of its equal texts, and their number."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.sha2(normalised(F.col("document.text")), 256).alias("text_sha256"))
