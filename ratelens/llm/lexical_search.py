"""Ranked lexical search by blocked matrix products, with exact integer scores.

Search items are few, documents are many. Each document is reduced once to the
items' terms that it holds. A tile of documents is then a dense matrix of term
impacts, a tile of items one of term weights over the terms that these items
use, and their product holds all scores. The factors are whole numbers, and a
product covers so few terms at a time that no sum reaches 2**53: float64 holds
every sum exactly, whatever order the matrix routine adds in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.store import read_table, stored
from ratelens.operators.topn import top_n_per_group

# Letters, digits and all characters beyond ASCII make up terms; A-Z count as lower case.
TERM_BYTES = bytes(byte if byte >= 128 else ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(256))
PIECE_BYTES = 1 << 22  # of a very long text, split into terms at a time
ITEM_TERMS = 500_000  # terms of search items that are looked up in one pass over the documents
TILE_ITEMS, TILE_DOCUMENTS, TILE_TERMS = 256, 1024, 4096
MAX_IMPACT = 10 ** 6  # 10**9 * tf / (1000 * tf + 20 * m) stays below


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """All terms of a text, in lists of bounded length."""
    text, start = (text or b"").translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each search item's distinct terms."""
    for batch in batches:
        for item, text in zip(batch.column("item_id"), batch.column("text").cast(pa.binary())):
            own = list({term for some in terms(text.as_py()) for term in some})
            yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(own), pa.int64()), pa.array(own, pa.binary())],
                                             names=["item_id", "term"])


def term_counts(numbers: dict[bytes, int]):
    """Per document its length in terms, and which of the numbered terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                lengths, found = [], []
                for row, text in enumerate(part.column("text").cast(pa.binary())):
                    length = 0
                    for some in terms(text.as_py()):
                        length += len(some)
                        at = np.fromiter(map(numbers.get, some, repeat(-1)), np.int64, len(some))
                        found.append(at[at >= 0] + row * len(numbers))
                    lengths.append(length)
                keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
                rows, held = np.divmod(keys, max(1, len(numbers)))
                offsets = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(held, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))],
                    names=["doc_id", "length", "terms", "counts"])

    return run


class ItemTile:
    """Weights of some items' terms, and the best documents found for these items so far."""

    def __init__(self, first: int, last: int, item: np.ndarray, term: np.ndarray, weights: np.ndarray, k: int) -> None:
        own = (item >= first) & (item < last)
        self.first, self.k = first, k
        self.terms, column = np.unique(term[own], return_inverse=True)
        self.weights = np.zeros((len(self.terms), last - first))
        self.weights[column, item[own] - first] = weights[term[own]]
        self.width = min(TILE_TERMS, (2 ** 53 - 1) // (MAX_IMPACT * int(max(1, weights.max(initial=1)))))
        self.scores = np.zeros((k, last - first), np.int64)
        self.documents = np.zeros((k, last - first), np.int64)

    def add(self, documents: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Score documents, given by rising id, and keep the ``k`` best; ties go to the smaller id."""
        scores = np.zeros((len(documents), self.scores.shape[1]), np.int64)
        column = np.searchsorted(self.terms, term)
        held = column < len(self.terms)
        held[held] = self.terms[column[held]] == term[held]
        row, column, impact = row[held], column[held], impact[held]
        for start in range(0, len(self.terms), self.width):
            some = (column >= start) & (column < start + self.width)
            impacts = np.zeros((len(documents), min(self.width, len(self.terms) - start)))
            impacts[row[some], column[some] - start] = impact[some]
            scores += (impacts @ self.weights[start:start + self.width]).astype(np.int64)
        best = np.argsort(-scores, axis=0, kind="stable")[:self.k]
        scores = np.concatenate([self.scores, np.take_along_axis(scores, best, 0)])
        ids = np.concatenate([self.documents, documents[best]])
        best = np.lexsort((ids, -scores), axis=0)[:self.k]
        self.scores, self.documents = (np.take_along_axis(values, best, 0) for values in (scores, ids))


def best_documents(items: list[int | None], item: np.ndarray, term: np.ndarray, weights: np.ndarray,
                   documents: int, all_terms: int, k: int):
    """The ``k`` best documents of a task for each item, from the documents' term counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [ItemTile(first, min(first + TILE_ITEMS, len(items)), item, term, weights, k)
                 for first in range(0, len(items), TILE_ITEMS)]
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                held, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(held).to_numpy())
                norm = np.array([50 + 50 * length * documents // all_terms for length in part.column("length").to_pylist()])
                impact = 10 ** 9 * counts // (1000 * counts + 20 * norm[row])
                for tile in tiles:
                    tile.add(part.column("doc_id").to_numpy(), row, held.flatten().to_numpy(), impact)
        for tile in tiles:
            rank, at = np.nonzero(tile.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array([items[tile.first + i] for i in at.tolist()], pa.int64()),
                 pa.array(tile.documents[rank, at]), pa.array(tile.scores[rank, at])], names=["item_id", "doc_id", "score"])

    return run


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", block_terms: int = ITEM_TERMS) -> DataFrame:
    """Each item's ``k`` best documents with a score above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Rare terms weigh more, and repeats within a document, or in a long one, count
    less. All documents count in the statistics. Ties go to the smaller id; rows
    that repeat a document id are documents of their own; those without an id
    are counted but not ranked. Rows that repeat an item id are one item with
    the terms of all of them. Null and empty texts have no terms. Items are
    dealt into blocks of about ``block_terms`` terms, one pass over the
    documents each, so that a block's vocabulary fits every task.
    """
    wanted = stored(items.select(F.col(item_col).cast("bigint").alias("item_id"), F.col(item_text_col).alias("text"))
                    .mapInArrow(item_terms, "item_id bigint, term binary").distinct(), "item-terms")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = max(1, -(-wanted.count() // block_terms))
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        own_items, own_terms = rows.column("item_id").to_pylist(), rows.column("term").to_pylist()
        numbers = {term: number for number, term in enumerate(sorted(set(own_terms)))}
        ids = list(dict.fromkeys(own_items))
        places = {item: place for place, item in enumerate(ids)}
        counted = stored(texts.mapInArrow(
            term_counts(numbers), "doc_id bigint, length bigint, terms array<int>, counts array<bigint>"), "term-counts")
        documents, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = np.zeros(len(numbers), np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
                            for count in holding.tolist()], np.int64)
        item = np.array([places[item] for item in own_items], np.int64)
        term = np.array([numbers[term] for term in own_terms], np.int64)
        best = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
            best_documents(ids, item, term, weights, documents, all_terms, k), "item_id bigint, doc_id bigint, score bigint")
        found = best if found is None else found.unionByName(best)
    return top_n_per_group(found, ["item_id"], [F.col("score").desc(), F.col("doc_id").asc()], k, "rank").select(
        "item_id", "rank", "doc_id", "score")


def run_ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best of all documents for every benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
