"""Removes passages that an earlier document already has, byte for byte.

A byte goes when a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Such strings are found through suffix ranks:

1. Every string of ``length`` bytes has a least ``ANCHOR``-byte window (by hash),
   the same wherever the string occurs. Neighbouring strings with the same
   least window form a segment, keyed by that hash.
2. Keys are counted per range of hashes; only those seen in two documents matter.
3. Each shard of documents looks its segments up among them by binary search,
   folds equal ones and sends one copy, with its smallest id, to the key's range.
4. Each range ranks the suffixes of its segments, takes the smallest id of each
   group of equal strings, and answers every shard.
5. The shards cut their documents.

A passage that very many documents share reaches its range once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_hashes import sliding_minimum, stretch_hashes, window_hashes
from ratelens.llm.store import read_table
from ratelens.llm.suffix_ranks import suffix_ranks

ANCHOR = 16
SLICE_BYTES = 1 << 20
LAST = 2 ** 63 - 1


def text_of(docs: pa.Table, column: str) -> pa.ChunkedArray:
    """The texts of a table whose rows are structs, as bytes; null is empty."""
    return pc.fill_null(pc.struct_field(docs.column("document"), column), "").cast(pa.binary())


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``SLICE_BYTES`` together, with the number of the first."""
    first, held, size = 0, [], 0
    for number, text in enumerate(texts):
        held.append(text.as_py())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield first, held
            first, held, size = number + 1, [], 0
    if held:
        yield first, held


class Segments:
    """The segments of some texts: key, text number, start, and number of strings."""

    def __init__(self, texts: list[bytes], length: int) -> None:
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.length = length
        empty = np.zeros(0, np.int64)
        self.key, self.text, self.start, self.count = empty.astype(np.uint64), empty, empty, empty
        if len(self.buffer) < length:
            return
        anchor = min(ANCHOR, length)
        least = sliding_minimum(window_hashes(self.buffer, anchor), length - anchor + 1)
        room = np.maximum(np.diff(self.bounds) - length + 1, 0)
        inside = np.zeros(len(self.buffer) + 1, np.int8)
        np.add.at(inside, self.bounds[:-1], room > 0)
        np.add.at(inside, self.bounds[:-1] + room, -(room > 0).astype(np.int8))
        valid = np.cumsum(inside[:len(least)]).astype(bool)
        opens = valid.copy()
        opens[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
        firsts = self.bounds[:-1][room > 0]
        opens[firsts] = True
        self.start = np.flatnonzero(opens)
        self.key = least[self.start]
        self.text = np.searchsorted(self.bounds, self.start, "right") - 1
        last = np.r_[self.start[1:], len(self.buffer)]
        self.count = np.minimum(last, (self.bounds[:-1] + room)[self.text]) - self.start

    def select(self, chosen: np.ndarray) -> None:
        self.key, self.text, self.start, self.count = (
            column[chosen] for column in (self.key, self.text, self.start, self.count))

    def digests(self) -> np.ndarray:
        return stretch_hashes(self.buffer, self.start, self.start + self.count + self.length - 1)


def found_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted array, by binary search."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(blob: bytes, size: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(blob, size * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of equal neighbours."""
    edges = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.zeros(1, int)
    return edges[:-1], edges[1:]


def segment_keys(length: int, ranges: int):
    """Keys of each batch of texts by range, with their shards; at most two of a kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            found = []
            for first, texts in slices(batch.column("text")):
                own = Segments(texts, length)
                order = np.lexsort((own.text, own.key))
                key, text = own.key[order], own.text[order]
                once = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])][:len(key)]
                found.append((key[once], shards[first + text[once]]))
            if not found:
                continue
            key, shard = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((key, shard, key % np.uint64(ranges)))
            key, shard = key[order], shard[order]
            third = np.zeros(len(key), bool)
            third[2:] = (key[2:] == key[:-2]) & (shard[2:] == shard[:-2])
            key, shard = key[~third], shard[~third]
            part = (key % np.uint64(ranges)).astype(np.int32)
            starts, ends = runs_of(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[starts], pa.int32()),
                 pa.array([key[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                 pa.array([packed(shard[a:b].astype("<i4")) for a, b in zip(starts, ends)], pa.binary())],
                names=["range", "keys", "shards"])

    return run


def shared_keys(key: tuple, found: pa.Table) -> pa.Table:
    """Of one range, the keys that two documents have, for each shard that has them."""
    blobs = found.column("keys").to_pylist()
    keys = np.frombuffer(b"".join(blobs), np.uint64)
    shard = np.concatenate([unpacked(shards, len(blob) // 8, "<i4")
                            for shards, blob in zip(found.column("shards").to_pylist(), blobs)])
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    chosen = found_in(keys, twice)
    keys, shard = keys[chosen], shard[chosen]
    order = np.lexsort((keys, shard))
    keys, shard = keys[order], shard[order]
    starts, ends = runs_of(shard)
    return pa.table({"shard": pa.array(shard[starts], pa.int32()),
                     "keys": pa.array([np.unique(keys[a:b]).tobytes() for a, b in zip(starts, ends)], pa.binary())})


def shared_segments(length: int, ranges: int, text_col: str):
    """One copy of each of a shard's shared segments, with the smallest id that has it."""

    def run(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
        wanted = np.sort(np.frombuffer(b"".join(shared.column("keys").to_pylist()), np.uint64))
        ids = docs.column("order").to_numpy()
        parts = []
        for first, texts in slices(text_of(docs, text_col)):
            own = Segments(texts, length)
            own.select(found_in(own.key, wanted))
            digest, order = own.digests() if len(own.key) else own.key, ids[first + own.text]
            by = np.lexsort((order, digest))
            new = np.r_[True, digest[by][1:] != digest[by][:-1]][:len(by)]
            once, copies = by[new], np.diff(np.r_[np.flatnonzero(new), len(by)])
            pieces = [own.buffer[a:b].tobytes() for a, b in
                      zip(own.start[once], own.start[once] + own.count[once] + length - 1)]
            parts.append((own.key[once], digest[once], order[once], own.count[once], copies, np.array(pieces, object)))
        columns = [np.concatenate(column) for column in zip(*parts)]
        if not columns or not len(columns[0]):
            return SEGMENTS.empty_table()
        part = (columns[0] % np.uint64(ranges)).astype(np.int64)
        by = np.lexsort((columns[2], columns[1], part))
        new = np.flatnonzero(np.r_[True, columns[1][by][1:] != columns[1][by][:-1]])
        several = np.add.reduceat(columns[4][by], new) > 1
        by = by[new]
        _, digest, order, count, _, pieces = (column[by] for column in columns)
        starts, ends = runs_of(part[by])
        return pa.table({
            "range": pa.array(part[by][starts], pa.int32()), "shard": pa.array([key[0].as_py()] * len(starts), pa.int32()),
            "segments": pa.array(ends - starts, pa.int64()),
            "digest": pa.array([digest[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "first_id": pa.array([packed(order[a:b]) for a, b in zip(starts, ends)], pa.binary()),
            "strings": pa.array([packed((2 * count[a:b] + several[a:b]).astype("<u4")) for a, b in zip(starts, ends)], pa.binary()),
            "bytes": pa.array([packed(np.frombuffer(b"".join(pieces[a:b]), np.uint8)) for a, b in zip(starts, ends)],
                              pa.binary())}, schema=SEGMENTS)

    return run


SEGMENTS = pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("segments", pa.int64()), ("digest", pa.binary()),
                      ("first_id", pa.binary()), ("strings", pa.binary()), ("bytes", pa.binary())])
ANSWERS = pa.schema([("shard", pa.int32()), ("runs", pa.int64()), ("digest", pa.binary()), ("strings", pa.binary()),
                     ("first_id", pa.binary())])


def first_owners(length: int):
    """For each string of a range's segments the smallest id that has it, in runs.

    ``strings`` holds twice a segment's number of strings, plus one if several
    of the shard's documents have the segment.
    """

    def run(key: tuple, found: pa.Table) -> pa.Table:
        rows = found.to_pylist()
        sizes = [row["segments"] for row in rows]
        digest = np.concatenate([np.frombuffer(row["digest"], np.uint64) for row in rows])
        owner = np.concatenate([unpacked(row["first_id"], n, "<i8") for row, n in zip(rows, sizes)])
        count = np.concatenate([unpacked(row["strings"], n, "<u4") for row, n in zip(rows, sizes)]).astype(np.int64)
        count, several = count // 2, count % 2 == 1
        shard = np.repeat(np.arange(len(rows)), sizes)
        ends = np.cumsum(count + length - 1)
        row_bytes = np.diff(np.r_[0, ends[np.cumsum(sizes) - 1]])
        text = np.concatenate([unpacked(row["bytes"], int(n), "u1") for row, n in zip(rows, row_bytes)])
        # Equal segments of different shards are ranked once.
        _, one, same = np.unique(digest, return_index=True, return_inverse=True)
        least = np.full(len(one), LAST)
        np.minimum.at(least, same, owner)
        starts = ends - count - length + 1
        size = count[one] + length - 1
        shift = np.repeat(starts[one] - np.cumsum(size) + size, size)
        rank = suffix_ranks(text[shift + np.arange(len(shift))], depth=length)
        begin = np.cumsum(size) - size
        before = np.cumsum(count[one]) - count[one]
        at = np.repeat(begin - before, count[one]) + np.arange(int(count[one].sum()))
        rank = rank[at]
        first = np.full(int(rank.max(initial=0)) + 1, LAST)
        np.minimum.at(first, rank, np.repeat(least, count[one]))
        first = first[rank]
        of = np.repeat(np.arange(len(one)), count[one])
        edge = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (of[1:] != of[:-1])])
        length_of, first, of = np.diff(np.r_[edge, len(of)]), first[edge], of[edge]
        run_start = np.searchsorted(of, np.arange(len(one) + 1))
        needed = several | (np.minimum.reduceat(first, run_start[:-1])[same] < owner)
        out = []
        for number, row in enumerate(rows):
            chosen = (shard == number) & needed  # the others lose nothing in this shard
            mine = same[chosen]
            runs = np.diff(run_start)[mine]
            take = np.repeat(run_start[mine] - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))
            out.append({"shard": row["shard"], "runs": len(take),
                        "digest": packed(np.repeat(digest[chosen], runs)),
                        "strings": packed(length_of[take].astype("<u4")), "first_id": packed(first[take])})
        return pa.Table.from_pylist(out, schema=ANSWERS)

    return run


def cut_documents(length: int, text_col: str):
    """Each document of a shard with the spans that an earlier document has."""

    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = answers.to_pylist()
        empty = [np.zeros(0, np.uint64)]
        digest = np.concatenate(empty + [unpacked(row["digest"], row["runs"], "<u8") for row in rows])
        strings = np.concatenate([np.zeros(0, int)] + [unpacked(row["strings"], row["runs"], "<u4") for row in rows])
        first = np.concatenate([np.zeros(0, int)] + [unpacked(row["first_id"], row["runs"], "<i8") for row in rows])
        order = np.argsort(digest, kind="stable")
        digest, strings, first = digest[order], strings[order].astype(np.int64), first[order].astype(np.int64)
        ids = docs.column("order").to_numpy()
        spans, kept = [], []
        for number, texts in slices(text_of(docs, text_col)):
            own = Segments(texts, length)
            if len(own.key) and len(digest):
                own.select(found_in(own.digests(), digest))
            marks = np.zeros(len(own.buffer) + 1, np.int64)
            if len(own.key) and len(digest):
                mine = own.digests()
                low, high = np.searchsorted(digest, mine), np.searchsorted(digest, mine, "right")
                runs = high - low
                take = np.repeat(low - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))
                done = np.cumsum(strings[take])
                segment = np.repeat(np.arange(len(mine)), runs)
                base = np.r_[0, done][np.cumsum(runs) - runs]
                start = own.start[segment] + done - strings[take] - base[segment]
                goes = first[take] < ids[number + own.text[segment]]
                np.add.at(marks, start[goes], 1)
                np.add.at(marks, (start + strings[take] + length - 1)[goes], -1)
            gone = np.cumsum(marks[:-1]) > 0
            for a, b in zip(own.bounds[:-1].tolist(), own.bounds[1:].tolist()):
                edges = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False])).reshape(-1, 2)
                spans.append(edges.tolist())
                kept.append(own.buffer[a:b][~gone[a:b]].tobytes())
        return pa.table([docs.column("document"), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                        names=["document", "spans", "kept_bytes"])

    return run


def without_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                              shard_bytes: int = 16 << 20) -> DataFrame:
    """One row per input row: ``document`` (the row as a struct), ``spans``
    (removed [start, end) byte ranges) and ``kept_bytes`` (the rest, UTF-8).

    Matches are judged on the texts as given and never cross documents. Null
    texts are empty. Rows with the same id do not count as earlier for one
    another; null ids come after all others. What is left may end inside a
    character, since matches are between bytes.
    """
    rows = docs.select(F.struct("*").alias("document"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)).alias("order"),
                       F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, ranges = -(-size // shard_bytes) or 1, -(-size // (shard_bytes // 4)) or 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("order", "text"), F.lit(shards)).cast("int"))
    by_shard = rows.drop("text").repartition(shards, "shard")

    keys = rows.select("shard", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).mapInArrow(
        segment_keys(length, -(-size // (2 * shard_bytes)) or 1), "range int, keys binary, shards binary")
    shared = keys.groupBy("range").applyInArrow(shared_keys, "shard int, keys binary")
    segments = by_shard.groupBy("shard").cogroup(shared.groupBy("shard")).applyInArrow(
        shared_segments(length, ranges, text_col), "range int, shard int, segments bigint, digest binary, first_id binary, "
        "strings binary, bytes binary")
    answers = segments.groupBy("range").applyInArrow(
        first_owners(length), "shard int, runs bigint, digest binary, strings binary, first_id binary")
    document = rows.schema["document"].dataType.simpleString()
    return by_shard.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        cut_documents(length, text_col), f"document {document}, spans array<array<bigint>>, kept_bytes binary")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 50-byte repeats of earlier documents take from every document."""
    cut = without_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "document.doc_id", F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span[1] - span[0]).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
