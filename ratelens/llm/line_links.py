"""Near-equal lines: a similarity join by edit distance over all distinct lines.

Two lines are linked when at most ``EDITS`` single-byte edits separate them, and
no more than one edit for every ``BYTES_PER_EDIT`` bytes of the shorter one.
Two edits leave the start, the end or the middle of a line unchanged, and the
middle then moves by one byte at most. Four keys per line are thus enough for all
linked lines to meet: one for its start, one for its end and two for its middle.
Lines are known by the 64-bit hash of their text, so that only lines that meet
another one send their text.

Lines that meet under a key are dealt into blocks, and a task compares a pair of
blocks. It verifies what a sketch of the words does not rule out by banded
bit-parallel edit distance, each pair under its first common key only, and
returns a row per linked line: its number of links and one line of its class.
Pairs never become rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.byte_hashes import SPACE, mixed, stretch_hashes
from ratelens.llm.components import connected_components
from ratelens.llm.near_duplicates import marked_rows
from ratelens.llm.store import read_table, stored

EDITS = 2
BYTES_PER_EDIT = 20
TASK_ROWS = 20_000  # rows that a task compares at a time, on average
LINE_MARKS = 2 ** 26  # bits that sort out most lines that meet no other one
SEEN_LINES = 200_000  # lines that a task remembers, to index their copies only once
# Lines from one of these lengths to the next have segments of the same size.
LENGTHS = np.array([int(BYTES_PER_EDIT * 1.25 ** i) for i in range(90)])
START, END, MIDDLE, NEXT = range(4)


def segments(size: np.ndarray | int, length: np.ndarray | int) -> list[tuple]:
    """Bounds of the start, the end, the middle and the middle one byte further on.

    ``size`` is the entry of ``LENGTHS`` for which the line of ``length`` bytes is cut.
    """
    third = size // 3
    return [(0 * third, third), (length - third, length), (third, size - third - 1), (third + 1, size - third)]


def word_sketch(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two 64-bit masks per line; each word sets one bit."""
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = ~SPACE[buffer]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    bit = stretch_hashes(buffer, edges[::2], edges[1::2]) % np.uint64(128)
    line = np.searchsorted(starts, edges[::2], "right") - 1
    masks = np.zeros((2, len(starts)), np.uint64)
    for half in range(2):
        own = bit // np.uint64(64) == half
        np.bitwise_or.at(masks[half], line[own], np.uint64(1) << (bit[own] % np.uint64(64)))
    return masks


def segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per segment of each line; ``lower`` if it is cut like the lines of the next smaller size."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 4000):
            part = batch.slice(at, 4000)
            new = {line: i for i, line in enumerate(part.column("line_id").to_pylist()) if line not in seen}
            seen = seen | new.keys() if len(seen) < SEEN_LINES else set(new)
            part = part.take(pa.array(new.values(), pa.int64()))
            texts = [text.as_py() for text in part.column("line").cast(pa.binary())]
            buffer = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
            length = np.array([len(text) for text in texts], np.int64)
            start = np.cumsum(length + 1) - length - 1
            own = np.searchsorted(LENGTHS, length, "right") - 1
            found = []
            for lower in (False, True):  # a line just above a size also meets the shorter ones below it
                rows = np.flatnonzero((own >= 1) & (length < LENGTHS[own] + EDITS) if lower else own >= 0)
                size = own[rows] - lower
                for segment, (first, last) in enumerate(segments(LENGTHS[size], length[rows])):
                    found.append((start[rows] + first, start[rows] + last, 3 * size + min(segment, MIDDLE), rows,
                                  np.full(len(rows), segment), np.full(len(rows), lower)))
            first, last, kind, rows, segment, lower = (np.concatenate(column) for column in zip(*found))
            key = mixed(stretch_hashes(buffer, first, last) + kind.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), part.column("line_id").take(pa.array(rows)), pa.array(segment.astype(np.int8)),
                 pa.array(lower)], names=["key", "line_id", "segment", "lower"])


def common_start(a: bytes, b: bytes, order: str) -> int:
    """How many bytes two strings of one length share at the start ("big") or the end ("little")."""
    return len(a) - ((int.from_bytes(a, order) ^ int.from_bytes(b, order)).bit_length() + 7) // 8


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether at most ``edits`` edits turn ``a`` into ``b``.

    What both share at the start and the end needs no edit. For the rest, there
    is one bit per prefix of ``a`` and one row of bits per number of edits; only
    the band of prefixes that can still end in time is compared and kept.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    size = min(len(a), len(b))
    start = common_start(a[:size], b[:size], "big")
    a, b, size = a[start:], b[start:], size - start
    end = common_start(a[len(a) - size:], b[len(b) - size:], "little")
    a, b = a[:len(a) - end], b[:len(b) - end]
    rows = [(2 << e) - 1 for e in range(edits + 1)]
    band = (1 << 2 * edits + 1) - 1
    for at, byte in enumerate(b, 1):
        first = max(at - edits - 1, 0)
        same = sum(2 << i for i, other in enumerate(a[first:at + edits]) if other == byte) << first
        keep = band << at - edits if at >= edits else band >> edits - at
        before = rows[0]
        rows[0] = before << 1 & same & keep
        for e in range(1, edits + 1):
            old = rows[e]
            rows[e] = (old << 1 & same | before | before << 1 | rows[e - 1] << 1) & keep
            before = old
        if not any(rows):
            return False
    return any(row >> len(a) & 1 for row in rows)


def first_meeting(short: bytes, long: bytes) -> tuple[int, int] | None:
    """The first segments, of each line one, under which two lines meet."""
    size = int(LENGTHS[np.searchsorted(LENGTHS, len(short), "right") - 1])
    ours = [short[first:last] for first, last in segments(size, len(short))]
    others = [long[first:last] for first, last in segments(size, len(long))]
    for a, b in ((START, START), (END, END), (MIDDLE, MIDDLE), (MIDDLE, NEXT), (NEXT, MIDDLE)):
        if ours[a] == others[b]:
            return a, b
    return None


def links_between_blocks(members: pd.DataFrame) -> pd.DataFrame:
    """Compare the lines of each pair of blocks: per linked line its links and a line of its class."""
    members = members.drop_duplicates(["key", "low", "high", "line_id", "segment", "lower"])
    lines = [line.encode() for line in members["line"]]
    length = np.array([len(line) for line in lines])
    end = np.cumsum(length + 1) - 1
    words = word_sketch(np.frombuffer(b"\n".join([*lines, b""]), np.uint8), end - length, end)
    members = members.drop(columns="line").assign(length=length, at=np.arange(len(lines))).sort_values(
        ["key", "low", "high", "length", "line_id"])
    at, ids, length, block, segment = (members[name].to_numpy() for name in ("at", "line_id", "length", "block", "segment"))
    words, own_size, within = words[:, at], ~members["lower"].to_numpy(), (members["low"] == members["high"]).to_numpy()
    keys = members[["key", "low", "high"]].to_numpy()
    group = np.cumsum(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    links: Counter[int] = Counter()
    above: dict[int, int] = {}

    def top(line: int) -> int:
        while above.setdefault(line, line) != line:
            above[line] = line = above[above[line]]
        return line

    short, step = np.arange(len(ids)), 0
    while len(short):
        step += 1
        short = short[short + step < len(ids)]
        short = short[(group[short] == group[short + step]) & (length[short + step] <= length[short] + EDITS)]
        left = short[own_size[short] & (ids[short] != ids[short + step]) & (within[short] | (block[short] != block[short + step]))]
        changed = np.bitwise_count(words[:, left] ^ words[:, left + step]).sum(axis=0)
        for i in left[changed <= 3 * EDITS].tolist():
            j = i + step
            one, other = lines[at[i]], lines[at[j]]
            if first_meeting(one, other) == (segment[i], segment[j]) and within_edits(
                    one, other, min(EDITS, len(one) // BYTES_PER_EDIT)):
                a, b = int(ids[i]), int(ids[j])
                links.update((a, b))
                above[top(a)] = top(b)
    return pd.DataFrame([(line, top(line), count) for line, count in links.items()], columns=["a", "b", "links"], dtype="int64")


def placed_lines(docs: DataFrame) -> DataFrame:
    """``text`` as a row per line that is not blank, with its ``position`` in the text, counted from 0, and ``line_id``."""
    lines = docs.select("*", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("position", "line")).drop("text")
    return (lines.withColumn("line", F.trim("line", F.lit(" \t\n\x0b\x0c\r"))).where("line <> ''")
            .withColumn("line_id", F.xxhash64("line")))


def line_classes(lines: DataFrame, block_rows: int = 256) -> DataFrame:
    """``line_id``, ``n_links`` and ``class_id`` (smallest line reachable) of each line that is linked with another.

    Expects ``line_id`` and ``line``; lines may repeat.
    """
    texts = lines.select("line_id", "line").where(F.octet_length("line") >= BYTES_PER_EDIT)
    keys = texts.mapInArrow(segment_keys, "key bigint, line_id bigint, segment byte, lower boolean")
    same_key = Window.partitionBy("key")
    met = stored(keys.select("*", F.min("line_id").over(same_key).alias("first"), F.max("line_id").over(same_key).alias("last"),
                             F.count(F.lit(1)).over(same_key).alias("rows"))
                 .where("first < last").select("key", "line_id", "segment", "lower",
                                               F.ceil(F.col("rows") / block_rows).cast("int").alias("blocks")), "met-lines")
    tasks = (met.agg(F.sum("blocks")).first()[0] or 0) // TASK_ROWS + 1
    members = (marked_rows(texts, met, F.pmod("line_id", F.lit(LINE_MARKS))).dropDuplicates(["line_id"]).join(met, "line_id")
               .withColumn("block", F.pmod(F.xxhash64("line_id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("key", "line_id", "line", "segment", "lower", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")))
    links = stored(members.groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks))).applyInPandas(
        links_between_blocks, "a bigint, b bigint, links bigint"), "line-links")
    degree = links.groupBy(F.col("a").alias("line_id")).agg(F.sum("links").alias("n_links"))
    return connected_components(links).join(degree, F.col("node") == F.col("line_id")).select(
        "line_id", "n_links", F.col("component").alias("class_id"))


def linked_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_rows: int = 256) -> DataFrame:
    """One row per distinct line: ``line_id``, ``line``, ``doc_id`` (smallest with
    the line), ``copies``, ``n_links`` and ``class_id`` (smallest line reachable).

    Lines end at line feeds; spaces around them do not count, and empty lines
    and null texts give no row. Lines under ``BYTES_PER_EDIT`` bytes are linked
    with nothing: for them, only an equal line is the same line.
    """
    places = placed_lines(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")))
    lines = places.groupBy("line_id", "line").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    return lines.join(line_classes(places, block_rows), "line_id", "left").select(
        "line_id", "line", "doc_id", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "line_id").alias("class_id"))


def without_lines(text: pd.Series, marks: pd.Series) -> pd.Series:
    """Each text without the lines that its marks do not keep."""
    left = []
    for whole, own in zip(text, marks):
        gone = set() if own is None else {mark["position"] for mark in own if not mark["kept"]}
        left.append("\n".join(line for at, line in enumerate(whole.split("\n")) if at not in gone) if gone else whole)
    return pd.Series(left, dtype=object)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the row as a struct), ``repeated`` and ``kept_text``.

    ``repeated`` has the ``position`` and ``class_id`` of each line whose class
    occurs more than once in all texts, and whether it is ``kept``: only the
    first one is, by document id and position. ``kept_text`` is the text without
    the others; a null text stays null.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "line-documents")
    texts = rows.select("row", F.col(f"document.{id_col}").cast("bigint").alias("doc_id"),
                        F.col(f"document.{text_col}").cast("string").alias("text"))
    lines = placed_lines(texts)
    classes = line_classes(lines).select("line_id", "class_id")
    places = stored(lines.select("doc_id", "row", "position", "line_id").join(classes, "line_id", "left").select(
        "doc_id", "row", "position", F.coalesce("class_id", "line_id").alias("class_id")), "line-places")
    firsts = stored(places.groupBy("class_id").agg(F.min(F.struct("doc_id", "row", "position")).alias("first"),
                                                   F.count(F.lit(1)).alias("places")).where("places > 1"), "repeated-classes")
    repeated = stored(places.join(firsts, "class_id").select("row", F.struct(
        "position", "class_id", ((F.col("row") == F.col("first.row")) & (F.col("position") == F.col("first.position")))
        .alias("kept")).alias("mark")), "repeated-lines")
    marks = repeated.groupBy("row").agg(F.sort_array(F.collect_list("mark")).alias("repeated"))
    text = F.col(f"document.{text_col}").cast("string")
    return rows.join(marks, "row", "left").select(
        "document", F.coalesce("repeated", F.array().cast(marks.schema["repeated"].dataType)).alias("repeated"),
        F.when(F.col("repeated").isNull(), text).otherwise(
            F.pandas_udf(without_lines, "string")(text, F.col("repeated"))).alias("kept_text"))


def run_linked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated and near-equal lines marked, and the text that is left without them."""
    found = without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "repeated", "kept_text")
