"""Phrases whose words belong together, mined from counts of all short phrases.

A first pass finds which word pairs may be frequent: it adds up their hashes,
and a bit map of fixed size keeps the frequent ones. A second pass counts words,
these pairs, and the longer phrases made of them, by their text. Frequent
phrases are then kept as two streams. In prefix order a phrase directly follows
its own beginnings, in suffix order its own ends. One walk over each stream thus
gives the counts of both parts of every cut and of every extension by a word,
and the two streams, sorted alike again, are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_hashes import MIX, mixed, stretch_hashes
from ratelens.llm.store import read_table, stored
from ratelens.operators.topn import top_n_per_group

LONGEST = 4  # words of a phrase
BREAK, GAP = 10, 32
TEXT_BYTES = bytes(BREAK if byte in b".,;:!?\n\v\f\r" else GAP if byte == 9 else byte + 32 if 65 <= byte <= 90 else byte
                   for byte in range(256))
RUN_BYTES = 4 << 20  # text that a task counts at a time
ROWS = 20_000  # phrases that a task returns at a time
HASH_BYTES = 1 << 18
SIEVE_BITS = 1 << 27
SLICES = 8  # parts of the phrases that share their first or last word


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Texts of about ``RUN_BYTES``, joined: names of languages, bytes, and each part's end and language.

    A longer text is divided where a phrase can't continue.
    """
    names: dict[str, int] = {}
    parts, held = [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            text, start = (text.as_py() or b"").translate(TEXT_BYTES), 0
            while start < len(text):
                end = text.find(b"\n", start + RUN_BYTES) if len(text) - start > RUN_BYTES else -1
                end = len(text) if end < 0 else end
                parts.append((text[start:end], names.setdefault(lang, len(names))))
                held, start = held + end - start, end
                if held >= RUN_BYTES:
                    yield list(names), *joined(parts)
                    parts, held = [], 0
    if parts:
        yield list(names), *joined(parts)


def joined(parts: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(text) + 1 for text, _ in parts])
    return np.frombuffer(b"\n".join([*(text for text, _ in parts), b""]), np.uint8), np.stack([ends, [lang for _, lang in parts]])


class Words:
    """The words of a run: start, end, language, hash, and how many words can follow in a phrase."""

    def __init__(self, names: list[str], buffer: np.ndarray, parts: np.ndarray) -> None:
        inside = np.zeros(len(buffer) + 1, bool)
        inside[1:] = (buffer != GAP) & (buffer != BREAK)  # the last byte is a break
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.buffer, self.starts, self.ends = buffer, edges[::2], edges[1::2]
        self.lang = parts[1].astype(np.int32)[np.searchsorted(parts[0], self.starts, side="right")]
        salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], np.uint64)
        self.hashes = np.zeros(len(self.starts), np.uint64)
        firsts = np.searchsorted(self.starts, np.arange(0, len(buffer) + HASH_BYTES, HASH_BYTES))
        for first, last in zip(firsts[:-1], firsts[1:]):
            if first < last:
                start, end = self.starts[first], self.ends[last - 1]
                self.hashes[first:last] = stretch_hashes(buffer[start:end], self.starts[first:last] - start,
                                                         self.ends[first:last] - start)
        self.hashes = mixed(self.hashes + salts[self.lang])
        breaks = np.flatnonzero(buffer == BREAK)
        last_of_piece = np.searchsorted(self.starts, breaks[np.searchsorted(breaks, self.starts)])
        self.following = last_of_piece - np.arange(len(self.starts)) - 1

    def phrases(self, length: int, shorter: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``length`` words, from those of one word less."""
        return mixed(shorter[:len(self.starts) - length + 1] * MIX + self.hashes[length - 1:])


def pair_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all word pairs, in order, each with its number in a run of texts."""
    for run in runs(batches):
        words = Words(*run)
        if len(words.starts) > 1:
            pairs, counts = np.unique(words.phrases(2, words.hashes)[words.following[:-1] > 0], return_counts=True)
            for start in range(0, len(pairs), ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[start:start + ROWS].view(np.int64)),
                                                  pa.array(counts[start:start + ROWS])], names=["pair", "count"])


def sieve(pairs: DataFrame, bits: int = SIEVE_BITS) -> np.ndarray:
    """A bit map of ``bits`` bits that holds every given hash, and some others."""
    place = pairs.select(F.col("pair").bitwiseAND(F.lit(bits - 1)).alias("place"))
    rows = place.groupBy(F.expr("cast(place div 64 as int)").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("held")).toArrow()
    held = np.zeros(bits // 64, np.uint64)
    held[rows.column("at").to_numpy()] = rows.column("held").to_numpy().view(np.uint64)
    return held


def texts_of(words: Words, first: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words that begin at the given words, one space between words."""
    sizes = (words.ends - words.starts)[first[:, None] + np.arange(length)]
    sizes[:, :-1] += 1  # the gap after a word
    begins = words.starts[first[:, None] + np.arange(length)].ravel()
    ends = np.cumsum(sizes.ravel())
    at = np.repeat(begins - ends + sizes.ravel(), sizes.ravel()) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.r_[0, ends[length - 1::length]].astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(words.buffer[at]))


def phrase_counts(held: np.ndarray):
    """Counts of words, of pairs in the sieve, and of longer phrases of such pairs only.

    The phrase "" stands for all words of a language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, buffer, parts in runs(batches):
            words = Words(names, buffer, parts)
            langs, hashes = pa.array(names, pa.string()), words.hashes
            totals = np.bincount(words.lang, minlength=len(names))
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(names)), pa.array(totals, pa.int64())],
                                             names=["lang", "phrase", "count"])
            likely = np.ones(len(hashes), bool)
            for length in range(1, LONGEST + 1):
                if length > len(words.starts):
                    break
                if length > 1:
                    hashes = words.phrases(length, hashes)
                if length == 2:
                    place = hashes & np.uint64(len(held) * 64 - 1)
                    likely = (held[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                    likely &= words.following[:-1] > 0
                elif length > 2:
                    likely = likely[:-1] & likely[1:]
                at = np.flatnonzero(likely)
                _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                first = at[first]
                for start in range(0, len(first), ROWS):
                    some = first[start:start + ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(words.lang[some])), texts_of(words, some, length),
                         pa.array(counts[start:start + ROWS])], names=["lang", "phrase", "count"])

    return run


def nested_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each phrase of a sorted stream, the counts of its beginnings and of its best extension.

    The phrases that the current one begins with are all still open, so no more
    than ``LONGEST`` are held at a time.
    """
    opened: list[list] = []  # language, words, count, count of the best extension
    done: list[tuple] = []

    def close(lang: str | None, words: list[str]) -> None:
        while opened and (opened[-1][0] != lang or words[:len(opened[-1][1])] != opened[-1][1]):
            own, phrase, count, extended = opened.pop()
            if len(phrase) > 1:
                done.append((own, phrase, count, [above[2] for above in opened], extended))

    def batch() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 5
        done.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (
                pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.int64()))],
            names=["lang", "words", "count", "parts", "extended"])

    for rows in batches:
        for lang, words, count in zip(*(rows.column(name).to_pylist() for name in ("lang", "words", "count"))):
            close(lang, words)
            if opened:
                opened[-1][3] = max(opened[-1][3], count)
            opened.append([lang, words, count, 0])
        yield batch()
    close(None, [])
    yield batch()


def in_order(counts: DataFrame, words: Column) -> DataFrame:
    """Part and extension counts of all phrases, from the stream sorted by ``words``.

    Phrases that share their first word are dealt into slices by their second;
    the single word stands at the head of each slice.
    """
    second = F.pmod(F.xxhash64(F.get("words", F.lit(1))), F.lit(SLICES))
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(SLICES - 1).cast("bigint"))
    stream = counts.select("lang", words.alias("words"), "count").withColumn(
        "slice", F.explode(F.when(F.size("words") == 1, every).otherwise(F.array(second))))
    return (stream.repartition("lang", F.get("words", F.lit(0)), "slice").sortWithinPartitions("lang", "slice", "words")
            .select("lang", "words", "count").mapInArrow(
                nested_counts, "lang string, words array<string>, count bigint, parts array<bigint>, extended bigint"))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts at the weakest
    cut, ``n`` the language's number of words, and the score is 2,000,000 * a /
    (l + r), rounded down. Phrases that mostly occur inside a longer one are left
    out. Ties go to the more frequent phrase, then by its text. A null language
    counts as ``und``, a null text as empty; repeated rows all count, and an
    empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent = texts.mapInArrow(pair_hashes, "pair bigint, count bigint").groupBy("pair").agg(
        F.sum("count").alias("count")).where(F.col("count") >= min_count)
    counts = stored(texts.mapInArrow(phrase_counts(sieve(frequent)), "lang string, phrase string, count bigint")
                    .groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
                    .where((F.col("count") >= min_count) | (F.col("phrase") == "")), "phrase-counts")
    phrases = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    begins = in_order(phrases, F.col("words")).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), "parts", "extended")
    ends = in_order(phrases, F.reverse("words")).select(
        "lang", F.array_join(F.reverse("words"), " ").alias("phrase"), F.reverse("parts").alias("rest"),
        F.col("extended").alias("extended_left"))
    cuts = F.expr("""array_min(transform(parts, (l, k) -> struct(
        cast(a as decimal(20, 0)) * 2000000 div cast(l + rest[k] as decimal(20, 0)) as score, k, l, rest[k] as r)))""")
    scored = (begins.hint("merge").join(ends, ["lang", "phrase"])
              .where(100 * F.greatest("extended", "extended_left") < 80 * F.col("a"))
              .select("lang", "phrase", "a", cuts.alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return (top_n_per_group(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top, "rank")
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
