"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets become one class, so copies cost nothing.
2. MinHash signatures are cut into bands. The rows of a band are dealt into
   blocks, and a task compares the signatures of a pair of blocks, batch of hash
   values by batch: a pair is dropped as soon as the posterior probability that
   it reaches the threshold is below ``miss``. What is left links suspects.
3. Only groups of suspects send their texts. Each is dealt into blocks, and a
   task confirms the suspected pairs of two blocks on their full shingle sets.
   Pairs that are already connected need no check, so both steps return a forest
   of links, never all pairs.
4. The components of the confirmed links are the groups.

Pages that share a template but are no duplicates thus cost comparisons of short
signatures; their texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_hashes import mixed, shingle_sets
from ratelens.llm.components import connected_components
from ratelens.llm.store import read_table, stored

BANDS, BAND_ROWS = 26, 5  # a pair of similarity 0.8 shares no band once in 30,000 times, one of 0.85 in 4 million
TASK_ROWS = 20_000  # signatures that a task compares at a time, on average
BLOCK_SHINGLES = 4_000_000  # shingles of a block of texts, on average
BAND_MARKS = 2 ** 26  # bits that sort out most bands of a single row before the others are joined
LAST = 2 ** 63 - 1
MULTIPLIERS, OFFSETS = np.random.default_rng(2).integers(1, 2 ** 63, (2, BANDS * BAND_ROWS), dtype=np.uint64)
MULTIPLIERS = MULTIPLIERS | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each of the hash functions."""
    least = np.full(len(MULTIPLIERS), 2 ** 64 - 1, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048, None]
        np.minimum(least, ((part ^ OFFSETS) * MULTIPLIERS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T:
        keys = mixed(keys * np.uint64(31) + column)
    return keys.astype(np.int64)


def signed(words: int):
    """Adds to each row its number of shingles, a digest of the set, band keys and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [text.as_py() for text in part.column("text").cast(pa.binary())]
                sets = shingle_sets(texts, words)
                least = [signature(own) for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("document"), part.column("id"), part.column("row"),
                     pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in sets],
                              pa.binary()),
                     pa.array([band_keys(own) for own in least], pa.list_(pa.int64())),
                     pa.array([mixed(own).astype(np.uint8).tobytes() for own in least], pa.binary())],
                    names=["document", "id", "row", "shingles", "content", "bands", "signature"])

    return run


def fewest_matches(threshold: float, miss: float) -> np.ndarray:
    """For each number of compared hash values, the matches below which a pair is dropped.

    With a uniform prior, ``m`` matches of ``n`` leave the similarity a
    Beta(m + 1, n - m + 1) posterior; a pair is dropped when that gives the
    threshold a probability below ``miss``.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    fewest = np.zeros(BANDS * BAND_ROWS + 1, int)
    for n in range(1, len(fewest)):
        matches = np.arange(n + 1)[:, None]
        log = matches * np.log(similarity) + (n - matches) * np.log1p(-similarity)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        reach = density[:, similarity >= threshold].sum(axis=1) / density.sum(axis=1)
        fewest[n] = int((reach < miss).sum())
    return fewest


def signatures(members: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(members["signature"]), np.uint8).reshape(len(members), -1)


def likely(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, fewest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs ``left[a], right[b]`` the posterior bound leaves, and their matches."""
    pairs, matches = np.arange(len(a)), np.zeros(len(a), int)
    for start in range(0, BANDS * BAND_ROWS, 2 * BAND_ROWS):
        stop = start + 2 * BAND_ROWS
        matches = matches + (left[a[pairs], start:stop] == right[b[pairs], start:stop]).sum(axis=1)
        stay = matches >= fewest[stop]
        pairs, matches = pairs[stay], matches[stay]
    return pairs, matches


def suspected_links(fewest: np.ndarray):
    """A forest of likely pairs among the rows that share a band, for many bands at once."""

    def run(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values(["band", "low", "high"], ignore_index=True)
        rows, block, own = members["row"].to_numpy(), members["block"].to_numpy(), signatures(members)
        within = (members["low"] == members["high"]).to_numpy()
        keys = members[["band", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(members)]
        head = np.repeat(starts, ends - starts)
        # Most rows are like the first one of their band; only bands with others need more than this pass.
        near, _ = likely(own, own, head, np.arange(len(members)), fewest)
        group = np.arange(len(members))
        group[near] = head[near]
        links = [(rows[head[near]], rows[near])]
        apart = np.add.reduceat((group != head).astype(int), starts)
        for first, end in zip(starts[(apart > 0) & (ends - starts > 2)].tolist(), ends[(apart > 0) & (ends - starts > 2)].tolist()):
            for i in range(first + 1, end - 1):
                others = np.arange(i + 1, end)
                others = others[(group[others] != group[i]) & (within[i] | (block[others] != block[i]))]
                found = others[likely(own, own, np.full(len(others), i), others, fewest)[0]]
                if len(found):
                    joined, one = np.unique(group[found], return_index=True)
                    links.append((np.full(len(one), rows[i]), rows[found[one]]))
                    part = group[first:end]
                    part[np.isin(part, joined)] = group[i]
        a, b = (np.concatenate(side) for side in zip(*links))
        return pd.DataFrame({"a": a[a != b], "b": b[a != b]}).drop_duplicates()

    return run


def confirmed_links(words: int, percent: int, fewest: np.ndarray):
    """A forest of links between two blocks of a group of suspects (or within one)."""

    def similar(left: pd.DataFrame, right: pd.DataFrame, same: bool) -> np.ndarray:
        """Estimated matches of each pair that the posterior bound leaves, else 0."""
        estimate = np.zeros((len(left), len(right)), np.int16)
        a, b = np.nonzero(np.triu(np.ones(estimate.shape, bool), 1) if same else np.ones(estimate.shape, bool))
        pairs, matches = likely(signatures(left), signatures(right), a, b, fewest)
        estimate[a[pairs], b[pairs]] = matches
        return estimate

    def run(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        low, high = key[1], key[2]
        members = members.sort_values(["block", "row"], ignore_index=True)
        left = members[members["block"] == low]
        right = left if low == high else members[members["block"] == high]
        shift = 0 if low == high else len(left)
        estimate = similar(left, right, low == high)
        if low == high:
            estimate = estimate + estimate.T
        sets = shingle_sets([text.encode() for text in members["text"]], words) if estimate.any() else []
        rows, group = members["row"].to_numpy(), np.arange(len(members))
        links = []
        for i in np.argsort(-estimate.sum(axis=1, dtype=np.int64), kind="stable").tolist():  # the most central first
            partners = np.flatnonzero(estimate[i]) + shift
            partners = partners[group[partners] != group[i]]
            for some in np.array_split(partners, len(partners) // 64 + 1):
                some = some[group[some] != group[i]]
                if not len(some):
                    continue
                sizes = np.array([len(sets[j]) for j in some])
                joined = np.concatenate([sets[j] for j in some])
                at = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
                common = np.add.reduceat((sets[i][at] == joined).astype(int), np.cumsum(sizes) - sizes)
                for j in some[100 * common >= percent * (len(sets[i]) + sizes - common)].tolist():
                    if group[i] != group[j]:
                        links.append((rows[i], rows[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def marked_rows(table: DataFrame, wanted: DataFrame, number: Column | str = "row") -> DataFrame:
    """The rows of ``table`` whose ``number`` occurs in ``wanted``, without moving any of them.

    The wanted numbers, 0 or more, travel as bit maps, with one bit per number.
    """
    marks = wanted.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    place = F.bitmap_bit_position(number).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (table.join(F.broadcast(marks), F.bitmap_bucket_number(number) == F.col("bucket"))
            .where(F.getbit(byte, place % 8) == 1).select(*table.columns))


def suspects(leaders: DataFrame, fewest: np.ndarray, block_rows: int) -> DataFrame:
    """``node`` and ``component`` of the rows whose signatures make them likely near duplicates.

    Expects ``row``, ``bands`` and ``signature``. Signatures are only moved for
    bands that at least two rows share.
    """
    bands = leaders.select("row", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
                    .withColumn("blocks", F.ceil(F.col("rows") / block_rows).cast("int")), "shared-bands")
    tasks = (shared.agg(F.sum(F.col("rows") * F.col("blocks"))).first()[0] or 0) // TASK_ROWS + 1
    met = (marked_rows(bands, shared, F.pmod("band", F.lit(BAND_MARKS))).join(shared, "band")
           .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
           .groupBy("row").agg(F.collect_list(F.struct("band", "block", "blocks")).alias("met")))
    members = (leaders.select("row", "signature").join(met, "row").select("row", "signature", F.inline("met"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("row", "signature", "band", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")))
    return connected_components(members.groupBy(F.pmod(F.xxhash64("band", "low", "high"), F.lit(tasks))).applyInPandas(
        suspected_links(fewest), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text", block_rows: int = 1024) -> DataFrame:
    """One row per input row: ``document`` (the row as a struct), ``id``,
    ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct ``words``-word shingles
    share at least ``percent`` percent of their union. ``component_id`` is the
    smallest id reachable over links; that row is kept (of rows repeating the
    id, one). Null and empty texts, and texts of white space, have no shingles
    and are linked with nothing. Null ids come after all others.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).cast("bigint").alias("id"),
                       F.monotonically_increasing_id().alias("row"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    document = rows.schema["document"].dataType.simpleString()
    table = stored(rows.mapInArrow(signed(words), f"document {document}, id bigint, row bigint, shingles bigint, "
                                   "content binary, bands array<bigint>, signature binary"), "signatures")
    content = F.coalesce("content", F.col("row").cast("string").cast("binary"))
    ordered = F.struct(F.coalesce("id", F.lit(LAST)).alias("order"), "row", "id")
    classes = stored(table.groupBy(content.alias("content")).agg(F.min(ordered).alias("first")), "classes")

    leaders = marked_rows(table.where("shingles > 0"), classes.select(F.col("first.row").alias("row")))
    fewest = fewest_matches(percent / 100, miss)
    near = suspects(leaders, fewest, block_rows).withColumnRenamed("node", "row").join(table.select("row", "shingles"), "row")
    sizes = near.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / block_rows, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = stored(near.join(sizes, "component").select(
        "row", "component", "blocks", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int").alias("block")), "suspects")
    # Groups of suspects grow with the corpus, so this join shuffles at every size, but only the texts of suspects.
    pairs = marked_rows(table, dealt).join(dealt.hint("merge"), "row").select(
        "component", "row", "block", F.col("document")[text_col].cast("string").alias("text"), "signature",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    links = pairs.groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
                          ).applyInPandas(confirmed_links(words, percent, fewest), "a bigint, b bigint")

    groups = connected_components(links)
    grouped = classes.join(groups, F.col("first.row") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "first.row"))
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    kept = grouped.join(least, "component").select("content", "least")
    return table.withColumn("content", content).join(kept, "content").select(
        "document", "id", F.col("shingles").alias("n_shingles"), F.col("least.id").alias("component_id"),
        (F.col("row") == F.col("least.row")).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The input's rows and columns, with one row of each group of near duplicates."""
    return near_duplicates(docs, **options).where("kept").select("document.*")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree by 85 percent or more."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
