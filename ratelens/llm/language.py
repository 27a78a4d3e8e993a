"""Language of documents and pages from several kinds of evidence.

Bayes' rule fuses, for each text and language:

- the likelihood of the text's byte trigrams, tempered because neighbouring
  trigrams are not independent;
- the language that the markup declares, by how often texts of each language
  declare it;
- the address: a prior per host, smoothed by that of its suffix (the last part
  of its name), smoothed by that of all rows.

Trigram counts come from texts of known language. Declarations and priors come
from counting, over all rows, what the text alone says. A row's own count is
taken out of its host's prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.byte_hashes import LOWER
from ratelens.llm.store import read_table, stored

BUCKETS = 1 << 14
SMOOTHING = 5.0
FULL_WEIGHT = 60.0  # the text counts as so many independent trigrams at most


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, and where each text's begin (with the total at the end)."""
    buffer = LOWER[np.frombuffer(b"".join(text + b"  " for text in texts), np.uint8)].astype(np.uint32)
    codes = ((buffer[:-2] * 65599 + buffer[1:-1]) * 65599 + buffer[2:]) * np.uint32(2654435761) >> np.uint32(18)
    return codes, np.minimum(np.cumsum([0, *(len(text) + 2 for text in texts)]), len(codes))


def trigram_model(known: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram in each, from rows of known language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            texts = batch.column("text").cast(pa.binary())
            for start in range(0, batch.num_rows, 500):
                codes, bounds = trigrams([text.as_py() for text in texts[start:start + 500]])
                for lang, a, b in zip(langs[start:start + 500], bounds[:-1], bounds[1:]):
                    if lang not in counts:
                        counts[lang] = np.zeros(BUCKETS, np.int64)
                    counts[lang] += np.bincount(codes[a:b], minlength=BUCKETS)
        for lang, count in counts.items():
            seen = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen, pa.int32()),
                                              pa.array(count[seen])], names=["lang", "code", "n"])

    rows = known.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(run, "lang string, code int, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["code"]] += counts["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_likelihoods(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``likelihood``, an array with a log likelihood per language."""
    names = [name for name in rows.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                codes, bounds = trigrams([text.as_py() for text in part.column("text").cast(pa.binary())])
                sums = np.stack([np.r_[0, np.cumsum(row[codes], dtype=np.float64)] for row in model], axis=1)
                count = np.diff(bounds)[:, None]
                likelihood = (sums[bounds[1:]] - sums[bounds[:-1]]) * np.minimum(1, FULL_WEIGHT / np.maximum(count, 1))
                likelihood[np.array([len(text.as_py().strip()) == 0 for text in part.column("text")])] = 0
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names),
                                                  pa.array(likelihood.tolist(), pa.list_(pa.float64()))],
                                                 names=[*names, "likelihood"])

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name != "text")
    return rows.mapInArrow(run, f"{schema}, likelihood array<double>")


def counts_by(rows: DataFrame, languages: int, *keys: str) -> DataFrame:
    """Rows per key and language (by text alone), as one array per key."""
    return rows.groupBy(*keys).agg(F.array(*[F.count_if(F.col("by_text") == i).cast("double")
                                             for i in range(languages)]).alias("counts"))


def smoothed(counts: Column, prior: Column) -> Column:
    """Shares of an array of counts, drawn towards ``prior`` as if by ``SMOOTHING`` more rows."""
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda total, n: total + n)
    return F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / total)


def identified(rows: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """One row per input row: ``row`` (its columns but ``text``, unchanged, as a struct), ``lang`` and ``probability``.

    Rows have ``text``, ``declared`` and ``host``, each of which may be null, and
    any other columns. A row without text is decided by the other evidence, and
    by the share of each language if there is none. Equally likely languages go
    to the first in alphabetical order. Without a row of known language every
    ``lang`` is null; an empty table gives no rows.
    """
    own_columns = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name != "text"]).alias("row")
    if not languages:
        return rows.select(own_columns, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    count = len(languages)
    scored = text_likelihoods(rows.select(own_columns, F.coalesce("text", F.lit("")).alias("text"), F.lower("host").alias("host"),
                                          F.lower("declared").alias("declared")), model)
    scored = stored(scored.withColumn("by_text", F.array_position("likelihood", F.array_max("likelihood")).cast("int") - 1)
                    .withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)), "text-likelihoods")
    even = F.array(*[F.lit(1.0 / count)] * count)
    overall = counts_by(scored, count).first()
    shares = (np.array(overall["counts"]) + SMOOTHING / count) / (sum(overall["counts"]) + SMOOTHING)
    share = F.array(*[F.lit(float(p)) for p in shares])

    declared = counts_by(scored.where("declared is not null"), count, "declared").select(
        "declared", F.zip_with(smoothed(F.col("counts"), even), share, lambda p, q: F.log(p) - F.log(q)).alias("says"))
    suffixes = counts_by(scored.where("suffix is not null"), count, "suffix").select(
        "suffix", smoothed(F.col("counts"), share).alias("suffix_share"))
    hosts = counts_by(scored.where("host is not null"), count, "host").withColumnRenamed("counts", "host_counts")

    own = F.transform(F.array(*[F.lit(i) for i in range(count)]), lambda i: (i == F.col("by_text")).cast("double"))
    others = F.zip_with("host_counts", own, lambda n, mine: F.greatest(n - mine, F.lit(0.0)))
    prior = F.coalesce(smoothed(others, F.col("suffix_share")), share)
    evidence = F.zip_with(F.zip_with("likelihood", prior, lambda a, p: a + F.log(p)),
                          F.coalesce("says", F.array(*[F.lit(0.0)] * count)), lambda a, b: a + b)
    joined = scored.join(hosts, "host", "left").join(suffixes, "suffix", "left").join(declared, "declared", "left")
    best = F.array_max("evidence")
    return joined.withColumn("evidence", evidence).select(
        "row",
        F.element_at(F.array(*[F.lit(lang) for lang in languages]), F.array_position("evidence", best).cast("int")).alias("lang"),
        (1 / F.aggregate("evidence", F.lit(0.0), lambda total, x: total + F.exp(x - best))).alias("probability"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language and host of web pages."""
    markup = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return pages.select(
        F.lit(None).cast("bigint").alias("doc_id"), "page_id",
        F.regexp_replace("html", markup, " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")).alias("host"))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and every page (one of ``doc_id`` and ``page_id`` is set)."""
    documents = read_table(spark, tables_dir, "documents")
    languages, model = trigram_model(documents)
    texts = documents.select("doc_id", F.lit(None).cast("bigint").alias("page_id"), "text",
                             F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))
    found = identified(texts.unionByName(page_evidence(read_table(spark, tables_dir, "pages"))), languages, model)
    return found.select("row.*", "lang", "probability")
