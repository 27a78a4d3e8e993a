"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Among all mixes whose sources reach their token targets, entropy balancing
takes the one whose document rates stay closest to one. These rates are
exponential tilts ``exp(multiplier * size)``, up to the most that a document may
be repeated, and the multipliers solve the convex dual. Every Newton step sums
tilted sizes over the documents, counted by size beforehand, for all sources at
once; a bracket around each multiplier guards the step.

Rates are rounded into whole copies: every document gets the whole part, and
one more copy goes to the documents whose content hash, less the rest of their
rate, lies below a cut chosen so that their sizes add up to what is missing. The
cut is found in two histogram passes, so no source is ever sorted or gathered in
one task. What is still missing then is filled with the single documents that
come closest to it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.store import read_table, stored
from ratelens.operators.position import with_position

HASH_BUCKETS = 4096
NEWTON_STEPS = 60  # bisection alone would be done by then
BALANCED = 1e-6  # relative distance to the target at which a source is left alone


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source its size and target; expects columns ``source`` and ``size``.

    The targets share the total by weight and stop at ``most`` times the
    source's size. The level ``c`` with ``sum(min(most * size, c * weight)) =
    total`` is found by Newton's method; each step sums over the sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    ranked = stored(with_position(totals, [F.col("source").asc_nulls_last()]).select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     ((F.col("position") - 1) % len(weights) + 1).cast("int")).alias("weight")), "source-weights")
    level, limit = 0.0, F.col("source_size") * most
    while True:
        full = F.col("weight") * level > limit
        rest, weight = ranked.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                  F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or rest / weight <= level * (1 + 1e-12):
            break
        level = rest / weight
    return ranked.withColumn("target", F.least(limit, F.col("weight") * level))


def tilted_rate(size: str, most: float) -> Column:
    return F.least(F.lit(most), F.exp(F.col("multiplier") * F.col(size) / F.col("unit")))


def balanced_sources(targets: DataFrame, sizes: DataFrame, most: float) -> DataFrame:
    """Add ``unit`` (the mean size) and the ``multiplier`` that makes the tilted sizes add up to the target.

    Newton's method on ``ln(sum(size * rate)) = ln(target)``. The smallest
    document gives the first bracket: beyond it, all rates are too high or low.
    """
    by_size = stored(sizes.where("size > 0").groupBy("source", "own").agg(F.sum("size").cast("double").alias("sum")), "size-counts")
    units = by_size.groupBy("source").agg((F.sum("sum") / F.sum(F.col("sum") / F.col("own"))).alias("unit"),
                                          F.min("own").alias("least"))
    share = F.ln(F.col("target") / F.col("source_size"))
    found = same_source(targets, units).select(
        *targets.columns, "unit", F.lit(0.0).alias("multiplier"), F.lit(False).alias("done"),
        (F.least(share, F.lit(0.0)) * F.col("unit") / F.col("least")).alias("low"),
        (F.lit(math.log(most)) * F.col("unit") / F.col("least")).alias("high"))
    for _ in range(NEWTON_STEPS):
        found = stored(found, "multipliers")
        if found.where("not done").isEmpty():
            break
        rate = tilted_rate("own", most)
        sums = same_source(by_size, found.select("source", "unit", "multiplier")).groupBy("source").agg(
            F.sum(F.col("sum") * rate).alias("reached"),
            F.sum(F.when(rate < most, F.col("sum") * rate * F.col("own") / F.col("unit"))).alias("slope"))
        over = F.col("reached") > F.col("target")
        step = F.col("multiplier") - F.ln(F.col("reached") / F.col("target")) * F.col("reached") / F.col("slope")
        done = F.abs(F.col("reached") / F.col("target") - 1) < BALANCED
        found = (same_source(found, sums)
                 .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("multiplier")))
                 .withColumn("high", F.when(over, F.col("multiplier")).otherwise(F.col("high")))
                 .withColumn("done", done)
                 .withColumn("multiplier", F.when(F.col("done"), F.col("multiplier"))
                             .when((step > F.col("low")) & (step < F.col("high")), F.round(step, 12))
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .select(*found.columns))
    return same_source(targets, found.select("source", "unit", "multiplier"), "left")


def same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def turn(rate: Column) -> Column:
    """Places documents between -1 and 1: the larger the rest of the rate, the sooner one gets another copy."""
    return F.pmod("hash", F.lit(2 ** 30)) / 2 ** 30 - (rate - F.floor(rate))


def turn_bucket() -> Column:
    return F.floor((F.col("turn") + 1) * (HASH_BUCKETS // 2))


def extra_copies(sizes: DataFrame, rates: DataFrame, most: float, fill_passes: int) -> DataFrame:
    """Per source the turn up to which documents get one more copy, and single hashes besides."""
    rate = F.coalesce(tilted_rate("own", most), F.lit(1.0))
    tilted = stored(same_source(sizes, rates).select("source", "hash", "size", F.floor(rate).alias("whole"), turn(rate).alias("turn")),
                    "tilted-sizes")
    taken = tilted.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("whole"))
    wanted = same_source(rates, taken).select("source", (F.col("target") - F.col("whole")).alias("wanted"))
    open_ = tilted.where((F.col("whole") + 1 <= most) & (F.col("size") > 0)).withColumn("bucket", turn_bucket())
    by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = open_.groupBy("source", "bucket").agg(F.sum("size").alias("sum"))
    upto = same_source(sums.withColumn("upto", F.sum("sum").over(by_bucket)), wanted)
    crossing = stored(upto.groupBy("source").agg(
        F.coalesce(F.min(F.when(F.col("upto") > F.col("wanted"), F.col("bucket"))), F.lit(HASH_BUCKETS + 1)).alias("cut_bucket"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))), F.lit(0)).alias("before"),
        F.first("wanted").alias("wanted")), "mix-crossings")
    by_turn = Window.partitionBy("source").orderBy("turn", "hash").rowsBetween(Window.unboundedPreceding, 0)
    inside = (same_source(open_, crossing).where("bucket = cut_bucket")
              .withColumn("upto", F.col("before") + F.sum("size").over(by_turn)).where("upto <= wanted")
              .groupBy("source").agg(F.max(F.struct("turn", "hash")).alias("cut"), F.max("upto").alias("reached")))
    cuts = stored(same_source(crossing, inside, "left").select(
        "source", "cut_bucket", "cut", (F.col("wanted") - F.coalesce("reached", "before")).alias("missing"),
        F.array().cast("array<bigint>").alias("singles")), "mix-cuts")
    left = same_source(open_.drop("bucket"), cuts).where(~below_cut())
    for _ in range(fill_passes):
        best = (same_source(left.select("source", "hash", "size"), cuts)
                .where((F.col("size") < 2 * F.col("missing")) & ~F.array_contains("singles", F.col("hash")))
                .groupBy("source").agg(F.min(F.struct(F.abs(F.col("missing") - F.col("size")), "size", "hash")).alias("best")))
        cuts = stored(same_source(cuts, best, "left").select(
            "source", "cut_bucket", "cut", (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
            F.when(F.col("best").isNull(), F.col("singles"))
            .otherwise(F.array_append("singles", F.col("best.hash"))).alias("singles")), "mix-cuts")
    return cuts.drop("missing")


def below_cut() -> Column:
    inside = (turn_bucket() == F.col("cut_bucket")) & (F.struct("turn", "hash") <= F.col("cut"))
    return (F.coalesce(turn_bucket() < F.col("cut_bucket"), F.lit(False)) | F.coalesce(inside, F.lit(False))
            | F.coalesce(F.array_contains("singles", F.col("hash")), F.lit(False)))


def mixed_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  fill_passes: int = 5) -> DataFrame:
    """One row per input row: ``document`` (the row as a struct), ``id``,
    ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``.

    Sources in code-point order, null last, take the weights in turn. Null and
    empty texts have size 0 and are taken once.
    Rows equal in id and text are taken alike, so a repeated run gives the same
    mix. No document is taken more than ``most`` times.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), F.xxhash64(id_col, text_col).alias("hash"))
    sizes = stored(rows.groupBy("source", "hash").agg(
        F.sum("size").alias("size"), F.max("size").alias("own")), "document-sizes")
    rates = stored(balanced_sources(source_targets(sizes, weights, most), sizes, most), "source-rates")
    chosen = same_source(rates, extra_copies(sizes, rates, most, fill_passes), "left")
    rate = F.coalesce(tilted_rate("size", most), F.lit(1.0))
    tilted = same_source(rows, chosen).withColumn("rate", rate).withColumn("turn", turn(F.col("rate")))
    more = (F.floor("rate") + 1 <= most) & below_cut()
    return tilted.select(
        "document", "id", "size", F.col("source_size").cast("bigint").alias("source_size"), "target", "rate",
        F.when(F.col("size") == 0, 1).otherwise(F.floor("rate") + more.cast("int")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The input's rows and columns, each row repeated as often as the mix takes it."""
    return (mixed_sources(docs, **options).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("document.*"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, its source's target and the words the mix takes from it."""
    mix = mixed_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")
