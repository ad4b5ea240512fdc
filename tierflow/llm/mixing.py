"""Mix the sources of a corpus to target weights by repeating or thinning documents.

The words of each source are counted, and its share of the mix divided by that
count is its repetition rate. A document is taken floor(rate) times, and once
more with the remaining fraction as probability, decided by a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, stored, with_running_sums
from tierflow.llm.words import n_words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 32


def _chance(doc_id: Column, seed: Column) -> Column:
    """A number from 0 to 1 that depends only on the document and the seed."""
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    return (F.floor(rate) + (_chance(doc_id, seed) < rate - F.floor(rate)).cast("long")).cast("long")


def repetition_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. The sources in code-point
    order, null last, take the weights in turn and share the size of the whole
    corpus. No target exceeds ``max_repeats`` times its source; what is cut off
    goes to the others by weight. A source without words has target 0. Of
    ``SEEDS`` seeds for the hash, each source gets the one whose documents come
    nearest to its target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = with_running_sums(sources, order, {"rank": F.lit(1)})
    turn = F.pmod("rank", F.lit(len(weights))).cast("int")
    weighed = ranked.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("weight")
    ).withColumn("limit", F.col("source_size") * max_repeats)

    # A source is at its limit if the level (target per weight) exceeds its limit per weight. By
    # ascending limit per weight, the level is found where the rest can take what is left.
    order = [F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    filled = with_running_sums(weighed, order, {"full": F.col("limit"), "full_weight": F.col("weight")})
    whole = filled.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    level = (F.lit(whole["size"] or 0) - F.col("full")) / (F.lit(whole["weight"] or 1.0) - F.col("full_weight"))
    fits = level * F.col("weight") <= F.col("limit")
    level = filled.agg(F.min_by(F.when(fits, level), F.when(fits, F.struct(*order)))).first()[0] or 0.0
    target = F.least(F.lit(level) * F.col("weight"), F.col("limit").cast("double"))
    rated = filled.select(
        "source", "source_size", target.alias("target"), F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate")
    )

    taken = with_source(sizes, rated).groupBy("source").agg(
        *(F.sum(F.col("size") * _copies(F.col("doc_id"), F.col("rate"), F.lit(k))).alias(f"taken_{k}") for k in range(SEEDS)),
        F.first("target").alias("wanted"),
    )
    misses = F.array(*(F.abs(F.col(f"taken_{k}") - F.col("wanted")) for k in range(SEEDS)))
    seeds = taken.select("source", (F.array_position(misses, F.array_min(misses)) - 1).cast("int").alias("seed"))
    return stored(with_source(rated, seeds), "repetition-rates")


def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join rows to a table with one row per source; null is a source too."""
    renamed = per_source.withColumnRenamed("source", "_source")
    return rows.join(renamed, rows["source"].eqNullSafe(renamed["_source"])).drop("_source")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Sizes are words. Texts that are null or have no words have size 0; they are
    taken like others of their source. An empty corpus gives an empty mix.
    """
    rates = repetition_rates(_sizes(docs), weights, max_repeats).select(
        F.col("source").alias("_source"), F.col("rate").alias("_rate"), F.col("seed").alias("_seed")
    )
    copies = _copies(F.col("doc_id"), F.col("_rate"), F.col("_seed"))
    taken = docs.join(rates, docs["source"].eqNullSafe(rates["_source"])).withColumn("_copies", copies)
    repeated = taken.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of the sources takes."""
    sizes = _sizes(documents(spark, tables_dir))
    taken = F.col("size") * _copies(F.col("doc_id"), F.col("rate"), F.col("seed"))
    return with_source(sizes, repetition_rates(sizes)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "rate"
    )
