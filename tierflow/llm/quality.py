"""Quality rules: fixed limits, then robust outliers among documents of one language and source.

For each language and source, the minimum covariance determinant method
estimates the usual mean and covariance of five text statistics from the three
quarters of the documents that lie closest together. The search for these runs
from several starts and goes on from the one with the smallest determinant. Documents whose
Mahalanobis distance from it is extreme are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers, stored
from tierflow.llm.words import windows, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_GROUP = 100
CORE = 0.75
# Starts of the search per group: the median, and small subsets picked by a hash of the id.
STARTS = 5
SUBSET = 12
FIRST_STEPS = 2
STEPS = 4
# Squared distance that one in 70,000 normal rows with five values exceeds.
MAX_DISTANCE = 30.0
# Variance of five normal values over that of the three quarters of rows next to the centre.
_CORE_SCALE = 1.41
# Standard deviations below which a statistic counts as constant, in the order of _transformed.
# Where usual texts repeat nothing, a fifth of the lines or words repeated, or less of both, is extreme.
_LEAST_SPREAD = (0.5, 0.1, 0.05, 0.08, 0.08)
_SIZE = len(_LEAST_SPREAD)

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_CHAR = np.ones(256, dtype=bool)
_WORD_CHAR[[9, 10, 11, 12, 13, 32]] = False
_WORD_CHAR[128:192] = False  # these continue a character
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def text_statistics(text: str | None) -> tuple[int, ...]:
    """``_STATISTICS`` of a text: words, characters in words, symbols, lines equal to
    an earlier one, words in repeated three-word runs, and lines with a word."""
    data = (text or "").encode()
    codes = np.frombuffer(data, dtype=np.uint8)
    words = word_hashes(data, ignore_case=False)
    runs = windows(words, 3)
    _, number, counts = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 2, dtype=bool)
    again = np.flatnonzero(counts[number] > 1)
    for i in range(3):
        covered[again + i] = True
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(words), int(_WORD_CHAR[codes].sum()), int(_SYMBOL[codes].sum()), len(lines) - len(set(lines)), int(covered.sum()), len(lines)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the statistics of each text; null counts as empty."""
    prepare_workers(docs.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_statistics(text) for text in batch.column("text").to_pylist()], dtype=np.int64).reshape(-1, len(_STATISTICS))
            keys = ["doc_id", "lang", "source"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), *map(pa.array, found.T)], [*keys, *_STATISTICS])

    rows = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    kinds = "".join(f", {name} long" for name in _STATISTICS)
    return rows.mapInArrow(measured, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, source string{kinds}")


def _transformed() -> list[Column]:
    """Five statistics on scales where usual texts are spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(words),
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from the mean m0.. with the inverse covariance v00.."""
    apart = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(_SIZE)]
    return sum((F.col(f"v{i}{j}") * apart[i] * apart[j] * (1 if i == j else 2) for i in range(_SIZE) for j in range(i, _SIZE)), F.lit(0.0))


def _with_group(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    names = [f"_{name}" for name in ("lang", "source")]
    renamed = estimates.withColumnsRenamed({"lang": names[0], "source": names[1]})
    same = rows["lang"].eqNullSafe(renamed["_lang"]) & rows["source"].eqNullSafe(renamed["_source"])
    if "start" in rows.columns and "start" in estimates.columns:
        renamed = renamed.withColumnRenamed("start", "_start")
        same &= rows["start"] == renamed["_start"]
    return rows.join(renamed, same).drop(*names, "_start")


def _estimates(rows: DataFrame, name: str) -> DataFrame:
    """Mean, inverse covariance and logarithm of the determinant for each group and start in ``rows``.

    Only in directions in which the rows spread less than ``_LEAST_SPREAD`` is
    that used instead.
    """
    pairs = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
    sums = rows.groupBy("lang", "source", "start").agg(
        F.lit(0.0).alias("determinant"),
        *(F.avg(f"x{i}").alias(f"m{i}") for i in range(_SIZE)),
        *(F.covar_pop(f"x{i}", f"x{j}").alias(f"v{i}{j}") for i, j in pairs),
    )

    def inverted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            spread = np.zeros((len(part), _SIZE, _SIZE))
            for i, j in pairs:
                spread[:, i, j] = spread[:, j, i] = part[f"v{i}{j}"] * _CORE_SCALE
            least = np.outer(_LEAST_SPREAD, _LEAST_SPREAD)
            sizes, axes = np.linalg.eigh(spread / least)
            inverse = (axes / np.maximum(sizes, 1)[:, None, :]) @ axes.transpose(0, 2, 1) / least
            yield part.assign(determinant=np.log(np.maximum(sizes, 1)).sum(axis=1), **{f"v{i}{j}": inverse[:, i, j] for i, j in pairs})

    return stored(sums.mapInPandas(inverted, sums.schema), name)


def outlier_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance within language and source.

    Groups of fewer than ``MIN_GROUP`` rows are taken together as one. If that is
    too small as well, its distances are 0.
    """
    rows = rows.withColumns({f"x{i}": x for i, x in enumerate(_transformed())})
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < MIN_GROUP
    grouped = _with_group(rows, sizes).withColumns({
        "real_lang": F.col("lang"), "real_source": F.col("source"),
        **{c: F.when(small, "small").otherwise(F.coalesce(F.concat(F.lit("="), c), F.lit("null"))) for c in ("lang", "source")},
    }).drop("n")
    grouped = stored(grouped, "grouped-statistics")

    middle = grouped.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        F.lit(0).alias("start"),
        F.lit(0.0).alias("determinant"),
        *(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(_SIZE)),
        *(F.lit(0.0 if i != j else _LEAST_SPREAD[i] ** -2).alias(f"v{i}{j}") for i in range(_SIZE) for j in range(i, _SIZE)),
    )
    middle = stored(middle, "middles")
    sizes = middle.select("lang", "source", "n")
    chosen = F.filter(F.sequence(F.lit(1), F.lit(STARTS - 1)), lambda s: F.pmod(F.xxhash64("doc_id", s), F.lit(1 << 30)) * F.col("n") < SUBSET << 30)
    subsets = _with_group(grouped, sizes).withColumn("start", F.explode(chosen))
    estimates = middle.drop("n").unionByName(_estimates(subsets, "subset-estimates"))

    # Repeat: keep the nearest rows, estimate anew.
    for step in range(STEPS):
        if step == FIRST_STEPS:
            best = F.min_by(F.struct(*estimates.columns), F.struct(F.round("determinant", 6), "start"))
            estimates = estimates.groupBy("lang", "source").agg(best.alias("best")).select("best.*")
        near = _with_group(grouped, estimates).withColumn("d", _distance()).select("lang", "source", "start", *(f"x{i}" for i in range(_SIZE)), "d")
        limits = near.groupBy("lang", "source", "start").agg(F.percentile_approx("d", CORE).alias("limit"))
        estimates = _estimates(_with_group(near, limits).where("d <= limit"), "core-estimates")
    found = _with_group(_with_group(grouped, estimates), sizes)
    return found.withColumn("distance", F.when(F.col("n") >= MIN_GROUP, _distance()).otherwise(0.0)).select(
        "doc_id", F.col("real_lang").alias("lang"), F.col("real_source").alias("source"), *_STATISTICS, "distance"
    )


def rated(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed``, ``distance`` and ``kept``.

    Documents fail with fewer than ``MIN_WORDS`` words or mostly repeated ones;
    of the rest, outliers are rejected. Null and empty texts fail. A null
    language or source is a group like others.
    """
    rows = with_statistics(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    measured = stored(rows, "text-statistics").withColumn("base_failed", failed)
    usual = outlier_distances(measured.where("not base_failed")).withColumn("base_failed", F.lit(False))
    rest = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return usual.unionByName(rest).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate all documents by fixed limits and by their distance from what is usual."""
    return rated(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
