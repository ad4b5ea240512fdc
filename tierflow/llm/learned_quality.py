"""Quality of texts, learnt from good examples and the unlabelled rest of the corpus.

Positive-unlabelled learning needs no bad examples. All documents together are a
mixture of good and bad ones, in which good ones have a known share, the class
prior. What good examples contribute can therefore be taken out of the loss over
all documents, which leaves the loss on bad ones. That rest is kept from falling
below zero, where a model would only fit noise.

With the squared loss all of this follows from averages of products of text
statistics. One pass over the corpus collects them, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers, products, stored
from tierflow.llm.words import words

_SPACE, _MARK, _DIGIT, _CAPITAL, _INNER = (np.zeros(256, dtype=bool) for _ in range(5))
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK[33:127] = True
_MARK[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_DIGIT[48:58] = True
_CAPITAL[65:91] = True
_INNER[128:192] = True  # these continue a character
N_STATISTICS = 13
_SIZE = 1 + 2 * N_STATISTICS
_RIDGE = 1e-4


def statistics(text: str | None) -> list[float]:
    """``N_STATISTICS`` bounded numbers that describe how a text is written; all 0 without words."""
    data = (text or "").encode()
    codes = np.frombuffer(data, dtype=np.uint8)
    hashes, starts, ends = words(data)
    n = len(hashes)
    if not n:
        return [0.0] * N_STATISTICS
    characters = np.concatenate([[0], np.cumsum(~_INNER[codes])])
    lengths = characters[ends] - characters[starts]
    total, mean = lengths.sum(), lengths.mean()
    _, counts = np.unique(hashes, return_counts=True)
    lines = data.split(b"\n")
    share = lambda signs: float(np.sqrt(np.count_nonzero(signs[codes]) / total))
    return [
        min(float(np.log1p(n)), 12.0),
        min(float(np.log(mean)), 4.0),
        min(float(lengths.std() / mean), 2.0),
        float((lengths <= 3).mean()),
        float((lengths == 1).mean()),
        share(_MARK),
        share(_DIGIT),
        share(_CAPITAL),
        len(counts) / n,
        float(counts[counts > 1].sum() / n),
        float(np.sort(counts)[-10:].sum() / n),
        len(set(lines)) / len(lines),
        float(np.sqrt(_MARK[codes[ends - 1]].mean())),
    ]


def _values(found: np.ndarray) -> np.ndarray:
    """A constant, the statistics and their squares."""
    return np.hstack([np.ones((len(found), 1)), found, found**2])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of each text; null counts as empty."""
    prepare_workers(docs.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, statistics array<double>")


def _lines(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the values of a text; without any, every score is one half."""

    weights: np.ndarray | None

    def score(self, found: np.ndarray) -> np.ndarray:
        """Scores between 0 (bad) and 1 (good) for lines of statistics."""
        if self.weights is None:
            return np.full(len(found), 0.5)
        return 1 / (1 + np.exp(np.clip(-4 * (_values(found) @ self.weights), -50, 50)))


def least_risk(good: np.ndarray, every: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the least non-negative unbiased risk under the squared loss.

    ``good`` and ``every`` hold the average products of the values of good and of
    all documents; the first value is constant. The risk is the loss on good ones plus the
    rest of the loss on all, or 0 if that rest is negative. Where the minimum would
    make it negative, it lies at some weight below 1 for the rest, at which the rest is 0.
    """
    scale = np.sqrt(np.maximum(np.diag(every) - every[0] ** 2, 1e-12))
    scale[0] = 1
    shift = np.diag(1 / scale)  # values less their mean, in standard deviations
    shift[1:, 0] = -every[0, 1:] / scale[1:]
    good, every = shift @ good @ shift.T, shift @ every @ shift.T

    def solved(weight: float) -> np.ndarray:
        left = prior * (1 - weight) * good + weight * every + _RIDGE * np.eye(len(every))
        return np.linalg.solve(left, prior * (1 + weight) * good[0] - weight * every[0])

    def rest(w: np.ndarray) -> float:
        loss = lambda m: w @ m @ w + 2 * w @ m[0] + 1
        return loss(every) - prior * loss(good)

    low, high = 0.0, 1.0
    if rest(solved(high)) < 0:
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if rest(solved(middle)) < 0 else (middle, high)
    return shift.T @ solved(high)


def learn_quality(measured: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel:
    """A model from the ``statistics`` of all documents and the ids of good ones.

    ``labels`` has ``doc_id`` and ``quality``. Rows with 1 are the good examples;
    a document that has both labels is none. The others only serve to estimate
    ``prior``, the share of good documents, if it isn't given. Without a good
    example nothing is learnt.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    known = stored(known, "quality-labels")
    if prior is None:
        prior = known.agg(F.avg(F.col("good").cast("int"))).first()[0]
    marked = measured.join(known.where("good"), "doc_id", "left").select("statistics", F.coalesce("good", F.lit(False)).alias("good"))

    def values(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        found = _values(_lines(batch.column("statistics")))
        yield "all", found
        yield "good", found[batch.column("good").to_numpy(zero_copy_only=False)]

    sums = products(marked, values, _SIZE)
    if not sums or not sums["good"][0, 0]:
        return QualityModel(None)
    return QualityModel(least_risk(*(sums[name] / sums[name][0, 0] for name in ("good", "all")), prior))


def scored(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of measured documents."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_lines(batch.column("statistics"))))], ["doc_id", "score"])

    return measured.mapInArrow(rows, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model that has seen the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    measured = stored(with_statistics(documents(spark, tables_dir)), "writing-statistics")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(measured, labels.where(~held_out))
    return scored(measured, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
