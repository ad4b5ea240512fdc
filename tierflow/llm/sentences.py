"""Remove passages that repeat across a corpus, as runs of consecutive sentences.

For every sentence, the shortest runs of at least ``MIN_SENTENCES`` sentences and
``MIN_WORDS`` words that begin and that end with it are hashed. Of equal runs in
the whole corpus the first stays, by document id and place; sentences that any
other one covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers, stored
from tierflow.llm.words import run_hashes, words

MIN_SENTENCES = 2
MIN_WORDS = 20
LONGEST = 25
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?")] = True


def _breaks(hashes: np.ndarray) -> np.ndarray:
    """The word with the least hash of every ``LONGEST`` successive ones, the first of equals.

    Whether a word is among them depends on its neighbours alone, so equal
    passages are cut alike wherever they stand.
    """
    low = np.uint64((1 << 32) - 1)
    least, width = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
    while width < LONGEST:
        step = min(width, LONGEST - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & low).astype(np.int64)


def sentences(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first byte and end of each word, and the first word of each sentence.

    A sentence ends with a word that ends in a full stop, exclamation or question
    mark and at a line break. Those of more than ``LONGEST`` words are cut into
    shorter ones by their content. Upper and lower case of A-Z are the same.
    """
    hashes, starts, ends = words(data)
    if not len(hashes):
        return hashes, starts, ends, starts
    codes = np.frombuffer(data, dtype=np.uint8)
    breaks = np.searchsorted(np.flatnonzero(codes == 10), starts)
    opens = np.ones(len(hashes), dtype=bool)
    opens[1:] = _STOP[codes[ends[:-1] - 1]] | (breaks[1:] > breaks[:-1])
    firsts = np.flatnonzero(opens)
    long = np.diff(firsts, append=len(hashes)) > LONGEST
    if long.any():
        breaks = _breaks(hashes)
        opens[breaks[long[np.searchsorted(firsts, breaks, side="right") - 1]]] = True
        firsts = np.flatnonzero(opens)
    return hashes, starts, ends, firsts


def sentence_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and last sentence of every run in a text."""
    hashes, _, _, firsts = sentences(data)
    ends = np.append(firsts[1:], len(hashes))
    n, place = len(firsts), np.arange(len(firsts))
    last = np.maximum(np.searchsorted(ends, firsts + MIN_WORDS), place + MIN_SENTENCES - 1)
    first = np.minimum(np.searchsorted(firsts, ends - MIN_WORDS, side="right") - 1, place - MIN_SENTENCES + 1)
    onward, back = last < n, first >= 0
    runs = np.unique(np.concatenate([place[onward] * n + last[onward], first[back] * n + place[back]]))
    first, last = runs // max(n, 1), runs % max(n, 1)
    return run_hashes(hashes, firsts[first], ends[last]), first, last


def without_sentences(text: str | None, runs: list[dict] | None) -> tuple[str | None, int, list[dict]]:
    """The text without the sentences of ``runs``, its number of sentences, and the removed places.

    Places are character positions. White space after a removed sentence goes with it.
    """
    if text is None:
        return None, 0, []
    data = text.encode()
    _, starts, _, firsts = sentences(data)
    if not runs:
        return text, len(firsts), []
    drop = np.zeros(len(firsts) + 1, dtype=np.int64)
    np.add.at(drop, [run["first"] for run in runs], 1)
    np.add.at(drop, [run["last"] + 1 for run in runs], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(drop) > 0, prepend=False))
    places = np.append(starts[firsts], len(data))[edges].reshape(-1, 2).tolist()
    kept, removed, at, chars = [], [], 0, 0
    for start, end in places:
        before, gone = data[at:start].decode(), data[start:end].decode()
        kept.append(before)
        chars += len(before)
        removed.append({"start": chars, "end": chars + len(gone)})
        chars, at = chars + len(gone), end
    return "".join([*kept, data[at:].decode()]), len(firsts), removed


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_sentences`` before and the ``removed`` places.

    A null text stays null, a text without repeated runs stays as it is. A
    passage that is repeated within one document counts as well. Rows that share
    an id are cleaned alike.
    """
    prepare_workers(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sentence_runs((text or "").encode()) for text in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            run, first, last = (np.concatenate([x[i] for x in found]) for i in range(3))
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(run.view(np.int64)), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run", "first", "last"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [without_sentences(*row) for row in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())]
            places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array([x[i] for x in found], k) for i, k in enumerate((pa.string(), pa.int64(), places))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "text", "n_sentences", "removed"])

    texts = docs.select("doc_id", "text")
    runs = stored(texts.mapInArrow(hashed, f"doc_id {kind}, run long, first int, last int"), "sentence-runs")
    repeated = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("original"))
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated-runs")
    again = runs.join(repeated, "run").where(F.struct("doc_id", "first") != F.col("original"))
    by_document = stored(again.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "runs-by-document")
    return texts.join(by_document, "doc_id", "left").mapInArrow(
        cleaned, f"doc_id {kind}, text string, n_sentences long, removed array<struct<start: bigint, end: bigint>>"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already has."""
    cleaned = without_repeated_passages(documents(spark, tables_dir))
    return cleaned.withColumn("changed", F.size("removed") > 0)
