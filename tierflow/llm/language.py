"""Language of whole texts by rank-order profiles of letter n-grams.

A profile lists the most frequent one- to three-letter runs of a language by
rank. A text is given the language whose ranks are least out of place compared
with the ranks of the text's own most frequent runs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers

PROFILE = 400
DOCUMENTS_PER_LANGUAGE = 5000
UNKNOWN = "und"
MIN_SCORE = 0.1
_GRAMS = 64 + 64**2 + 64**3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A number below 64 for every character: 0 for what is no letter or mark.

    a-z have numbers of their own. The letters of other alphabets share the rest
    in code-point order, so that neighbours in an alphabet differ.
    """
    table = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            small = ord(char.lower()[0])
            table[code] = small - 96 if 97 <= small <= 122 else 27 + small % 37
    return table


def _grams(text: str) -> np.ndarray:
    """Numbers of all letter runs of one to three; white space and signs count as one blank."""
    symbols = _letters()[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")]
    symbols = symbols[(symbols > 0) | (np.concatenate([[1], symbols[:-1]]) > 0)].astype(np.int32)
    two = symbols[:-1] * 64 + symbols[1:]
    three = two[:-1] * 64 + symbols[2:]
    return np.concatenate([symbols[symbols > 0], 64 + two, 64 + 64**2 + three])


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            grams = _grams(text)
            total = totals.setdefault(lang, np.zeros(_GRAMS, dtype=np.int64))
            total += np.bincount(grams, minlength=_GRAMS) if len(grams) > _GRAMS // 8 else 0
            if len(grams) <= _GRAMS // 8:
                np.add.at(total, grams, 1)
    for lang, total in totals.items():
        grams = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(total[grams])], ["lang", "gram", "n"])


class Profiles:
    """Ranks of the ``PROFILE`` most frequent n-grams of each language."""

    def __init__(self, ranked: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in ranked})
        grams = sorted({gram for _, gram, _ in ranked})
        self._row = np.full(_GRAMS, len(grams), dtype=np.int32)
        self._row[grams] = np.arange(len(grams))
        self._ranks = np.full((len(grams) + 1, len(self.languages)), 2 * PROFILE, dtype=np.int32)
        for lang, gram, rank in ranked:
            self._ranks[self._row[gram], self.languages.index(lang)] = rank

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 if all ranks agree, 0 if no n-gram is in the profile."""
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        grams = np.sort(_grams(text))
        starts = np.concatenate([[0], np.flatnonzero(grams[1:] != grams[:-1]) + 1])
        counts = np.diff(starts, append=len(grams))
        order = counts * _GRAMS - grams[starts]  # by count, then by number
        if len(order) > PROFILE:
            order = np.partition(order, len(order) - PROFILE)[-PROFILE:]
        order = np.sort(order)[::-1]
        ranks = self._ranks[self._row[-order % _GRAMS]]
        moved = np.minimum(np.abs(ranks - np.arange(len(order))[:, None]), PROFILE)
        moved[ranks == 2 * PROFILE] = PROFILE
        distance = moved.mean(axis=0) / PROFILE
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best])


def learn_profiles(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> Profiles:
    """Profiles from texts with a known ``lang``.

    Of each language about ``per_language`` distinct texts are used, chosen by
    their hash, so that copies count once. The result has at most ``PROFILE`` entries per language, and
    what is broadcast one row for each.
    Rows without text or language are skipped; without any row, every prediction
    is ``und``.
    """
    prepare_workers(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    share = known.select("lang", "hash").distinct().groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    chance = F.pmod("hash", F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = known.join(F.broadcast(share), "lang").where(chance < F.col("share")).dropDuplicates(["lang", "hash"]).select("text", "lang")
    counts = chosen.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return Profiles([tuple(row) for row in counts.select("lang", "gram", rank.alias("rank")).where(F.col("rank") < PROFILE).collect()])


def with_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone.

    ``und`` with score 0 where the text is null or has no letter. Columns of
    these names are replaced.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predicted, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def in_known_language(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose text is in one of the languages that ``docs`` is labelled with."""
    profiles = learn_profiles(docs)
    found = with_language(docs.withColumn("_text", F.col("text")), profiles).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)
    )
    return found.select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents from profiles of two thirds of them."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = learn_profiles(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
