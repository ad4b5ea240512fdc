"""Token counts of whole texts with a SentencePiece model, huge texts in overlapping chunks.

Two chunks are spliced at a place in their overlap where both have a token
boundary and where no piece of the vocabulary holds the two characters around
it: no merge can reach across, so what lies before or after it doesn't matter.
If an overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers
from tierflow.llm.tokens import tokenizer_file

CHUNK = 1 << 16
OVERLAP = 256
MAX_TOKENS = 4096


class TokenCounter:
    """Counts tokens as the library does for the whole text, with its defaults."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_file=path)
        self._chunk, self._overlap = chunk, overlap
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        self._inside = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # Chunks are only for models that leave the characters as they are.
        odd = "ﬁ①Ａ é  x "
        self._plain = self._library.decode(self._library.encode(odd)) == odd

    def counts(self, texts: list[str]) -> list[int]:
        short = [text for text in texts if not self._is_huge(text)]
        found = iter(self._library.encode(short, num_threads=1))
        return [self._count_huge(text) if self._is_huge(text) else len(next(found)) for text in texts]

    def _is_huge(self, text: str) -> bool:
        return self._plain and len(text) > self._chunk + self._overlap

    def _boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of a chunk end, as places in the text."""
        chunk = text[start:end]
        spans = self._library.encode(chunk, return_type="proto").pieces
        if chunk.isascii():
            return [start + span.end for span in spans]
        places, at = {}, 0
        for i, char in enumerate(chunk):
            at += len(char.encode())
            places[at] = start + i + 1
        return [places.get(span.end, -1) for span in spans]  # -1: within the bytes of a character

    def _is_stable(self, text: str, at: int) -> bool:
        return text[at - 1 : at + 1].replace(" ", "▁") not in self._inside

    def _count_huge(self, text: str) -> int:
        """Tokens up to the end of the last chunk, spliced chunk by chunk."""
        total, start, spliced = 0, 0, 0
        while True:
            end, overlap = max(start + self._chunk, spliced), self._overlap
            if end + overlap >= len(text):
                return total + len(self._after(self._boundaries(text, start, len(text)), spliced))
            while True:
                reach = min(end + overlap, len(text))
                left = self._boundaries(text, start, reach)
                if reach == len(text):
                    return total + len(self._after(left, spliced))
                right = set(self._boundaries(text, end, reach))
                common = [at for at in left if end < at < reach and at in right and self._is_stable(text, at)]
                if common:
                    break
                overlap *= 2
            after = self._after(left, spliced)
            total += after.index(common[0]) + 1
            start, spliced = end, common[0]

    @staticmethod
    def _after(ends: list[int], spliced: int) -> list[int]:
        """The token ends that come after the place of the last splice."""
        return ends[ends.index(spliced) + 1 :] if spliced else ends


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def with_token_counts(docs: DataFrame, model: str, limit: int = MAX_TOKENS) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit``.

    A null text counts as empty and has no token. Rows that repeat are counted each.
    """
    prepare_workers(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            n = pa.array(_counter(model).counts(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), n], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", size.alias("n_bytes"), "text")
    found = sized.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents."""
    return with_token_counts(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
