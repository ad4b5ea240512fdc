"""Pack documents into training sequences: concatenate all ids and cut at fixed lengths.

Documents are encoded where they are read, each partition noting its running
total. The totals of the partitions before it then give every document its
place in the whole, and sequences are windows of equal length over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers, stored
from tierflow.llm.tokens import encoder, tokenizer_file

SEQUENCE = 2048
END_ID = 1
_BLOCK = 1 << 14
_BATCH_BYTES = 8 << 20


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of the documents in blocks of at most ``_BLOCK``, placed within the partition."""
    part, at = TaskContext.get().partitionId(), 0
    end = end_id.to_bytes(4, "little")
    rows: list[tuple] = []
    size = 0

    def flush() -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (kind, *[pa.int64()] * 4, pa.binary()))],
            ["doc_id", "part", "place", "start", "doc_tokens", "ids"],
        )

    for batch in batches:
        kind = batch.schema.field("doc_id").type
        texts = (text or "" for text in batch.column("text").to_pylist())
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer).encode(texts)):
            ids += end
            n = len(ids) // 4
            for start in range(0, n, _BLOCK):
                block = ids[start * 4 : (start + _BLOCK) * 4]
                rows.append((doc_id, part, at + start, start, n, block))
                size += len(block)
            at += n
            if size > _BATCH_BYTES:
                yield flush()
                rows, size = [], 0
    if rows:
        yield flush()


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` ids.

    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Every document ends with ``end_id``, so a null or empty text has
    that one id. Only the last sequence can be shorter. Rows that repeat are
    packed as often as they occur.
    """
    prepare_workers(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _blocks(batches, tokenizer, end_id),
        f"doc_id {kind}, part long, place long, start long, doc_tokens long, ids binary",
    )
    blocks = stored(encoded, "packed-ids")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("ids") / 4
    totals = blocks.groupBy("part").agg(F.sum(size.cast("long")).alias("total"))
    totals = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(totals), "part").select(
        "doc_id", "start", "doc_tokens", "ids", (F.col("before") + F.col("place")).alias("first"), size.cast("long").alias("size")
    )
    window = F.sequence(F.floor(F.col("first") / length), F.floor((F.col("first") + F.col("size") - 1) / length))
    cut = placed.withColumn("sequence_id", F.explode(window))
    low = F.greatest(F.col("first"), F.col("sequence_id") * length)
    high = F.least(F.col("first") + F.col("size"), (F.col("sequence_id") + 1) * length)
    cut = cut.withColumn("low", low - F.col("first")).withColumn("n", high - low)
    return cut.select(
        "doc_id",
        (F.col("start") + F.col("low")).alias("start"),
        F.col("n").alias("length"),
        F.substring("ids", (F.col("low") * 4 + 1).cast("int"), (F.col("n") * 4).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (F.col("first") + F.col("low") - F.col("sequence_id") * length).alias("offset"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of all documents lie in sequences of 2048 ids, with a checksum of each piece."""
    pieces = pack(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
