"""Stateful streaming steps: watermarked counts, late-row measurement and dedup.

Outputs go through ``foreachBatch`` into tables partitioned by micro-batch id,
so a replayed micro-batch overwrites its own rows. Aggregates run in update
mode: each micro-batch emits the current count of the keys it touched, and the
final count of a key is its last emitted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.operators.storage import read_layer, write_partitions
from tierflow.session import hadoop_mkdirs, settings
from tierflow.streaming.replay import CHANGELOG_CONF, NO_DATA_BATCHES_CONF, replay_in_time_order, replay_stream

SINGLE_OPERATOR_CONF = "spark.sql.streaming.statefulOperator.allowMultiple"


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings to start a stateful stream with: one state partition per core.

    Every micro-batch commits files for each state partition, however few rows it
    has. Streams of many small batches would spend their time on that if state
    were split like a large batch shuffle. State lives in RocksDB, outside the heap,
    so that a partition may grow large. A restarted stream keeps the partitions
    of its first start.
    """
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.join.stateFormatVersion": "3",
        CHANGELOG_CONF: spark.conf.get(CHANGELOG_CONF, "true"),
    }


def dropped_by_watermark(query: StreamingQuery) -> list[tuple[int, int]]:
    """(micro-batch id, rows dropped as late) for every batch the query reports."""
    out = []
    for p in query.recentProgress:
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in p.get("stateOperators", []) or [])
        out.append((int(p["batchId"]), dropped))
    return out


def _partials_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")), path)

    return write


def watermarked_counts(
    stream: DataFrame,
    keys: list[str],
    event_time: str,
    out_path: str,
    checkpoint: str,
    delay: str = "2 minutes",
    query_name: str = "watermarked_counts",
) -> StreamingQuery:
    """Count rows per ``keys`` (which include ``event_time``) behind a watermark on ``event_time``.

    Rows at or before the watermark are dropped as late; Spark reports them
    per batch as ``numRowsDroppedByWatermark``.
    """
    counts = stream.withWatermark(event_time, delay).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    spark = stream.sparkSession
    # With one stateful operator, judge late rows against the watermark of all
    # earlier micro-batches. Spark's default (built for chained stateful
    # operators) uses the previous micro-batch's watermark, one batch behind.
    # Every count carries its event time, so batches without rows would only clear
    # state earlier. Each batch's progress is kept for the report of late rows.
    once_per_batch = {SINGLE_OPERATOR_CONF: "false", NO_DATA_BATCHES_CONF: "false", "spark.sql.streaming.numRecentProgressUpdates": "100000"}
    with settings(spark, {**state_settings(spark), **once_per_batch}):
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(_partials_sink(out_path))
            .option("checkpointLocation", checkpoint)
            .queryName(query_name)
            .trigger(availableNow=True)
            .start()
        )


def final_counts(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The last emitted count of every key."""
    emitted = read_layer(spark, out_path)
    return emitted.groupBy(*keys).agg(F.max_by("count", "_batch_id").alias("count"))


def count_per_day_through_watermark(
    spark: SparkSession, rows: DataFrame, root: str, delay: str = "2 minutes", replay_unit: str = "quarter"
) -> tuple[DataFrame, int]:
    """Replay ``rows`` (column ``event_time``) in ascending time into a watermarked per-day count.

    Rows are admitted slice by slice (``replay_unit``), oldest first, one
    micro-batch per slice; returns (``day``, ``rows``) and the number of rows
    the watermark dropped, which is zero for an ordered replay.
    """
    replay = f"{root}/replay"
    hadoop_mkdirs(spark, replay)
    stream = replay_stream(spark, replay, StructType().add("event_time", "timestamp"))
    per_time = stream.withColumn("day", F.to_date("event_time"))
    report = replay_in_time_order(
        [(rows.select("event_time"), "event_time", replay)],
        lambda: watermarked_counts(
            per_time, ["day", "event_time"], "event_time", f"{root}/counts", f"{root}/_checkpoints/counts", delay
        ),
        replay_unit,
    )
    counts = final_counts(spark, f"{root}/counts", ["day", "event_time"]).groupBy("day").agg(
        F.sum("count").cast("bigint").alias("rows")
    )
    return counts, report.dropped_rows


def first_arrival_per_key(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Emit only the first arriving row of each key, across all micro-batches (state never expires)."""
    return stream.dropDuplicates(keys)


def first_arrival_within_watermark(stream: DataFrame, keys: list[str], event_time: str, delay: str = "2 minutes") -> DataFrame:
    """Drop a repeated key only while its first row is within the watermark delay (bounded state)."""
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)
