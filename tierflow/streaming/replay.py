"""Replaying a backlog into a stream in event-time order.

Each source is first laid out by time: one pass writes it into a partition per
slice (``date_trunc`` of the event time, with the same boundaries for every
source). Slices then go one by one, oldest first, into the folders that the stream
reads, and the checkpointed query runs once per slice with an available-now
trigger. Each slice is then exactly one micro-batch that reads its own partitions
only, so a watermark advanced by earlier slices never passes a replayed row, and
stateful operators hold about one slice at a time.

A replay that was cut off goes on where it stopped. Slices that a folder already
holds are not written again; the query's checkpoint knows which of them are done,
and takes one that isn't together with the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from tierflow.session import hadoop_list_dirs, hadoop_path_exists, settings

NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
# The query starts anew for each slice and loads its state then. Saved as a list of
# changes, the state would be put together from those of all slices before.
RESTART_SETTINGS = {
    NO_DATA_BATCHES_CONF: "false",
    CHANGELOG_CONF: "false",
}
_SLICE = "_slice"
END_TIMES = ("9000-01-01", "9001-01-01")


@dataclass(frozen=True)
class ReplayReport:
    """Rows that the watermark dropped in each slice, by the slice's start."""

    dropped: dict[str, int]

    @property
    def dropped_rows(self) -> int:
        return sum(self.dropped.values())


def replay_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that a replay puts into ``folder``, as a stream."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").option("recursiveFileLookup", "true").parquet(folder)


def lay_out_by_time(rows: DataFrame, time: str, unit: str, path: str) -> list[str]:
    """Write ``rows`` into one partition per time slice, unless that is done; the slices, ascending.

    Rows without a time have no place in the order and are left out.
    """
    spark = rows.sparkSession
    if not hadoop_path_exists(spark, f"{path}/_SUCCESS"):
        start = F.date_format(F.date_trunc(unit, F.col(time)), "yyyy-MM-dd'T'HHmmss")
        sliced = rows.where(F.col(time).isNotNull()).withColumn(_SLICE, start)
        sliced.hint("rebalance", _SLICE).write.mode("overwrite").partitionBy(_SLICE).parquet(path)
    return [name.split("=", 1)[1] for name in hadoop_list_dirs(spark, path) if name.startswith(f"{_SLICE}=")]


def slice_rows(spark: SparkSession, path: str, start: str, schema: StructType) -> DataFrame:
    """One slice of a table laid out by time; only its partition is read."""
    return spark.read.schema(schema).parquet(f"{path}/{_SLICE}={start}")


def replay_in_time_order(
    sources: Sequence[tuple[DataFrame, str, str]],
    run_once: Callable[[], StreamingQuery],
    unit: str = "month",
    finite: bool = False,
) -> ReplayReport:
    """Pass each source's rows to its stream slice by slice, oldest first.

    ``sources`` holds (rows, event-time column, folder that ``replay_stream`` reads).
    After each slice ``run_once`` starts the checkpointed query with an
    available-now trigger and waits, so the slice becomes one micro-batch.
    Returns how many rows the watermark dropped in each slice (none, when slices
    ascend on both sides). A ``finite`` replay ends
    the streams: rows that an outer join still holds back come out, and no more
    may follow. Its query takes out the closing rows with ``before_end``.
    """
    spark = sources[0][0].sparkSession
    staged = [(f"{folder}_by_time", folder, df.schema) for df, _, folder in sources]
    found = [set(lay_out_by_time(df, col, unit, path)) for (df, col, _), (path, _, _) in zip(sources, staged)]
    starts = sorted(set().union(*found))
    dropped = dict.fromkeys(starts, 0)
    for start in starts:

        def admit(path: str, folder: str, schema: StructType) -> bool:
            if hadoop_path_exists(spark, f"{folder}/{start}/_SUCCESS"):
                return False
            slice_rows(spark, path, start, schema).write.mode("overwrite").parquet(f"{folder}/{start}")
            return True

        with ThreadPoolExecutor(max_workers=len(sources)) as pool:
            waiting = [pool.submit(admit, *source) for source, own in zip(staged, found) if start in own]
            if not any([done.result() for done in waiting]):
                continue
        # Output that waits for the watermark comes with the next slice's batch.
        dropped[start] = _drain(spark, run_once)
    if finite and starts:
        dropped["end"] = _end_streams(spark, [(time, folder, df.schema) for df, time, folder in sources], run_once)
    return ReplayReport(dropped)


def _drain(spark: SparkSession, run_once: Callable[[], StreamingQuery]) -> int:
    """Run the query on what its folders hold now; how many rows the watermark dropped."""
    with settings(spark, RESTART_SETTINGS):
        query = run_once()
    query.awaitTermination()
    return sum(int(op.get("numRowsDroppedByWatermark", 0)) for p in query.recentProgress for op in p.get("stateOperators", []) or [])


def before_end(rows: DataFrame, time: str) -> DataFrame:
    """Without the rows that end a finite replay. To be applied behind the watermark, which they move."""
    return rows.where(F.col(time) < F.lit(END_TIMES[0]).cast("timestamp"))


def _end_streams(spark: SparkSession, folders: Sequence[tuple[str, str, StructType]], run_once: Callable[[], StreamingQuery]) -> int:
    """Move every stream's watermark past its last row, so that state which waits for it is emitted.

    Each stream gets two rows from the far future: the first moves the watermark,
    the second brings the batch that uses it. Texts are empty instead of null,
    as a join may drop rows without a key before they reach the watermark.
    """
    dropped = 0
    for end in END_TIMES:
        for time, folder, schema in folders:
            path = f"{folder}/end={end}"
            if not hadoop_path_exists(spark, f"{path}/_SUCCESS"):
                row = [F.lit(end if f.name == time else "" if f.dataType == StringType() else None).cast(f.dataType).alias(f.name) for f in schema]
                spark.range(1).select(*row).write.mode("overwrite").parquet(path)
        dropped += _drain(spark, run_once)
    return dropped
