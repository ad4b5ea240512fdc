"""Feed tables, the landing listing and the batch each landed file belongs to.

A landing listing holds one row per landed file (path, base name, feed, arrival
time, compression). A feed's files are processed in arrival order, then by
name, one file per batch; a file's batch id is its 0-based position in that
order. The listing grows with the number of files, not with rows, so it is the
small side of every join against feed rows; it is broadcast only after its size
has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A listing up to this many files is broadcast to the feed-row scan; beyond it
# the join shuffles on the file name instead.
BROADCAST_LISTING_MAX_FILES = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A feed or control table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_files(landing: DataFrame, process_id: str) -> DataFrame:
    """The feed's landed files with their batch id: position by (landed_at, file_name).

    One window over the feed's file list; it is metadata (one row per file),
    so a single ordered partition per feed is cheap even for many files.
    """
    order = Window.partitionBy("process_id").orderBy("landed_at", "file_name")
    return (
        landing.where(F.col("process_id") == process_id)
        .select(
            "process_id",
            "file_path",
            "file_name",
            "landed_at",
            "compression",
            (F.row_number().over(order) - 1).cast("bigint").alias("_batch_id"),
        )
    )


def guarded_broadcast(small: DataFrame, max_rows: int = BROADCAST_LISTING_MAX_FILES) -> DataFrame:
    """Broadcast ``small`` only when its row count is within ``max_rows``."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def with_file_batches(feed_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``_batch_id`` and ``_file_landed_at`` to feed rows by file name.

    Rows whose file is not in the listing for this feed are dropped: they were
    not delivered for it.
    """
    listing = guarded_broadcast(
        files.select(
            F.col("file_name").alias("_listing_file"),
            F.col("landed_at").alias("_file_landed_at"),
            "_batch_id",
        )
    )
    return feed_rows.join(listing, feed_rows["file_name"] == listing["_listing_file"], "inner").drop("_listing_file")
