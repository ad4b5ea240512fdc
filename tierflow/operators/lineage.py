"""Lineage columns every arriving row carries into bronze."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("_filename", "_unique_id", "_execute_timestamp", "_record_type")


def batch_time() -> datetime:
    """The processing time stamped on a batch: one value for all its rows."""
    return datetime.now(timezone.utc)


def add_lineage(df: DataFrame, file_name: Column, processed_at: Column, id_prefix: str = "") -> DataFrame:
    """Add file, row id, load time and the record type ``bronze``.

    The row id is unique across batches and stable when a batch is recomputed
    from its files (batch id plus Spark's per-partition row id), so a replayed
    batch produces the same ids rather than new random ones.
    """
    row_id = F.concat_ws(
        "-",
        F.lit(id_prefix),
        F.col("_batch_id").cast("string"),
        F.monotonically_increasing_id().cast("string"),
    )
    return df.withColumns(
        {
            "_filename": file_name,
            "_unique_id": row_id,
            "_execute_timestamp": processed_at,
            "_record_type": F.lit("bronze"),
        }
    )
