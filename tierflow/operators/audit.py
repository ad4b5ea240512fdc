"""Audit log: one row per feed, batch and file, written after the data layers.

Counts come from one aggregate over the staged batch (arrived rows and invalid
rows per file). Files that carried no rows, such as header-only files, are
still logged, with zero counts, from the batch's file list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = (
    "processid",
    "batchID",
    "filename",
    "filesize",
    "file_table_import_status",
    "filecount",
    "file_error_records",
    "ingestion_timestamp",
    "comment",
    "current_timestamp",
)


def file_counts(staged: DataFrame, batch_col: str = "_batch_id") -> DataFrame:
    """Arrived and invalid rows per batch and file."""
    return staged.groupBy(F.col(batch_col), F.col("_filename")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_record_type") == "invalid").alias("_invalid"),
    )


def audit_rows(
    counts: DataFrame,
    files: DataFrame,
    process_id: str,
    ingestion_time: Column | None = None,
    status: str = "processed",
    comment: str = "",
) -> DataFrame:
    """Audit rows for the batch files in ``files`` (``_batch_id``, ``_filename``, ``file_size``).

    ``counts`` comes from :func:`file_counts`; files missing from it log zero rows.
    """
    ingestion_time = ingestion_time if ingestion_time is not None else F.current_timestamp()
    # Both have one row per file.
    j = files.join(F.broadcast(counts), ["_batch_id", "_filename"], "left")
    return j.select(
        F.lit(process_id).alias("processid"),
        F.col("_batch_id").cast("int").alias("batchID"),
        F.col("_filename").alias("filename"),
        F.col("file_size").cast("string").alias("filesize"),
        F.lit(status).alias("file_table_import_status"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("int").alias("filecount"),
        F.coalesce(F.col("_invalid"), F.lit(0)).cast("int").alias("file_error_records"),
        ingestion_time.alias("ingestion_timestamp"),
        F.lit(comment).alias("comment"),
        F.current_timestamp().alias("current_timestamp"),
    )
