"""Gold: daily counts.

Each batch stores its own per-date partial counts (``gold_partials``), so a
batch costs in proportion to its size and a replay overwrites its partial. The
gold table is one aggregate over the partials:

* ``accumulate`` (default): the sum, so the result does not depend on how rows
  were split into files or batches;
* ``replace``: the count of the latest batch that had the date, which is what
  an upsert that overwrites a matched count gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("accumulate", "replace")


def daily_count(df: DataFrame, time_col: str, date_col: str | None = None, count_col: str | None = None) -> DataFrame:
    """Rows (or non-NULL ``count_col`` values) per UTC date of ``time_col``."""
    date_col = date_col or time_col
    counted = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.to_date(F.col(time_col)).alias(date_col))
        .agg(counted.cast("int").alias("count"))
    )


def gold_partials(rows: DataFrame, time_col: str, batch_col: str = "_batch_id") -> DataFrame:
    """Per batch and date, how many rows arrived."""
    return (
        rows.where(F.col(time_col).isNotNull())
        .groupBy(F.col(batch_col), F.to_date(F.col(time_col)).alias(time_col))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def gold_from_partials(
    partials: DataFrame, date_col: str, mode: str = "accumulate", batch_col: str = "_batch_id"
) -> DataFrame:
    """Fold per-batch partials into one count per date."""
    if mode == "accumulate":
        agg = F.sum("count")
    elif mode == "replace":
        agg = F.max_by("count", batch_col)
    else:
        raise ValueError(f"gold mode must be one of {MODES}, not {mode!r}")
    return partials.groupBy(date_col).agg(agg.cast("int").alias("count"))


def gold_modes(partials: DataFrame, date_col: str, batch_col: str = "_batch_id") -> DataFrame:
    """Both modes side by side, in one aggregate."""
    return partials.groupBy(date_col).agg(
        F.sum("count").cast("int").alias("accumulate_count"),
        F.max_by("count", batch_col).cast("int").alias("replace_count"),
    )
