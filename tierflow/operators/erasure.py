"""Erasing customers, with all their orders, from every stored layer.

What is erased is first recorded, as digests of the order ids and customer ids, in
a table that all feeds of a root share. Layers then drop the rows that the record
names, and so does every later ingest: a file that is sent again doesn't bring them
back. An erasure that was interrupted is finished by the next one. Daily gold
counts stay, as they name nobody.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.storage import erased_digest, erased_ids, read_layer, replace_batches, without_erased


def inactive_customers(orders: DataFrame, time: Column, ordered_since: datetime) -> DataFrame:
    """Customers with at least one readable order time, all before ``ordered_since``."""
    latest = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max(time).alias("_latest"))
    return latest.where(F.col("_latest") < F.lit(ordered_since)).select("customer_id")


def record_erasure(orders: DataFrame, customers: DataFrame, root: str) -> None:
    """Record every order that names one of ``customers``, and the customers for rows without an order id."""
    named = orders.join(customers, "customer_id", "left_semi")
    found = named.select(erased_digest(F.col("order_id"), F.col("customer_id")).alias("digest")).distinct()
    spark = orders.sparkSession
    found.join(erased_ids(spark, root), "digest", "left_anti").write.mode("append").parquet(f"{root}/erased_ids")


def erase_recorded(spark: SparkSession, root: str, layer: str, order_id: str = "order_id") -> tuple[int, int]:
    """Drop the recorded rows from a layer kept by batch; how many went and how many are left.

    Only batches that lose rows are written again.
    """
    rows = read_layer(spark, layer)
    total = rows.groupBy("_batch_id").count()
    kept = without_erased(rows, root, order_id)
    left = kept.groupBy("_batch_id").agg(F.count("*").alias("kept"))
    # One row per landed file.
    counts = total.join(left, "_batch_id", "left").select("_batch_id", "count", F.coalesce("kept", F.lit(0)).alias("kept")).collect()
    touched = [c["_batch_id"] for c in counts if c["kept"] < c["count"]]
    if touched:
        replace_batches(kept.where(F.col("_batch_id").isin(touched)), layer, emptied={c["_batch_id"] for c in counts if not c["kept"]})
    return sum(c["count"] - c["kept"] for c in counts), sum(c["kept"] for c in counts)
