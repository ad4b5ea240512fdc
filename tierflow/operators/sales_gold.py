"""Sales per day and seller, kept up to date from the silver tables of two feeds.

Each update looks only at orders that the batches since the last one have touched.
It compares what silver said of them before and says now, and stores the difference
as one partition. Gold is the sum of all differences: items count once their order
is there, and the amounts of a replaced row leave with it. An update that is cut off
and repeated replaces its own difference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.medallion import silver_as_of
from tierflow.operators.storage import FeedLayout, batches_of, read_layer
from tierflow.session import hadoop_list_dirs, hadoop_path_exists

_MEASURES = ("orders", "items", "revenue", "freight")


@dataclass(frozen=True)
class SalesGold:
    """Gold under ``path``; both feeds' silver has ``order_id``, items also ``order_item_id``."""

    spark: SparkSession
    orders: FeedLayout
    items: FeedLayout
    path: str

    def _last_update(self) -> tuple[int, int, int]:
        """Number of the last complete update, and the last batch of orders and of items in it."""
        done = [name for name in hadoop_list_dirs(self.spark, self.path) if hadoop_path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]
        return max((tuple(map(int, name.split("-"))) for name in done), default=(-1, -1, -1))

    def _sales(self, touched: DataFrame, last_order: int, last_item: int) -> DataFrame:
        """Measures of the touched orders by day and seller, as silver had them after these batches."""
        orders = silver_as_of(self.spark, self.orders, ("order_id",), last_order).select("order_id", F.to_date("order_purchase_timestamp").alias("order_date"))
        items = silver_as_of(self.spark, self.items, ("order_id", "order_item_id"), last_item)
        sold = items.join(touched, "order_id", "left_semi").join(orders.join(touched, "order_id", "left_semi"), "order_id")
        per_order = sold.groupBy("order_date", "seller_id", "order_id").agg(
            F.count("*").alias("items"), *(F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for c, name in (("price", "revenue"), ("freight_value", "freight")))
        )
        return per_order.groupBy("order_date", "seller_id").agg(F.count("*").alias("orders"), *(F.sum(m).alias(m) for m in _MEASURES[1:]))

    def update(self) -> bool:
        """Take in all batches since the last update; False if there are none, or one feed has none yet."""
        number, *before = self._last_update()
        layers = [self.orders.silver_changes, self.items.silver_changes]
        now = [max(batches_of(self.spark, layer), default=-1) for layer in layers]
        if now == before or min(now) < 0:
            return False
        changed = [read_layer(self.spark, layer).where(F.col("_batch_id") > last).select("order_id") for layer, last, new in zip(layers, before, now) if new > last]
        touched = changed[0].union(changed[-1]).distinct()
        difference = self._sales(touched, *now)
        if min(before) >= 0:
            earlier = self._sales(touched, *before)
            difference = difference.unionByName(earlier.withColumns({m: -F.col(m) for m in _MEASURES}))
        difference.write.mode("overwrite").parquet("/".join([self.path, "-".join(map(str, [number + 1, *now]))]))
        return True

    def table(self) -> DataFrame:
        """One row per day and seller with at least one item."""
        changes = self.spark.read.option("recursiveFileLookup", "true").parquet(self.path)
        return changes.groupBy("order_date", "seller_id").agg(*(F.sum(m).alias(m) for m in _MEASURES)).where("items > 0")
