"""Operational checks over the landing listing and the feeds.

Minimum record counts, feed latency, orphaned items and re-sent files. Each is
a declarative aggregate or join; the listing and the configuration are the
small sides.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.timeparse import parse_day_first, parse_iso
from tierflow.plans.feeds import ORDER_ITEMS, ORDERS
from tierflow.plans.reference_sql import day_first as _day_first_sql
from tierflow.plans.reference_sql import iso as _iso_sql
from tierflow.session import use_utc
from tierflow.sources.csvfiles import NUMBER_SHAPE
from tierflow.sources.control import active_feed_lookup
from tierflow.sources.feeds import read_table

DEFAULT_AS_OF = datetime(2023, 2, 1, 0, 0, 0, tzinfo=timezone.utc)


def _feed_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (feed, file name) across both feed tables."""
    parts = [
        read_table(spark, tables_dir, spec.table)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("process_id", F.lit(spec.process_id))
        for spec in (ORDERS, ORDER_ITEMS)
    ]
    return parts[0].unionByName(parts[1])


def min_records_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with fewer rows than their feed's minimum (they are still loaded)."""
    feeds = active_feed_lookup(read_table(spark, tables_dir, "feed_config")).where("status = 'ok'")
    files = read_table(spark, tables_dir, "landing_files").join(feeds.select("process_id", "min_number_of_records"), "process_id")
    counted = files.join(_feed_file_rows(spark, tables_dir), ["process_id", "file_name"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return counted.select(
        "process_id",
        "file_name",
        rows.alias("rows"),
        F.col("min_number_of_records").alias("min_records"),
        (rows < F.col("min_number_of_records")).alias("below"),
    )


def feed_latency_check(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Feeds whose latest file landed longer ago than their maximum latency, as of ``as_of`` (UTC)."""
    use_utc(spark)
    config = read_table(spark, tables_dir, "feed_config")
    feeds = active_feed_lookup(config).where("status = 'ok'").select("process_id")
    limits = config.where(F.col("active") == "y").select("process_id", "max_latency_hours")
    now = F.lit(as_of).cast("timestamp")
    landed = (
        read_table(spark, tables_dir, "landing_files")
        .where(F.col("landed_at") <= now)
        .groupBy("process_id")
        .agg(F.max("landed_at").alias("last_landed_at"))
    )
    j = feeds.join(limits, "process_id").join(landed, "process_id", "left")
    hours = (F.unix_micros(now) - F.unix_micros(F.col("last_landed_at"))) / F.lit(3_600_000_000.0)
    limit = F.when(F.trim("max_latency_hours").rlike(NUMBER_SHAPE), F.col("max_latency_hours").try_cast("double"))
    return j.select(
        "process_id",
        "last_landed_at",
        hours.alias("hours_since"),
        limit.alias("max_latency_hours"),
        F.when(limit.isNull(), F.lit(False))
        .when(F.col("last_landed_at").isNull(), F.lit(True))
        .otherwise(hours > limit)
        .alias("is_late"),
    )


def orphan_items_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid item keys that no valid order row carries, with their first item file."""
    use_utc(spark)
    key = F.upper(F.col("order_id"))
    items = (
        read_table(spark, tables_dir, ORDER_ITEMS.table)
        .where(key.isNotNull() & parse_iso("shipping_limit_date").isNotNull())
        .select(key.alias("order_id"), "file_name", "file_landed_at")
    )
    orders = (
        read_table(spark, tables_dir, ORDERS.table)
        .where(key.isNotNull() & parse_day_first("order_purchase_timestamp").isNotNull())
        .select(key.alias("order_id"))
    )
    orphans = items.join(orders, "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.min(F.struct("file_landed_at", "file_name")).getField("file_name").alias("first_file"),
    )


def _content_signature(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Order-insensitive signature of each file's multiset of rows.

    Each row is hashed twice (64-bit xxHash and 32-bit Murmur3) over its
    values with an explicit NULL marker; per file the hashes are summed
    exactly (as decimals) with the row count. Equal multisets give equal
    signatures; unequal ones collide with negligible probability.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000NULL")) for c in columns]
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*values).cast("decimal(38,0)")).alias("h2"),
    )


def resent_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose rows repeat an earlier file of the same feed, with the original's name."""
    listing = read_table(spark, tables_dir, "landing_files").select("file_name", "process_id", "landed_at")
    parts = []
    for spec in (ORDERS, ORDER_ITEMS):
        rows = read_table(spark, tables_dir, spec.table)
        columns = [c for c in rows.columns if c not in ("file_name", "file_landed_at")]
        sig = _content_signature(rows, columns).join(
            listing.where(F.col("process_id") == spec.process_id), "file_name"
        )
        w = Window.partitionBy("n", "h1", "h2").orderBy("landed_at", "file_name")
        ranked = sig.withColumn("_pos", F.row_number().over(w)).withColumn(
            "original_file_name", F.first("file_name").over(w)
        )
        parts.append(
            ranked.where(F.col("_pos") > 1).select(
                F.lit(spec.process_id).alias("process_id"), "file_name", "original_file_name"
            )
        )
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) for the checks.
_OK_FEEDS_CTE = """
ok_feeds AS (
  SELECT process_id, any_value(min_number_of_records) FILTER (WHERE active = 'y') AS min_records,
         any_value(max_latency_hours) FILTER (WHERE active = 'y') AS max_latency_hours
  FROM feed_config GROUP BY process_id HAVING count(*) FILTER (WHERE active = 'y') = 1
)
"""

MIN_RECORDS_CHECK_SQL = f"""
WITH {_OK_FEEDS_CTE},
file_rows AS (
  SELECT 'pid02' AS process_id, file_name, count(*) AS n FROM order_feed GROUP BY 2
  UNION ALL SELECT 'pid01', file_name, count(*) FROM order_item_feed GROUP BY 2
)
SELECT l.process_id, l.file_name, coalesce(r.n, 0) AS rows, f.min_records,
       coalesce(r.n, 0) < f.min_records AS below
FROM landing_files l JOIN ok_feeds f USING (process_id)
LEFT JOIN file_rows r ON r.process_id = l.process_id AND r.file_name = l.file_name
"""

FEED_LATENCY_CHECK_SQL = f"""
WITH {_OK_FEEDS_CTE},
last_landed AS (
  SELECT process_id, max(landed_at) AS last_landed_at FROM landing_files
  WHERE landed_at <= TIMESTAMPTZ '2023-02-01 00:00:00+00' GROUP BY 1
)
SELECT f.process_id, l.last_landed_at,
       (epoch_us(TIMESTAMPTZ '2023-02-01 00:00:00+00') - epoch_us(l.last_landed_at)) / 3600000000.0 AS hours_since,
       TRY_CAST(f.max_latency_hours AS DOUBLE) AS max_latency_hours,
       CASE WHEN TRY_CAST(f.max_latency_hours AS DOUBLE) IS NULL THEN false
            WHEN l.last_landed_at IS NULL THEN true
            ELSE (epoch_us(TIMESTAMPTZ '2023-02-01 00:00:00+00') - epoch_us(l.last_landed_at)) / 3600000000.0
                 > TRY_CAST(f.max_latency_hours AS DOUBLE) END AS is_late
FROM ok_feeds f LEFT JOIN last_landed l USING (process_id)
"""

ORPHAN_ITEMS_CHECK_SQL = f"""
WITH valid_items AS (
  SELECT upper(order_id) AS k, file_name, file_landed_at FROM order_item_feed
  WHERE order_id IS NOT NULL AND {_iso_sql('shipping_limit_date')} IS NOT NULL
),
valid_orders AS (
  SELECT DISTINCT upper(order_id) AS k FROM order_feed
  WHERE order_id IS NOT NULL AND {_day_first_sql('order_purchase_timestamp')} IS NOT NULL
)
SELECT k AS order_id, count(*) AS item_rows, arg_min(file_name, (file_landed_at, file_name)) AS first_file
FROM valid_items WHERE k NOT IN (SELECT k FROM valid_orders) GROUP BY k
"""

RESENT_FILE_DETECTION_SQL = """
WITH contents AS (
  SELECT 'pid02' AS process_id, file_name,
         string_agg(CAST(ROW(order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
                             order_delivered_carrier_date, order_delivered_customer_date,
                             order_estimated_delivery_date) AS VARCHAR), chr(30) ORDER BY
                    CAST(ROW(order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
                             order_delivered_carrier_date, order_delivered_customer_date,
                             order_estimated_delivery_date) AS VARCHAR)) AS content
  FROM order_feed GROUP BY file_name
  UNION ALL
  SELECT 'pid01', file_name,
         string_agg(CAST(ROW(order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
                             freight_value) AS VARCHAR), chr(30) ORDER BY
                    CAST(ROW(order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
                             freight_value) AS VARCHAR))
  FROM order_item_feed GROUP BY file_name
),
ranked AS (
  SELECT c.*, l.landed_at,
         first_value(c.file_name) OVER (PARTITION BY c.process_id, c.content ORDER BY l.landed_at, c.file_name) AS original_file_name,
         row_number() OVER (PARTITION BY c.process_id, c.content ORDER BY l.landed_at, c.file_name) AS pos
  FROM contents c JOIN landing_files l ON l.file_name = c.file_name AND l.process_id = c.process_id
)
SELECT process_id, file_name, original_file_name FROM ranked WHERE pos > 1
"""
