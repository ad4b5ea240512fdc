"""Jobs over the bronze, silver and gold layers of the two feeds.

The layers are built the way the ingest builds them: every landed file is a
batch (arrival order), rows are validated and formatted by the feed's active
rules, silver keeps the latest version per key and gold counts per day. Jobs
that need stored tables run the batch path of the ingest into a fresh output
root under the checkpoint folder; the others evaluate the same operators
without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.medallion import (
    IngestOptions,
    audit_log,
    compact_silver,
    current_from_arrivals,
    current_silver,
    silver_changes,
    silver_rows,
)
from tierflow.operators.rollups import daily_count, gold_from_partials, gold_modes, gold_partials
from tierflow.operators.storage import FeedLayout, read_layer
from tierflow.plans.backfill import FeedInputs, backfill, keys_of, load_inputs, staged
from tierflow.plans.feeds import ORDER_ITEMS, ORDER_ITEMS_BY_ORDER, ORDERS
from tierflow.plans.reference_sql import CURRENT_ORDERS_CTE, ITEM_ROWS_CTE, ORDER_ROWS_CTE
from tierflow.plans.reference_sql import day_first as _day_first_sql
from tierflow.plans.reference_sql import iso as _iso_sql
from tierflow.session import new_run_root, use_utc
from tierflow.sources.control import load_feed
from tierflow.sources.feeds import read_table

ORDER_SILVER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_purchase_timestamp_cnv",
    "_filename",
)


def current_orders(inputs: FeedInputs, options: IngestOptions = IngestOptions()) -> DataFrame:
    """Current order silver computed from the arrived rows, without writing."""
    return current_from_arrivals(staged(inputs), inputs.spec, inputs.rules, options)


def orders_silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every orders batch into a stored silver table; return current silver."""
    inputs = load_inputs(spark, tables_dir, ORDERS)
    layout = backfill(inputs, FeedLayout(new_run_root(spark, "orders_silver"), inputs.feed.layer_base))
    return current_silver(spark, layout, keys_of(inputs)).select(*ORDER_SILVER_COLUMNS)


def silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all orders batches, fold the first half into a snapshot, then read current silver.

    Reads after compaction touch the snapshot plus the change batches since
    it; the result equals silver upserted batch by batch.
    """
    inputs = load_inputs(spark, tables_dir, ORDERS)
    layout = backfill(inputs, FeedLayout(new_run_root(spark, "orders_compaction"), inputs.feed.layer_base))
    last = int(read_layer(spark, layout.silver_changes).agg(F.max("_batch_id")).first()[0])
    compact_silver(spark, layout, keys_of(inputs), upto=last // 2)
    return current_silver(spark, layout, keys_of(inputs)).select(*ORDER_SILVER_COLUMNS)


def silver_upsert_keep_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver in keep-invalid mode: invalid rows are upserted too, tagged, NULL keys matched null-safely."""
    inputs = load_inputs(spark, tables_dir, ORDERS)
    current = current_orders(inputs, IngestOptions(on_invalid="keep"))
    return current.select("order_id", "order_status", "order_purchase_timestamp", "_filename", "_record_type")


def _item_silver(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    inputs = load_inputs(spark, tables_dir, spec)
    return current_from_arrivals(staged(inputs), spec, inputs.rules)


def item_silver_upsert_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item silver keyed on the configured key alone (order id): one item per order."""
    current = _item_silver(spark, tables_dir, ORDER_ITEMS_BY_ORDER)
    return current.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value", "shipping_limit_date_cnv", "_filename",
    )


def item_silver_upsert_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item silver keyed on (order id, item number): every item of an order survives."""
    current = _item_silver(spark, tables_dir, ORDER_ITEMS)
    return current.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "_filename"
    )


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid item row per configured key inside each file, before the upsert."""
    inputs = load_inputs(spark, tables_dir, ORDER_ITEMS_BY_ORDER)
    changes = silver_changes(staged(inputs), inputs.spec, inputs.rules)
    return changes.select(F.col("_filename").alias("file_name"), "order_id", "order_item_id", "shipping_limit_date")


def _order_partials(inputs: FeedInputs) -> DataFrame:
    return gold_partials(silver_rows(staged(inputs), inputs.rules), ORDERS.event_time)


def gold_count_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order counts where a later batch's count replaces the stored one."""
    inputs = load_inputs(spark, tables_dir, ORDERS)
    return gold_from_partials(_order_partials(inputs), ORDERS.event_time, mode="replace")


def gold_mode_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates where accumulated and replaced daily counts disagree."""
    inputs = load_inputs(spark, tables_dir, ORDERS)
    both = gold_modes(_order_partials(inputs), ORDERS.event_time)
    return both.where(F.col("accumulate_count") != F.col("replace_count"))


def daily_count_current_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders (not arrivals) per UTC purchase date."""
    current = current_orders(load_inputs(spark, tables_dir, ORDERS))
    return (
        current.groupBy(F.to_date("order_purchase_timestamp").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def current_orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per status, compared exactly."""
    current = current_orders(load_inputs(spark, tables_dir, ORDERS))
    return current.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def daily_count_of_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL values of the feed's count column per date of its group-by column (all arrivals)."""
    use_utc(spark)
    feed = load_feed(read_table(spark, tables_dir, "feed_config"), ORDERS.process_id)
    rows = read_table(spark, tables_dir, ORDERS.table)
    time_col = feed.groupbykey
    parser = ORDERS.time_columns.get(time_col)
    from tierflow.functions.timeparse import PARSERS

    parsed = rows.withColumn(time_col, PARSERS[parser](F.col(time_col)) if parser else F.col(time_col))
    return daily_count(parsed, time_col, time_col, feed.count_col)


def rows_by_source_file(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Current order silver rows whose version came from one landed file.

    ``file_name`` defaults to the earliest-landed orders file that holds rows.
    """
    inputs = load_inputs(spark, tables_dir, ORDERS)
    if file_name is None:
        with_rows = inputs.files.join(
            read_table(spark, tables_dir, ORDERS.table).select("file_name").distinct(), "file_name", "left_semi"
        )
        first = with_rows.orderBy("landed_at", "file_name").select("file_name").first()
        file_name = first.file_name if first else ""
    current = current_orders(inputs)
    return current.where(F.col("_filename") == F.lit(file_name)).select("order_id", "order_status", "order_purchase_timestamp")


def silver_conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order silver held to its declared schema; values that do not fit become NULL."""
    current = current_orders(load_inputs(spark, tables_dir, ORDERS))
    declared = [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp"),
        ("order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "timestamp"),
        ("order_delivered_customer_date", "timestamp"),
        ("order_estimated_delivery_date", "timestamp"),
        ("_filename", "string"),
    ]
    return current.select(
        *[F.col(c).try_cast(t).alias(c) for c, t in declared], F.lit("silver").alias("_record_type")
    )


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per orders file: arrived, valid, invalid and distinct keys, and keys still current in silver."""
    inputs = load_inputs(spark, tables_dir, ORDERS)
    tagged = staged(inputs)
    key = F.upper(F.col("order_id"))
    per_file = tagged.groupBy(F.col("_filename").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_record_type") == "silver").alias("valid_rows"),
        F.count_if(F.col("_record_type") == "invalid").alias("invalid_rows"),
        F.count_distinct(F.when(F.col("_record_type") == "silver", key)).alias("distinct_keys"),
    )
    current = current_orders(inputs).groupBy(F.col("_filename").alias("file_name")).agg(
        F.count(F.lit(1)).alias("current_keys")
    )
    return per_file.join(current, "file_name", "left").select(
        "file_name", "rows", "valid_rows", "invalid_rows", "distinct_keys",
        F.coalesce(F.col("current_keys"), F.lit(0)).cast("bigint").alias("current_keys"),
    )


def bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every orders batch, raw with lineage, to bronze (replay-safe); return bronze."""
    inputs = load_inputs(spark, tables_dir, ORDERS)
    layout = backfill(inputs, FeedLayout(new_run_root(spark, "orders_bronze"), inputs.feed.layer_base))
    bronze = read_layer(spark, layout.bronze)
    return bronze.select(*ORDERS.data_columns, "_filename", F.col("_batch_id").cast("bigint"))


def batch_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both feeds into one output root and return the shared audit log."""
    root = new_run_root(spark, "audit")
    for spec in (ORDER_ITEMS, ORDERS):
        inputs = load_inputs(spark, tables_dir, spec)
        backfill(inputs, FeedLayout(root, inputs.feed.layer_base))
    return audit_log(spark, root).select(
        "processid", "batchID", "filename", "file_table_import_status", "filecount", "file_error_records"
    )


def audit_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: files with rows, arrived rows, invalid rows and invalid rows lacking a key."""
    from tierflow.plans.rule_jobs import _staged_feed

    parts = []
    for spec in (ORDER_ITEMS, ORDERS):
        tagged = _staged_feed(spark, tables_dir, spec)
        invalid = F.col("_record_type") == "invalid"
        parts.append(
            tagged.agg(
                F.count_distinct("file_name").alias("files"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(invalid).alias("invalid_rows"),
                F.count_if(invalid & F.upper(F.col("order_id")).isNull()).alias("invalid_key_rows"),
            ).select(F.lit(spec.process_id).alias("process_id"), "*")
        )
    return parts[0].unionByName(parts[1])


def batch_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current item and order silver rows of the same key whose deadline lies 0-60 s after the purchase.

    An equi-join on the order key with the band as a residual condition, so
    Spark shuffles both sides on the key (or broadcasts a small side) instead
    of comparing all pairs.
    """
    orders = current_orders(load_inputs(spark, tables_dir, ORDERS)).select(
        F.col("order_id").alias("_order_key"), "order_purchase_timestamp"
    )
    items = _item_silver(spark, tables_dir, ORDER_ITEMS).select("order_id", "order_item_id", "shipping_limit_date")
    ship, bought = F.col("shipping_limit_date"), F.col("order_purchase_timestamp")
    cond = (F.col("order_id") == F.col("_order_key")) & (ship >= bought) & (ship <= bought + F.expr("INTERVAL 1 MINUTE"))
    return items.join(orders, cond, "inner").select("order_id", "order_item_id", "shipping_limit_date", "order_purchase_timestamp")


# Reference SQL (DuckDB) for the layer jobs.
_DISPLAY = "'%d-%b-%Y %H:%M:%S'"

ORDERS_SILVER_UPSERT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT k AS order_id, customer_id, order_status, pt AS order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       strftime(pt, {_DISPLAY}) AS order_purchase_timestamp_cnv, file_name AS _filename
FROM current_orders
"""

SILVER_UPSERT_KEEP_INVALID_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT k AS order_id, order_status, pt AS order_purchase_timestamp, file_name AS _filename,
       CASE WHEN k IS NULL OR pt IS NULL THEN 'invalid' ELSE 'silver' END AS _record_type
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY k ORDER BY batch_id DESC,
    (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
      + (order_delivered_customer_date IS NOT NULL)::INT DESC, order_id, order_status, pt) AS rn
  FROM order_rows)
WHERE rn = 1
"""

_ITEM_SILVER_SELECT = """k AS order_id, order_item_id, product_id, seller_id, dl AS shipping_limit_date, price, freight_value"""

ITEM_SILVER_UPSERT_BY_ORDER_SQL = f"""
WITH {ITEM_ROWS_CTE}
SELECT {_ITEM_SILVER_SELECT}, strftime(dl, {_DISPLAY}) AS shipping_limit_date_cnv, file_name AS _filename
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY batch_id DESC, order_item_id, order_id) AS rn FROM valid_items)
WHERE rn = 1
"""

ITEM_SILVER_UPSERT_COMPOSITE_SQL = f"""
WITH {ITEM_ROWS_CTE}
SELECT {_ITEM_SILVER_SELECT}, file_name AS _filename
FROM (SELECT *, row_number() OVER (PARTITION BY k, order_item_id ORDER BY batch_id DESC, order_id) AS rn FROM valid_items)
WHERE rn = 1
"""

DEDUP_BY_KEY_SQL = f"""
WITH {ITEM_ROWS_CTE}
SELECT file_name, k AS order_id, order_item_id, dl AS shipping_limit_date
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, k ORDER BY order_item_id, order_id) AS rn FROM valid_items)
WHERE rn = 1
"""

_ORDER_PARTIALS_CTE = ORDER_ROWS_CTE + """,
partials AS (SELECT CAST(pt AS DATE) AS d, batch_id, count(*) AS n FROM valid_orders GROUP BY 1, 2)
"""

GOLD_COUNT_REPLACE_SQL = f"""
WITH {_ORDER_PARTIALS_CTE}
SELECT d AS order_purchase_timestamp, CAST(arg_max(n, batch_id) AS INTEGER) AS count FROM partials GROUP BY d
"""

GOLD_MODE_DIFFERENCE_SQL = f"""
WITH {_ORDER_PARTIALS_CTE}
SELECT * FROM (
  SELECT d AS order_purchase_timestamp, CAST(sum(n) AS INTEGER) AS accumulate_count,
         CAST(arg_max(n, batch_id) AS INTEGER) AS replace_count
  FROM partials GROUP BY d)
WHERE accumulate_count <> replace_count
"""

DAILY_COUNT_CURRENT_SILVER_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(pt AS DATE) AS order_date, count(*) AS orders FROM current_orders GROUP BY 1
"""

CURRENT_ORDERS_BY_STATUS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_status, count(*) AS orders FROM current_orders GROUP BY 1
"""

DAILY_COUNT_OF_COLUMN_SQL = f"""
SELECT CAST(pt AS DATE) AS order_purchase_timestamp, CAST(count(order_id) AS INTEGER) AS count
FROM (SELECT *, {_day_first_sql('order_purchase_timestamp')} AS pt FROM order_feed) WHERE pt IS NOT NULL GROUP BY 1
"""

ROWS_BY_SOURCE_FILE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
first_file AS (
  SELECT file_name FROM order_files WHERE file_name IN (SELECT file_name FROM order_feed)
  ORDER BY landed_at, file_name LIMIT 1
)
SELECT k AS order_id, order_status, pt AS order_purchase_timestamp
FROM current_orders WHERE file_name = (SELECT file_name FROM first_file)
"""

SILVER_CONFORM_SCHEMA_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT k AS order_id, customer_id, order_status, pt AS order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       file_name AS _filename, 'silver' AS _record_type
FROM current_orders
"""

BRONZE_SILVER_RECONCILIATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT r.file_name, count(*) AS rows,
       count(*) FILTER (WHERE k IS NOT NULL AND pt IS NOT NULL) AS valid_rows,
       count(*) FILTER (WHERE k IS NULL OR pt IS NULL) AS invalid_rows,
       count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND pt IS NOT NULL) AS distinct_keys,
       coalesce(any_value(c.n), 0) AS current_keys
FROM order_rows r
LEFT JOIN (SELECT file_name, count(*) AS n FROM current_orders GROUP BY 1) c USING (file_name)
GROUP BY r.file_name
"""

BATCH_AUDIT_LOG_SQL = f"""
WITH {ORDER_ROWS_CTE}, {ITEM_ROWS_CTE}
SELECT 'pid02' AS processid, CAST(f.batch_id AS INTEGER) AS batchID, f.file_name AS filename,
       'processed' AS file_table_import_status,
       CAST(count(r.file_name) AS INTEGER) AS filecount,
       CAST(count(r.file_name) FILTER (WHERE r.k IS NULL OR r.pt IS NULL) AS INTEGER) AS file_error_records
FROM order_files f LEFT JOIN order_rows r USING (file_name) GROUP BY f.batch_id, f.file_name
UNION ALL
SELECT 'pid01', CAST(f.batch_id AS INTEGER), f.file_name, 'processed',
       CAST(count(r.file_name) AS INTEGER),
       CAST(count(r.file_name) FILTER (WHERE r.k IS NULL OR r.dl IS NULL) AS INTEGER)
FROM item_files f LEFT JOIN item_rows r USING (file_name) GROUP BY f.batch_id, f.file_name
"""

AUDIT_ERROR_COUNTS_SQL = f"""
SELECT 'pid01' AS process_id, count(DISTINCT file_name) AS files, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL OR {_iso_sql('shipping_limit_date')} IS NULL) AS invalid_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS invalid_key_rows
FROM order_item_feed
UNION ALL
SELECT 'pid02', count(DISTINCT file_name), count(*),
       count(*) FILTER (WHERE order_id IS NULL OR {_day_first_sql('order_purchase_timestamp')} IS NULL),
       count(*) FILTER (WHERE order_id IS NULL)
FROM order_feed
"""

BATCH_INTERVAL_JOIN_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {ITEM_ROWS_CTE},
current_items AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, order_item_id ORDER BY batch_id DESC, order_id) AS rn FROM valid_items)
  WHERE rn = 1
)
SELECT i.k AS order_id, i.order_item_id, i.dl AS shipping_limit_date, o.pt AS order_purchase_timestamp
FROM current_items i JOIN current_orders o ON i.k = o.k
WHERE i.dl >= o.pt AND i.dl <= o.pt + INTERVAL 1 MINUTE
"""
