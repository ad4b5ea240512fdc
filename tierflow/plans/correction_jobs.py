"""Jobs that correct the orders layers after all landed files have been ingested."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.corrections import StoredFeed, accept_time_format, change_rules, withdraw_file
from tierflow.operators.erasure import erase_recorded, inactive_customers, record_erasure
from tierflow.operators.medallion import feed_keys, refresh_snapshots, stage_arrivals
from tierflow.operators.quality import checked_value
from tierflow.operators.storage import FeedLayout, write_partitions
from tierflow.plans.backfill import backfill, load_inputs
from tierflow.plans.control_jobs import add_control_rows, setup_control_tables
from tierflow.plans.feeds import ORDER_ITEMS, ORDERS, FeedSpec
from tierflow.plans.reference_sql import ITEM_ROWS_CTE, ORDER_ROWS_CTE
from tierflow.session import new_run_root
from tierflow.sources.control import COLUMN_RULES_DDL, load_rules
from tierflow.sources.feeds import read_table

WITHDRAWN_BEFORE = datetime(2022, 10, 1, tzinfo=timezone.utc)
RECOVERED_FORMAT = "yyyy-MM-dd HH:mm:ss"
ORDERED_SINCE = datetime(2021, 7, 1, tzinfo=timezone.utc)
# Process id, column, key, required, hashed, formatting rules, active.
CHANGED_ORDER_RULES = (
    ("pid02", "customer_id", None, "y", None, "{}", "y"),
    ("pid02", "order_status", None, None, None, "{1:'UPPER'}", "y"),
)


def ingested(spark: SparkSession, tables_dir: str, spec: FeedSpec, root: str) -> StoredFeed:
    """The feed's layers after all of its files, under ``root``."""
    inputs = load_inputs(spark, tables_dir, spec)
    layout = backfill(inputs, FeedLayout(root, inputs.feed.layer_base))
    return StoredFeed(spark, inputs.feed, spec, inputs.rules, layout)


def landed_file_withdrawal(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Withdraw a wrongly delivered orders file, by default the last with rows before October 2022; silver afterwards."""
    stored = ingested(spark, tables_dir, ORDERS, new_run_root(spark, "withdrawal"))
    if file_name is None:
        earlier = stored.bronze().where(F.col("_file_landed_at") < F.lit(WITHDRAWN_BEFORE))
        file_name = earlier.agg(F.max_by("_filename", "_batch_id")).first()[0]
    if file_name is not None:
        withdraw_file(stored, file_name)
    return stored.silver().select("order_id", "order_purchase_timestamp", "_filename")


def quarantine_replay(spark: SparkSession, tables_dir: str, time_format: str = RECOVERED_FORMAT) -> DataFrame:
    """Accept one more format of the purchase time and recover quarantined orders; silver afterwards."""
    stored = ingested(spark, tables_dir, ORDERS, new_run_root(spark, "quarantine_replay"))
    return accept_time_format(stored, ORDERS.event_time, time_format).silver().select("order_id", "order_purchase_timestamp", "_filename")


def rule_change_rebuild(spark: SparkSession, tables_dir: str, rows: tuple[tuple, ...] = CHANGED_ORDER_RULES) -> DataFrame:
    """Add column rules to the control table after an ingest and bring the layers in line; silver afterwards."""
    root = new_run_root(spark, "rule_change")
    stored = ingested(spark, tables_dir, ORDERS, root)
    database = "tierflow_rules_" + root.rsplit("-", 1)[-1]
    setup_control_tables(spark, read_table(spark, tables_dir, "feed_config"), read_table(spark, tables_dir, "column_rules"), database, f"{root}/control")
    add_control_rows(spark, f"{database}.column_rules", spark.createDataFrame(list(rows), COLUMN_RULES_DDL))
    changed = change_rules(stored, load_rules(spark.table(f"{database}.column_rules"), ORDERS.process_id))
    return changed.silver().select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "_filename")


def inactive_customer_erasure(spark: SparkSession, tables_dir: str, ordered_since: datetime = ORDERED_SINCE) -> DataFrame:
    """Erase customers without an order since ``ordered_since`` from both feeds; rows removed and left per layer."""
    root = new_run_root(spark, "erasure")
    feeds = [ingested(spark, tables_dir, spec, root) for spec in (ORDERS, ORDER_ITEMS)]
    orders, items = (feed.silver() for feed in feeds)
    joined = items.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
    write_partitions(joined, f"{root}/joined_gold", rebalance=True)
    report = erase_inactive(feeds, ordered_since, joined_gold=f"{root}/joined_gold")
    return spark.createDataFrame(report, "process_id string, layer string, rows_removed bigint, rows_left bigint")


def erase_inactive(feeds: list[StoredFeed], ordered_since: datetime, joined_gold: str | None = None) -> list[tuple[str, str, int, int]]:
    """Erase inactive customers of the first feed from all ``feeds``, which share a root; the second run removes nothing."""
    orders, root = feeds[0], feeds[0].layout.root
    arrived = stage_arrivals(orders.bronze(), orders.spec, orders.spec.complete(orders.rules))
    customers = inactive_customers(arrived, checked_value(arrived, orders.spec.event_time), ordered_since)
    record_erasure(arrived, customers, root)
    report = []
    # Orders' bronze tells who is inactive, so it goes last.
    for feed in reversed(feeds):
        before = feed.silver().count()
        erase_recorded(feed.spark, root, feed.layout.silver_changes)
        refresh_snapshots(feed.spark, feed.layout, feed_keys(feed.spec, feed.spec.complete(feed.rules)), since=0)
        left = feed.silver().count()
        report.append((feed.feed.process_id, "silver", before - left, left))
        for layer in ("quarantine", "bronze"):
            report.append((feed.feed.process_id, layer, *erase_recorded(feed.spark, root, feed.layout.path(layer))))
    if joined_gold is not None:
        erase_recorded(orders.spark, root, joined_gold)
    return report


# Reference SQL (DuckDB): a fresh ingest under the corrected settings gives the same silver.
_CHOICE = """
  (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
    + (order_delivered_customer_date IS NOT NULL)::INT DESC, pt DESC"""

LANDED_FILE_WITHDRAWAL_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT k AS order_id, pt AS order_purchase_timestamp, file_name AS _filename FROM valid_orders
WHERE file_name IS DISTINCT FROM (SELECT max_by(file_name, batch_id) FROM order_rows WHERE landed_at < TIMESTAMPTZ '2022-10-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY k ORDER BY batch_id DESC, {_CHOICE}) = 1
"""

QUARANTINE_REPLAY_SQL = f"""
WITH {ORDER_ROWS_CTE},
parsed AS (
  SELECT * REPLACE (coalesce(pt, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS pt)
  FROM order_rows
)
SELECT k AS order_id, pt AS order_purchase_timestamp, file_name AS _filename FROM parsed WHERE k IS NOT NULL AND pt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY batch_id DESC, {_CHOICE}) = 1
"""

RULE_CHANGE_REBUILD_SQL = f"""
WITH {ORDER_ROWS_CTE}
SELECT k AS order_id, customer_id, upper(order_status) AS order_status, pt AS order_purchase_timestamp, file_name AS _filename
FROM valid_orders WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY batch_id DESC, {_CHOICE}, customer_id DESC, upper(order_status) DESC NULLS LAST) = 1
"""

INACTIVE_CUSTOMER_ERASURE_SQL = f"""
WITH {ORDER_ROWS_CTE}, {ITEM_ROWS_CTE},
inactive AS (
  SELECT customer_id FROM order_rows WHERE customer_id IS NOT NULL GROUP BY 1 HAVING max(pt) < TIMESTAMP '2021-07-01'
),
erased AS (SELECT DISTINCT k FROM order_rows WHERE k IS NOT NULL AND customer_id IN (FROM inactive)),
marked AS (
  SELECT 'pid02' AS process_id, k, 0 AS item, k IS NOT NULL AND pt IS NOT NULL AS valid,
         coalesce(k IN (FROM erased), false) OR coalesce(customer_id IN (FROM inactive), false) AS gone FROM order_rows
  UNION ALL
  SELECT 'pid01', k, order_item_id, k IS NOT NULL AND dl IS NOT NULL, coalesce(k IN (FROM erased), false) FROM item_rows
),
layers AS (
  SELECT process_id, 'bronze' AS layer, gone FROM marked
  UNION ALL SELECT process_id, 'quarantine', gone FROM marked WHERE NOT valid
  UNION ALL SELECT process_id, 'silver', bool_or(gone) FROM marked WHERE valid GROUP BY process_id, k, item
)
SELECT process_id, layer, count(*) FILTER (WHERE gone) AS rows_removed, count(*) FILTER (WHERE NOT gone) AS rows_left FROM layers GROUP BY 1, 2
"""
