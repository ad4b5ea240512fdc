"""Jobs that show one parsing, formatting or validation step over the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.rules import hash_value, number_format, strip_special_chars, upper
from tierflow.functions.timeparse import display_text, parse_day_first, parse_iso
from tierflow.operators.quality import formatted_rows, quarantine_rows, stage
from tierflow.plans.feeds import ORDER_ITEMS, ORDERS, FeedSpec
from tierflow.plans.reference_sql import day_first as _day_first_sql
from tierflow.plans.reference_sql import iso as _iso_sql
from tierflow.session import use_utc
from tierflow.sources.control import load_rules
from tierflow.sources.feeds import read_table

# Reference SQL (DuckDB): day-first purchase text and its parsed time.
PARSE_TIMESTAMP_SQL = r"""
SELECT DISTINCT order_purchase_timestamp,
  CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
       THEN coalesce(try_strptime(order_purchase_timestamp, '%d-%m-%Y %H:%M:%S'), try_strptime(order_purchase_timestamp, '%d-%m-%Y %H:%M'))
  END AS purchase_time
FROM order_feed
"""

# Reference SQL (DuckDB): ISO deadline text and its parsed time.
CAST_SHIPPING_LIMIT_SQL = r"""
SELECT DISTINCT shipping_limit_date,
  CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP)
  END AS deadline
FROM order_item_feed
"""

# Reference SQL (DuckDB): whole-row distinct of the arrived order rows.
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM order_feed"


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct purchase text beside its parsed UTC time (NULL when malformed)."""
    use_utc(spark)
    rows = read_table(spark, tables_dir, "order_feed")
    return rows.select("order_purchase_timestamp").distinct().withColumn(
        "purchase_time", parse_day_first("order_purchase_timestamp")
    )


def cast_shipping_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct deadline text beside its parsed UTC time (NULL when malformed)."""
    use_utc(spark)
    rows = read_table(spark, tables_dir, "order_item_feed")
    return rows.select("shipping_limit_date").distinct().withColumn("deadline", parse_iso("shipping_limit_date"))


def rule_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' distinct raw order ids beside their upper-cased form."""
    parts = []
    for spec in (ORDERS, ORDER_ITEMS):
        ids = read_table(spark, tables_dir, spec.table).select("order_id").distinct()
        parts.append(ids.select(F.lit(spec.process_id).alias("process_id"), "order_id", upper(F.col("order_id")).alias("order_id_upper")))
    return parts[0].unionByName(parts[1])


def rule_strip_special_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order status with punctuation, quotes and control characters removed."""
    rows = read_table(spark, tables_dir, "order_feed")
    return (
        rows.where(F.col("order_status").isNotNull())
        .select("order_status")
        .distinct()
        .withColumn("order_status_clean", strip_special_chars(F.col("order_status")))
    )


def rule_hash_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of every distinct raw value of each column flagged for hashing (orders feed)."""
    rules = load_rules(read_table(spark, tables_dir, "column_rules"), ORDERS.process_id)
    rows = read_table(spark, tables_dir, ORDERS.table)
    cols = [c for c in rules.hashed_columns if c in rows.columns]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    values = rows.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull()).distinct()
    return values.withColumn("value_hash", hash_value(F.col("value")))


def rule_number_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NUMBER_FORMAT over every item-feed column some pid01 rule lists it for.

    Values are rendered as grouped text (``1,234.50``) and read back as
    decimals; malformed text would come back NULL.
    """
    all_rules = read_table(spark, tables_dir, "column_rules")
    from tierflow.functions.rulemap import rule_entries

    listed = (
        all_rules.where(F.col("process_id") == ORDER_ITEMS.process_id)
        .select("col_name", F.explode(rule_entries("formatting_rules")).alias("e"))
        .where(F.col("e.name") == "NUMBER_FORMAT")
        .select("col_name")
        .distinct()
        .collect()
    )
    rows = read_table(spark, tables_dir, ORDER_ITEMS.table)
    cols = sorted(r.col_name for r in listed if r.col_name in rows.columns)
    if not cols:
        return spark.createDataFrame([], "col_name string, value string, number decimal(38,6)")
    texts = F.explode(
        F.array(*[F.struct(F.lit(c).alias("col_name"), F.format_number(F.col(c).cast("double"), 2).alias("value")) for c in cols])
    )
    values = rows.select(texts.alias("t")).select("t.*").distinct()
    return values.withColumn("number", number_format(F.col("value")))


def rule_format_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's distinct parsed event times with their display text."""
    use_utc(spark)
    parts = []
    for spec, parser in ((ORDERS, parse_day_first), (ORDER_ITEMS, parse_iso)):
        times = read_table(spark, tables_dir, spec.table).select(parser(spec.event_time).alias("event_time"))
        parts.append(
            times.where(F.col("event_time").isNotNull())
            .distinct()
            .select(F.lit(spec.process_id).alias("process_id"), "event_time", display_text("event_time").alias("event_time_cnv"))
        )
    return parts[0].unionByName(parts[1])


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row distinct of the arrived order rows (NULLs equal, text exact)."""
    return read_table(spark, tables_dir, "order_feed").distinct()


def _staged_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec, configured_only: bool = False) -> DataFrame:
    """All rows of a feed table, times parsed and tagged by its active rules."""
    use_utc(spark)
    rules = load_rules(read_table(spark, tables_dir, "column_rules"), spec.process_id)
    rules = rules if configured_only else spec.complete(rules)
    rows = read_table(spark, tables_dir, spec.table)
    return stage(rows, spec.time_columns, rules.key_columns, rules.required_columns)


def required_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row tagged 'silver', or 'invalid' when any required value is NULL after parsing."""
    staged = _staged_feed(spark, tables_dir, ORDERS, configured_only=True)
    return staged.select("order_id", "order_purchase_timestamp", "file_name", "_record_type")


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: invalid order rows as they arrived, with the checks they failed."""
    q = quarantine_rows(_staged_feed(spark, tables_dir, ORDERS))
    return q.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "file_name",
        F.col("_failed_columns").alias("failed_columns"),
    )


def apply_rule_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid order rows after each column's active rules, applied in ordinal order."""
    rules = ORDERS.complete(load_rules(read_table(spark, tables_dir, "column_rules"), ORDERS.process_id))
    rows = formatted_rows(_staged_feed(spark, tables_dir, ORDERS), rules.chain)
    return rows.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_purchase_timestamp_cnv", "file_name"
    )


def key_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased order keys that arrive under two or more raw spellings, per feed."""
    parts = []
    for spec in (ORDERS, ORDER_ITEMS):
        rows = read_table(spark, tables_dir, spec.table).where(F.col("order_id").isNotNull())
        grouped = rows.groupBy(upper(F.col("order_id")).alias("order_key")).agg(
            F.array_sort(F.collect_set("order_id")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
        )
        parts.append(
            grouped.where(F.size("spellings") >= 2).select(
                F.lit(spec.process_id).alias("process_id"), "order_key", "spellings", "rows"
            )
        )
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) for the rule and validation jobs.

RULE_UPPER_SQL = """
SELECT 'pid02' AS process_id, order_id, upper(order_id) AS order_id_upper FROM (SELECT DISTINCT order_id FROM order_feed)
UNION ALL
SELECT 'pid01' AS process_id, order_id, upper(order_id) AS order_id_upper FROM (SELECT DISTINCT order_id FROM order_item_feed)
"""

RULE_STRIP_SPECIAL_CHARS_SQL = r"""
SELECT DISTINCT order_status, regexp_replace(order_status, '[^\p{L}\p{Nd} ]', '', 'g') AS order_status_clean
FROM order_feed WHERE order_status IS NOT NULL
"""

RULE_HASH_COLUMN_SQL = """
WITH cols AS (
  SELECT DISTINCT col_name FROM column_rules WHERE process_id = 'pid02' AND active = 'y' AND convert_hash = 'y'
),
vals AS (
  SELECT 'order_id' AS col_name, order_id AS value FROM order_feed
  UNION SELECT 'customer_id', customer_id FROM order_feed
  UNION SELECT 'order_status', order_status FROM order_feed
  UNION SELECT 'order_purchase_timestamp', order_purchase_timestamp FROM order_feed
)
SELECT DISTINCT v.col_name, v.value, sha256(v.value) AS value_hash
FROM vals v JOIN cols USING (col_name) WHERE v.value IS NOT NULL
"""

REQUIRED_NULL_CHECK_SQL = f"""
SELECT order_id, order_purchase_timestamp, file_name,
       CASE WHEN order_id IS NULL OR {_day_first_sql('order_purchase_timestamp')} IS NULL THEN 'invalid' ELSE 'silver' END AS _record_type
FROM order_feed
"""

QUARANTINE_SPLIT_SQL = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, file_name,
       list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END,
                    CASE WHEN pt IS NULL THEN 'order_purchase_timestamp' END], lambda x: x IS NOT NULL) AS failed_columns
FROM (SELECT *, {_day_first_sql('order_purchase_timestamp')} AS pt FROM order_feed)
WHERE order_id IS NULL OR pt IS NULL
"""

APPLY_RULE_CHAIN_SQL = f"""
SELECT upper(order_id) AS order_id, customer_id, order_status, pt AS order_purchase_timestamp,
       strftime(pt, '%d-%b-%Y %H:%M:%S') AS order_purchase_timestamp_cnv, file_name
FROM (SELECT *, {_day_first_sql('order_purchase_timestamp')} AS pt FROM order_feed)
WHERE order_id IS NOT NULL AND pt IS NOT NULL
"""

RULE_FORMAT_DATETIME_SQL = f"""
SELECT DISTINCT 'pid02' AS process_id, t AS event_time, strftime(t, '%d-%b-%Y %H:%M:%S') AS event_time_cnv
FROM (SELECT {_day_first_sql('order_purchase_timestamp')} AS t FROM order_feed) WHERE t IS NOT NULL
UNION ALL
SELECT DISTINCT 'pid01', t, strftime(t, '%d-%b-%Y %H:%M:%S')
FROM (SELECT {_iso_sql('shipping_limit_date')} AS t FROM order_item_feed) WHERE t IS NOT NULL
"""

KEY_CASE_COLLISIONS_SQL = """
SELECT 'pid02' AS process_id, upper(order_id) AS order_key, list_sort(list(DISTINCT order_id)) AS spellings, count(*) AS rows
FROM order_feed WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT order_id) >= 2
UNION ALL
SELECT 'pid01', upper(order_id), list_sort(list(DISTINCT order_id)), count(*)
FROM order_item_feed WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT order_id) >= 2
"""
