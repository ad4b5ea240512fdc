"""Shared DuckDB SQL fragments used by the reference SQL of the jobs.

Each job module keeps its own reference query as a top-level constant built
from these pieces; the tests run it over the same Parquet tables and compare
it with the Spark result.
"""

# Day-first purchase text -> timestamp (NULL unless the exact shape parses).
DAY_FIRST_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
    "THEN coalesce(try_strptime({c}, '%d-%m-%Y %H:%M:%S'), try_strptime({c}, '%d-%m-%Y %H:%M')) END"
)

# ISO deadline text -> timestamp (space or T, optional 1-6 digit fraction).
ISO_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
    "THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
)


def day_first(c: str) -> str:
    return DAY_FIRST_SQL.format(c=c)


def iso(c: str) -> str:
    return ISO_SQL.format(c=c)


# Order rows with batch id (file position), upper-cased key and parsed time.
ORDER_ROWS_CTE = f"""
order_files AS (
  SELECT file_name, landed_at, row_number() OVER (ORDER BY landed_at, file_name) - 1 AS batch_id
  FROM landing_files WHERE process_id = 'pid02'
),
order_rows AS (
  SELECT o.*, upper(o.order_id) AS k, {day_first('o.order_purchase_timestamp')} AS pt, f.batch_id, f.landed_at
  FROM order_feed o JOIN order_files f USING (file_name)
),
valid_orders AS (SELECT * FROM order_rows WHERE k IS NOT NULL AND pt IS NOT NULL)
"""

# Current order silver: last batch wins, then the most complete lifecycle.
CURRENT_ORDERS_CTE = ORDER_ROWS_CTE + """,
current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY k ORDER BY batch_id DESC,
      (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
        + (order_delivered_customer_date IS NOT NULL)::INT DESC,
      order_id) AS rn
    FROM valid_orders) WHERE rn = 1
)
"""

# Item rows with batch id, upper-cased key and parsed deadline.
ITEM_ROWS_CTE = f"""
item_files AS (
  SELECT file_name, landed_at, row_number() OVER (ORDER BY landed_at, file_name) - 1 AS batch_id
  FROM landing_files WHERE process_id = 'pid01'
),
item_rows AS (
  SELECT i.*, upper(i.order_id) AS k, {iso('i.shipping_limit_date')} AS dl, f.batch_id
  FROM order_item_feed i JOIN item_files f USING (file_name)
),
valid_items AS (SELECT * FROM item_rows WHERE k IS NOT NULL AND dl IS NOT NULL)
"""
