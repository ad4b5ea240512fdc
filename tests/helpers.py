"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("order_feed", "order_item_feed", "landing_files", "feed_config", "column_rules", "orders")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, ignore=lambda r: False):
    got = multiset(r for r in (tuple(x) for x in spark_df.collect()))
    want = multiset(expected_rows)
    got = Counter({k: v for k, v in got.items() if not ignore(k)})
    want = Counter({k: v for k, v in want.items() if not ignore(k)})
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
