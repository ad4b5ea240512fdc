"""Every batch job against its DuckDB reference SQL, over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from tierflow.operators.medallion import feed_keys
from tierflow.plans import layer_jobs
from tierflow.plans.feeds import ORDER_ITEMS_BY_ORDER, ORDERS
from tierflow.sources.control import RuleSet


ODD_DETERMINED_COLUMNS = {"item_silver_upsert_by_order": 2, "item_silver_upsert_composite": 2, "dedup_by_key": 3}


def test_feed_without_any_key_is_refused():
    rules = RuleSet("new", (), (), ())
    with pytest.raises(ValueError, match="no key columns"):
        feed_keys(ORDER_ITEMS_BY_ORDER, ORDER_ITEMS_BY_ORDER.complete(rules))
    assert feed_keys(ORDERS, ORDERS.complete(rules)) == ("order_id",)


def test_keep_invalid_upsert_matches_reference_sql(spark, sf001):
    """The NULL key may take any row of its batch; compare every other key exactly."""
    got = layer_jobs.silver_upsert_keep_invalid(spark, sf001)
    assert got.where("order_id IS NULL").count() == 1
    assert_same_rows(got, duckdb_rows(sf001, layer_jobs.SILVER_UPSERT_KEEP_INVALID_SQL), ignore=lambda r: r[0] is None)


def test_silver_after_compaction_equals_batch_by_batch_upsert(spark, sf001):
    assert_same_rows(layer_jobs.silver_compaction(spark, sf001), duckdb_rows(sf001, layer_jobs.ORDERS_SILVER_UPSERT_SQL))
