"""Erasing customers and the sales table, against reference SQL and their own laws."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from tests.helpers import assert_same_rows, multiset
from tierflow.operators.medallion import gold_table
from tierflow.operators.sales_gold import SalesGold
from tierflow.operators.storage import FeedLayout
from tierflow.plans import correction_jobs
from tierflow.plans.backfill import backfill, landed_between, load_inputs
from tierflow.plans.feeds import ORDER_ITEMS, ORDERS
from tierflow.session import new_run_root


def test_erased_rows_stay_away(spark, sf0001):
    root = new_run_root(spark, "erasure")
    feeds = [correction_jobs.ingested(spark, sf0001, spec, root) for spec in (ORDERS, ORDER_ITEMS)]

    def gold():
        return multiset(gold_table(spark, feeds[0].layout, ORDERS.event_time).collect())

    counted = gold()
    first = correction_jobs.erase_inactive(feeds, correction_jobs.ORDERED_SINCE)
    assert all(removed > 0 for _, layer, removed, _ in first if layer != "quarantine") and gold() == counted
    left = [(pid, layer, 0, rows) for pid, layer, _, rows in first]
    assert correction_jobs.erase_inactive(feeds, correction_jobs.ORDERED_SINCE) == left
    for spec in (ORDERS, ORDER_ITEMS):  # all files are sent again
        correction_jobs.ingested(spark, sf0001, spec, root)
    assert correction_jobs.erase_inactive(feeds, correction_jobs.ORDERED_SINCE) == left


def test_sales_do_not_depend_on_the_order_of_updates(spark, sf0001):
    root = new_run_root(spark, "sales")
    orders, items = (load_inputs(spark, sf0001, spec) for spec in (ORDERS, ORDER_ITEMS))
    layouts = [FeedLayout(root, inputs.feed.layer_base) for inputs in (orders, items)]
    gold = SalesGold(spark, *layouts, f"{root}/stepwise")
    bounds = [datetime(2021, 1, 1, tzinfo=timezone.utc), datetime(2021, 9, 1, tzinfo=timezone.utc), datetime(2022, 5, 1, tzinfo=timezone.utc), None]
    backfill(items, layouts[1])
    assert not gold.update()  # items wait for their orders
    for since, until in zip(bounds, bounds[1:]):
        backfill(landed_between(orders, since, until), layouts[0])
        assert gold.update() and not gold.update()
    backfill(landed_between(orders, bounds[2]), layouts[0])  # files are replayed
    assert not gold.update()
    at_once = SalesGold(spark, *layouts, f"{root}/at_once")
    assert at_once.update()
    assert_same_rows(gold.table(), [tuple(r) for r in at_once.table().collect()])
