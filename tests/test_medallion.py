"""The per-batch fan-out on a small invented feed, through the batch and streaming paths.

Rows are made up for the test: key order_id (UPPER rule), required status and
purchased; within a batch the latest purchase wins.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tierflow.operators.lineage import add_lineage
from tierflow.operators.medallion import IngestOptions, audit_log, current_silver, gold_table, process_arrivals
from tierflow.operators.storage import FeedLayout, read_layer
from tierflow.plans.feeds import FeedSpec
from tierflow.sources.control import FeedConfig, RuleSet

SPEC = FeedSpec(
    process_id="t01",
    table="test_feed",
    data_columns=("order_id", "status", "purchased"),
    time_columns={"purchased": "iso"},
    event_time="purchased",
    preference=lambda: [F.col("purchased")],
)
RULES = RuleSet("t01", ("order_id",), ("purchased", "status"), (), {"order_id": ("UPPER",), "purchased": ("CONVERT_DTTM_FORMAT",)})
FEED = FeedConfig(
    process_id="t01", source_bucket_path="landing/", source_file_format="csv", source_file_pattern="t_*.csv",
    sink_delta_table="default.t_bronze", column_delimeter=",", preprocessing_steps=None, min_number_of_records=None,
    max_latency_hours=None, checkpoint=None, groupbykey="purchased", count_col="order_id",
)
BATCHES = [
    [("a1", "created", "2020-03-04 05:06:07"), ("A1", "approved", "2020-03-04 05:07:00"),
     ("b2", None, "2020-03-04 09:00:00"), ("c3", "created", None)],
    [("a1", "shipped", "2020-03-04 05:07:00"), ("d4", "created", "2020-03-05 10:00:00")],
]


def _arrivals(spark, batch_ids):
    rows = [
        (*r, f"t_{b}.csv", dt.datetime(2020, 3, 6 + b), b)
        for b in batch_ids
        for r in BATCHES[b]
    ]
    df = spark.createDataFrame(rows, "order_id string, status string, purchased string, file string, _file_landed_at timestamp, _batch_id bigint")
    return add_lineage(df, F.col("file"), F.current_timestamp(), "t01").drop("file")


def _files(spark, batch_ids):
    return spark.createDataFrame([(b, f"t_{b}.csv", None) for b in batch_ids], "_batch_id bigint, _filename string, file_size bigint")


def _check_layers(spark, layout):
    assert read_layer(spark, layout.bronze).count() == 6
    assert read_layer(spark, layout.quarantine).count() == 2
    silver = {r.order_id: r.status for r in current_silver(spark, layout, ("order_id",)).collect()}
    assert silver == {"A1": "shipped", "D4": "created"}
    acc = {str(r.purchased): r["count"] for r in gold_table(spark, layout, "purchased").collect()}
    rep = {str(r.purchased): r["count"] for r in gold_table(spark, layout, "purchased", "replace").collect()}
    assert acc == {"2020-03-04": 3, "2020-03-05": 1}
    assert rep == {"2020-03-04": 1, "2020-03-05": 1}
    log = {r.batchID: (r.filecount, r.file_error_records) for r in audit_log(spark, layout.root).collect()}
    assert log == {0: (4, 2), 1: (2, 0)}


@pytest.fixture
def root(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    base = base[len("file:"):] if base.startswith("file:") else base
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="medallion-", dir=base)


def test_batch_path_and_replay(spark, root):
    layout = FeedLayout(root, "t")
    process_arrivals(_arrivals(spark, [0, 1]), _files(spark, [0, 1]), SPEC, RULES, FEED, layout)
    _check_layers(spark, layout)
    # Replaying batch 1 leaves every table as it was.
    process_arrivals(_arrivals(spark, [1]), _files(spark, [1]), SPEC, RULES, FEED, layout)
    _check_layers(spark, layout)


def test_batch_by_batch_equals_all_at_once(spark, root):
    layout = FeedLayout(root, "t")
    for b in (0, 1):
        process_arrivals(_arrivals(spark, [b]), _files(spark, [b]), SPEC, RULES, FEED, layout, IngestOptions(parallel_writes=False))
    _check_layers(spark, layout)
