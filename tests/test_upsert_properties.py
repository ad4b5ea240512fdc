"""Properties of dedup and upsert on small generated tables (NULL keys included)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierflow.operators.merge import dedup_by_key, latest_per_key, upsert

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 3), st.integers(0, 9)), min_size=0, max_size=12)
SCHEMA = "k string, _batch_id bigint, v int"
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(rows=ROWS)
def test_latest_per_key_takes_the_last_batch(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: (r._batch_id, r.v) for r in latest_per_key(df, ["k"], [F.col("_batch_id")]).collect()}
    want = {}
    for k, b, v in rows:
        if k not in want or (b, v) > want[k]:
            want[k] = (b, v)
    assert got == want


@FAST
@given(rows=ROWS)
def test_dedup_keeps_one_row_per_key_and_batch(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = dedup_by_key(df, ["k"], [F.col("v")]).collect()
    assert Counter((r.k, r._batch_id) for r in got) == Counter({kb: 1 for kb in {(k, b) for k, b, _ in rows}})
    for r in got:
        assert r.v == max(v for k, b, v in rows if k == r.k and b == r._batch_id)


@FAST
@given(target=ROWS, updates=ROWS)
def test_upsert_is_idempotent_and_replaces_matches(spark, target, updates):
    t = latest_per_key(spark.createDataFrame(target, SCHEMA), ["k"], [F.col("_batch_id")])
    u = latest_per_key(spark.createDataFrame(updates, SCHEMA), ["k"], [F.col("_batch_id")])
    once = upsert(t, u, ["k"])
    twice = upsert(once, u, ["k"])
    rows_once = sorted(once.select("k", "_batch_id", "v").collect(), key=lambda r: (r.k is None, r.k or ""))
    rows_twice = sorted(twice.select("k", "_batch_id", "v").collect(), key=lambda r: (r.k is None, r.k or ""))
    assert rows_once == rows_twice
    model = {r.k: (r._batch_id, r.v) for r in t.collect()}
    model.update({r.k: (r._batch_id, r.v) for r in u.collect()})
    assert {r.k: (r._batch_id, r.v) for r in rows_once} == model
    assert len(rows_once) == len(model)


def test_empty_key_list_is_refused(spark):
    import pytest

    df = spark.createDataFrame([("a", 0, 1)], SCHEMA)
    with pytest.raises(ValueError):
        dedup_by_key(df, [])
