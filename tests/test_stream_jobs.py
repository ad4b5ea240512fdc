"""Streaming jobs over silver change tables, against reference SQL and the batch join."""

from __future__ import annotations

import pytest
from tierflow.streaming.replay import lay_out_by_time, slice_rows


def _keys(df, col):
    return sorted(r[0] for r in df.select(col).distinct().collect())


def test_replay_reads_one_time_slice_and_resumes(spark, tmp_path):
    rows = spark.createDataFrame([(f"2021-{m:02d}-03 00:00:00", m) for m in range(1, 10)] + [(None, 0)], "t string, m int").selectExpr("CAST(t AS timestamp) t", "m")
    path = str(tmp_path / "by_time")
    slices = lay_out_by_time(rows, "t", "quarter", path)
    assert slices == ["2021-01-01T000000", "2021-04-01T000000", "2021-07-01T000000"]
    part = slice_rows(spark, path, slices[1], rows.schema)
    assert sorted(r.m for r in part.collect()) == [4, 5, 6] and all(f"_slice={slices[1]}" in f for f in part.inputFiles())
    assert lay_out_by_time(rows.limit(0), "t", "quarter", path) == slices  # not written again
