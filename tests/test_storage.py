"""Replays, unfinished snapshots and wide or oddly filled CSV files."""

from __future__ import annotations

from tierflow.functions.timeparse import parse_iso
from tierflow.operators.medallion import latest_snapshot
from tierflow.operators.storage import FeedLayout, read_layer, write_partitions
from tierflow.sources.csvfiles import infer_header_schemas


def test_redone_batch_without_rows_clears_its_partition(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    rows = spark.createDataFrame([(1, 0), (2, 0)], "id int, _batch_id long")
    write_partitions(rows, path, batch_id=0)
    write_partitions(rows.withColumn("_batch_id", rows["_batch_id"] + 1), path, batch_id=1)
    write_partitions(rows.where("false"), path, batch_id=0)
    assert sorted(map(tuple, read_layer(spark, path).collect())) == [(1, 1), (2, 1)]


def test_layer_without_any_row_can_be_read(spark, tmp_path):
    write_partitions(spark.createDataFrame([], "id int, _batch_id long"), str(tmp_path / "quarantine"), batch_id=0)
    assert read_layer(spark, str(tmp_path / "quarantine")).count() == 0


def test_unfinished_snapshot_is_ignored(spark, tmp_path):
    layout = FeedLayout(str(tmp_path), "orders")
    spark.range(3).write.parquet(f"{layout.silver_snapshots}/upto=2")
    (tmp_path / "orders_silver_snapshots" / "upto=5").mkdir()
    assert latest_snapshot(spark, layout)[0] == 2


def test_inference_keeps_every_column_and_takes_no_suffix_for_a_number(spark, tmp_path):
    names = [f"c{i}" for i in range(140)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(["7d", "1.5", *["3"] * 138]) + "\n")
    found = {r.column_name: r.data_type for r in infer_header_schemas(spark, str(tmp_path), "*.csv").collect()}
    assert len(found) == 140 and (found["c0"], found["c1"], found["c139"]) == ("string", "double", "int")


def test_time_text_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2021-01-02 03:04:05",), ("2021-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso("t")).collect()] == [False, True]
