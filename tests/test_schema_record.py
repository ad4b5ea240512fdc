"""The stored feed schema: new files only widen it, and old ones aren't opened again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tierflow.operators.merge import carry_absent_columns
from tierflow.sources.csvfiles import ranks_seen, read_files_by_header, value_rank


@pytest.fixture
def land(tmp_path):
    folder = tmp_path / "land"
    folder.mkdir()

    def write(name: str, text: str, landed: int) -> str:
        (folder / name).write_text(text)
        os.utime(folder / name, (landed, landed))
        return str(folder / name)

    return write


def test_values_that_do_not_fit_keep_their_text(spark, land):
    path = land("f.csv", 'id,price,name\n1,2.5,a\n2, on request,b\n3.5,,c\n4,1e3,\n', 1000)
    known = spark.createDataFrame([], "id int, price double, name string").schema
    rows = {r.name: (r.id, r.price, [tuple(x) for x in r._unfit or []]) for r in read_files_by_header(spark, [path], known).collect()}
    assert rows == {"a": (1, 2.5, []), "b": (2, None, [("price", " on request")]), "c": (None, None, [("id", "3.5")]), None: (4, 1000.0, [])}


def test_absent_column_keeps_the_earlier_value(spark):
    rows = [
        (0, "k", "old", 1, ["id", "who", "n"]), (1, "k", None, 2, ["id", "n"]),  # the last batch has no "who"
        (0, "m", "old", 1, ["id", "who", "n"]), (2, "m", None, 3, ["id", "who", "n"]),  # null replaces a value
        (1, "x", None, 4, ["id", "n"]), (1, None, None, 5, ["id", "n"]), (0, None, "no key", 6, ["id", "who", "n"]),
    ]
    changes = spark.createDataFrame(rows, "_batch_id long, id string, who string, n int, _columns array<string>")
    changes = changes.selectExpr("*", "CAST(_batch_id AS timestamp) _file_landed_at", "'f' _filename")
    got = {r.id: (r.who, r.n) for r in carry_absent_columns(changes, ["id"], ["who"]).collect()}
    assert got == {"k": ("old", 2), "m": (None, 3), "x": (None, 4), None: ("no key", 5)}


def test_only_text_shaped_like_a_number_is_cast_to_double(spark):
    kinds = {"7": 0, "3000000000": 1, "2.5": 2, "1e3": 2, "7d": 4, "NaN": 4, "2021-01-01 00:00:00": 3, "delivered": 4}
    rows = spark.createDataFrame(list(kinds.items()), "v string, kind int")
    assert rows.where(value_rank(F.col("v")) != F.col("kind")).count() == 0
    branches = rows.select(value_rank(F.col("v"))).columns[0].split("WHEN")
    double = next(branch for branch in branches if "AS DOUBLE" in branch)
    assert double.index("RLIKE") < double.index("AS DOUBLE")


def test_ranks_are_found_before_they_are_aggregated(spark):
    rows = spark.createDataFrame([("7", None), ("2.5", None), ("soon", None)], "v string, w string")
    seen = ranks_seen(rows, rows.columns)
    assert tuple(seen.first()) == (0b10101, None)
    plan = seen._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [("RLIKE" in line) for line in plan if "Aggregate" in line] == [False]


def test_each_text_is_read_as_a_number_once(spark, land):
    path = land("f.csv", "price,name\n2.5,a\nsoon,b\n", 1000)
    known = spark.createDataFrame([], "price double, name string").schema
    plan = read_files_by_header(spark, [path], known)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("as double)") == 1
