"""Tables that the corpus operators read, write between steps and order globally."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.session import hadoop_delete, new_run_root

ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = "16m"
# Workers serve one step after another: large buffers go back to the system as soon as they are free.
_WORKER_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_MMAP_THRESHOLD_": str(1 << 20), "MALLOC_TRIM_THRESHOLD_": str(1 << 20)}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


_scratch: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared checkpoint folder once and go on from there.

    Later steps then neither repeat the work nor depend on an executor that has
    computed it.
    """
    path = new_run_root(df.sparkSession, name)
    if _scratch:
        _scratch[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete what ``stored`` writes inside the block when it ends.

    The block gets a function like ``stored`` for the tables that are to outlast it.
    """

    def result(df: DataFrame, name: str) -> DataFrame:
        found = stored(df, name)
        paths = _scratch[-1]
        outer = paths.pop()
        if len(_scratch) > 1:
            _scratch[-2].append(outer)
        return found

    _scratch.append([])
    try:
        yield result
    finally:
        for path in _scratch.pop():
            hadoop_delete(spark, path)


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from a checkout, and give them small batches.

    Small batches bound a worker's memory when texts are long.
    """
    spark.sparkContext.environment.update(_WORKER_MEMORY)
    here = str(Path(__file__).resolve().parents[2])
    path = spark.sparkContext.environment.get("PYTHONPATH", "")
    if here not in path.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [path, here]))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def with_running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add columns with the sums over all rows that come earlier in a global order.

    Rows are dealt out by ranges of the order. Each range is summed by itself
    and starts from the totals of the ranges before it, of which there are as
    many as partitions. ``order`` should leave no ties.
    """
    ranged = df.withColumns({f"_{name}": value for name, value in sums.items()})
    ranged = stored(ranged.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(*(F.sum(f"_{name}").alias(f"_before_{name}") for name in sums))
    totals = totals.select("_range", *(F.coalesce(F.sum(f"_before_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in sums))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(totals), "_range")
        .withColumns({name: F.col(f"_before_{name}") + F.coalesce(F.sum(f"_{name}").over(within), F.lit(0)) for name in sums})
        .drop("_range", *(f"_{name}" for name in sums), *(f"_before_{name}" for name in sums))
    )


def with_last_before(df: DataFrame, order: list[Column], name: str, value: Column) -> DataFrame:
    """Add a column with the last ``value`` that is not null among all rows that come earlier in a global order.

    Rows are dealt out as in ``with_running_sums``, so that no key is tied to one task.
    """
    ranged = df.withColumn(f"_{name}", value)
    ranged = stored(ranged.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.where(F.col(f"_{name}").isNotNull()).groupBy("_range").agg(F.max_by(f"_{name}", F.struct(*order)).alias("_end"))
    ends = ranged.select("_range").distinct().join(ends, "_range", "left")
    ends = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last = F.coalesce(F.last(f"_{name}", ignorenulls=True).over(within), "_before")
    return ranged.join(F.broadcast(ends), "_range").withColumn(name, last).drop("_range", f"_{name}", "_before")


def products(rows: DataFrame, arrays: Callable[[pa.RecordBatch], Iterator[tuple[str, np.ndarray]]], size: int) -> dict[str, np.ndarray]:
    """Sums over all rows of the products of each two of ``size`` values.

    ``arrays`` turns a batch into named tables with one line of values per row.
    Each partition is summed by itself, so the driver gets one ``size`` by
    ``size`` table for each name.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, values in arrays(batch):
                sums[name] = sums.get(name, 0) + values.T @ values
        for name, total in sums.items():
            columns = [pa.array([name] * size**2, pa.string()), pa.array(np.arange(size**2), pa.int64()), pa.array(total.ravel(), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["name", "at", "total"])

    found: dict[str, np.ndarray] = {}
    summed = rows.mapInArrow(partial, "name string, at long, total double").groupBy("name", "at").agg(F.sum("total").alias("total"))
    for name, at, total in summed.collect():
        found.setdefault(name, np.zeros((size, size))).flat[at] = total
    return found
