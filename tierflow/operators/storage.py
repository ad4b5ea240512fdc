"""Layer storage on plain Parquet directories.

Every per-batch output overwrites only its own ``_batch_id`` partition
(dynamic partition overwrite), so replaying a batch after a failure replaces
what the first attempt wrote instead of appending a second copy. Columns that
appear in later batches widen the table; readers merge the Parquet schemas and
older rows read NULL for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.session import hadoop_list_dirs, hadoop_path_exists


def write_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ("_batch_id",), rebalance: bool = False, batch_id: int | None = None
) -> None:
    """Replace exactly the partitions present in ``df``; leave all others.

    With ``batch_id`` every row is of that batch. Its partition is then replaced
    even by no rows, so that a redone batch leaves nothing of its first attempt.

    ``rebalance`` asks adaptive execution to regroup rows by partition value
    before writing, splitting large partitions and merging small ones, so a
    write covering many batches produces few, well-sized files per partition.
    """
    if batch_id is not None:
        df.drop("_batch_id").write.mode("overwrite").parquet(f"{path}/_batch_id={batch_id}")
        return
    if rebalance:
        df = df.hint("rebalance", *partition_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def batches_of(spark: SparkSession, path: str) -> set[int]:
    """The batches that a layer holds, from its folders."""
    return {int(name.split("=")[1]) for name in hadoop_list_dirs(spark, path) if name.startswith("_batch_id=")}


def empty_batches(spark: SparkSession, path: str, batch_ids: set[int]) -> None:
    """Leave no rows in those of the batches that a layer holds."""
    stale = sorted(batch_ids & batches_of(spark, path))
    if stale:
        nothing = spark.createDataFrame([], read_layer(spark, path).schema)
        for batch_id in stale:
            write_partitions(nothing, path, batch_id=batch_id)


def replace_batches(df: DataFrame, path: str, emptied: set[int]) -> None:
    """Replace a layer's batches by the rows in ``df``, and those that have none left, ``emptied``, by nothing."""
    spark = df.sparkSession
    stale = sorted(emptied & batches_of(spark, path))
    nothing = spark.createDataFrame([], read_layer(spark, path).schema) if stale else None
    write_partitions(df, path, rebalance=True)
    for batch_id in stale:
        write_partitions(nothing, path, batch_id=batch_id)


def layer_exists(spark: SparkSession, path: str) -> bool:
    return hadoop_path_exists(spark, path)


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a layer with merged schemas; an absent or empty layer reads as ``schema``."""
    reader = spark.read.option("mergeSchema", "true")
    try:
        return reader.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def create_table_from_batch(spark: SparkSession, name: str, path: str | None, schema: StructType) -> bool:
    """Create ``name`` empty with ``schema`` unless it exists; True if it was created.

    With a ``path`` the table is registered over that location (an empty
    Parquet table is written there first if nothing is); without one it is a
    managed table in its database's location.
    """
    if spark.catalog.tableExists(name):
        return False
    if path is None:
        spark.catalog.createTable(name, source="parquet", schema=schema)
        return True
    if not hadoop_path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return True


@dataclass(frozen=True)
class FeedLayout:
    """Where one feed's layers and checkpoint live under an output root."""

    root: str
    base: str

    def path(self, layer: str) -> str:
        return f"{self.root}/{self.base}_{layer}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def silver_changes(self) -> str:
        return self.path("silver_changes")

    @property
    def silver_snapshots(self) -> str:
        return self.path("silver_snapshots")

    @property
    def gold_partials(self) -> str:
        return self.path("gold_partials")

    @property
    def audit(self) -> str:
        return f"{self.root}/streaming_log"

    @property
    def withdrawn(self) -> str:
        return self.path("withdrawn_files")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/{self.base}_ingest"

    def all_folders(self) -> list[str]:
        """Everything of this feed alone; the audit log is shared by all feeds of a root."""
        return [self.bronze, self.quarantine, self.silver_changes, self.silver_snapshots, self.gold_partials, self.withdrawn, self.checkpoint]


def withdrawn_files(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """Names of the landed files whose rows no layer may hold."""
    if not layer_exists(spark, layout.withdrawn):
        return spark.createDataFrame([], "_filename string")
    return spark.read.parquet(layout.withdrawn).distinct()


def without_withdrawn(rows: DataFrame, layout: FeedLayout) -> DataFrame:
    """Rows but those of withdrawn files."""
    if not layer_exists(rows.sparkSession, layout.withdrawn):
        return rows
    return rows.join(withdrawn_files(rows.sparkSession, layout), "_filename", "left_anti").select(*rows.columns)


def erased_digest(order_id: Column, customer_id: Column) -> Column:
    """What the record of erased rows keeps of a row: its order id in any case, or its customer where it has none."""
    return F.sha2(F.coalesce(F.concat(F.lit("order "), F.upper(order_id)), F.concat(F.lit("customer "), customer_id)), 256)


def erased_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the orders and customers that no layer under ``root`` may hold."""
    return read_layer(spark, f"{root}/erased_ids") if layer_exists(spark, f"{root}/erased_ids") else spark.createDataFrame([], "digest string")


def without_erased(rows: DataFrame, root: str, order_id: str = "order_id") -> DataFrame:
    """Rows but those of erased orders and customers."""
    if order_id not in rows.columns or not layer_exists(rows.sparkSession, f"{root}/erased_ids"):
        return rows
    customer = F.col("customer_id") if "customer_id" in rows.columns else F.lit(None).cast("string")
    marked = rows.withColumn("digest", erased_digest(F.col(order_id), customer))
    return marked.join(erased_ids(rows.sparkSession, root), "digest", "left_anti").select(*rows.columns)
