"""Whitening of embeddings: uncorrelated components of variance 1, largest first.

Centred vectors become the rows of a distributed block matrix. Its product with
itself is their scatter, small enough to find the eigenvectors of on the driver,
and its product with these, scaled, is the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import prepare_workers, products, stored

COMPONENTS = 32
ROWS_PER_BLOCK = 4096
# Variance, relative to the largest, below which a direction is constant but for rounding.
_LEAST_VARIANCE = 1e-12


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _numbered(rows: DataFrame) -> DataFrame:
    """Store rows with ``_row``, counted from 0 over all of them."""
    ids = F.monotonically_increasing_id()  # the partition, then 33 bits for the place in it
    placed = stored(rows.withColumn("_id", ids), "vectors").withColumn("_part", F.shiftright("_id", 33))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = F.broadcast(sizes.select("_part", before.alias("_before")))
    return placed.join(first, "_part").withColumn("_row", F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_part", "_id", "_before")


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's product with its own transpose, summed up where the blocks are.

    Only the JVM method takes the number of groups that the blocks are summed in;
    with one group a single task would get all of them.
    """
    groups = max(1, matrix.numRowBlocks // 4)
    other = matrix._java_matrix_wrapper._java_model
    found = matrix.transpose()._java_matrix_wrapper.call("multiply", other, groups)
    return BlockMatrix(found, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """Add ``whitened`` to rows with a ``vector``: its components by falling variance.

    Also returns the number of vectors ``n``, their ``sums`` per dimension, the share
    of the variance that each component has (``explained``) and ``identity_error``,
    by how much the covariance of the result differs from the identity at most.

    Vectors that are null, empty or hold anything but finite numbers are left out,
    as are those of another length than the longest. Directions in which vectors
    don't differ have no component, so there may be fewer than asked for. Without
    any component ``whitened`` is empty. A column of that name is replaced. Repeated rows count as often as they occur.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors = vectors.drop("whitened")
    rows = _numbered(vectors.where(usable(F.col("vector"))))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if rows.where(F.size("vector") < size).limit(1).count():
        rows = _numbered(vectors.where(usable(F.col("vector")) & (F.size("vector") == size)))
    sums = dict(rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect())
    sums = [sums[i] for i in range(size)]
    n = rows.count()
    none = rows.drop("_row").withColumn("whitened", F.array().cast("array<double>"))
    if not n:
        return none, {"n": 0, "sums": [], "explained": [], "identity_error": 0.0}

    means = F.array(*(F.lit(float(total / n)) for total in sums))
    centred = rows.select("_row", array_to_vector(F.zip_with("vector", means, lambda x, m: x - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(ROWS_PER_BLOCK, size)
    variances, axes = np.linalg.eigh(_scatter(matrix) / n)
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > _LEAST_VARIANCE * max(variances.max(), _LEAST_VARIANCE)]
    explained = (variances[order] / variances.sum()).tolist() if order else []
    if not order:
        return none, {"n": n, "sums": sums, "explained": [], "identity_error": 0.0}

    scaled = axes[:, order] / np.sqrt(variances[order])
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(size, len(order), scaled.ravel(order="F")))], 1), size, len(order), size, len(order))
    projected = matrix.multiply(right).toIndexedRowMatrix().rows.map(lambda x: (x.index, x.vector.toArray().tolist()))
    projected = stored(spark.createDataFrame(projected, "_row long, whitened array<double>"), "whitened")

    def values(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        yield "all", batch.column("whitened").flatten().to_numpy().reshape(-1, len(order))

    covariance = products(projected.select("whitened"), values, len(order))["all"] / n
    error = float(np.abs(covariance - np.eye(len(order))).max())
    return rows.join(projected, "_row").drop("_row"), {"n": n, "sums": sums, "explained": explained, "identity_error": error}


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of all embeddings, taken as whole numbers so that sums over them are exact."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    whole = F.when(usable(F.col("embedding")), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000))
    found, totals = whiten(table.select("vec_id", whole.alias("vector")))
    n, sums = totals["n"], F.array(*(F.lit(total).cast("long") for total in totals["sums"]))
    apart = F.zip_with("vector", sums, lambda x, total: (x * n - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    shares = F.array(*map(F.lit, totals["explained"])).cast("array<double>")
    exploded = found.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return exploded.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(totals["identity_error"]).alias("identity_error"),
    )
