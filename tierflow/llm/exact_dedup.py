"""Exact deduplication with a keyed streaming state on disk.

Documents stream in as digests. The state keeps, for every digest ever seen,
the identifier and the location of the document that stays, without expiry;
RocksDB holds it on the executors' disks and its checkpoint on shared storage.
The texts behind a digest that occurs again are compared byte by byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, stored
from tierflow.session import new_run_root

FILES_PER_BATCH = 1000
# Many small stores: each would reserve several megabytes of disk ahead.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _digest(text) -> F.Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def update_state(spark: SparkSession, digests_path: str, schema, root: str) -> DataFrame:
    """Stream the digest files that are new since the last call into the state under ``root``.

    Returns every digest with the ``keeper`` (largest id and its file) and the
    ``group_size``. A batch that is cut off and redone replaces its own output.
    """

    def write(updated: DataFrame, batch: int) -> None:
        updated.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/updated/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        arrived = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(digests_path)
        seen = arrived.groupBy("text_sha256").agg(
            F.max(F.struct("doc_id", "file")).alias("keeper"), F.count("*").alias("group_size")
        )
        query = (
            seen.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{root}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    kind = "text_sha256 string, keeper struct<doc_id: {}, file: string>, group_size long, batch int"
    updates = spark.read.schema(kind.format(schema["doc_id"].dataType.simpleString())).parquet(f"{root}/updated")
    return updates.groupBy("text_sha256").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays for its text.

    ``doc_id``, ``keep_id`` (largest id with the same text), ``group_size``,
    ``kept`` and ``text_sha256``. Null counts as the empty text. Rows that share
    id and text are one group and all marked as kept; ``without_duplicates``
    leaves one of them. A null id is the smallest. Two different texts with one
    digest stop the job.
    """
    spark = docs.sparkSession
    root = new_run_root(spark, "exact-dedup")
    digests = docs.select("doc_id", _digest(F.col("text")).alias("text_sha256"), F.input_file_name().alias("file"))
    digests.write.option("compression", "zstd").parquet(f"{root}/digests")
    digests = spark.read.schema(digests.schema).parquet(f"{root}/digests")
    if digests.isEmpty():
        return digests.selectExpr("doc_id", "doc_id keep_id", "0L group_size", "true kept", "text_sha256")

    groups = stored(update_state(spark, f"{root}/digests", digests.schema, root), "digest-groups")
    hits = stored(groups.where("group_size > 1").select(F.xxhash64("text_sha256").alias("hit")), "repeated-digests")
    texts = docs.select(_digest(F.col("text")).alias("text_sha256"), F.coalesce("text", F.lit("")).alias("text"))
    compared = texts.join(hits, F.xxhash64("text_sha256") == hits["hit"], "left_semi").groupBy("text_sha256").agg((F.min("text") == F.max("text")).alias("same"))
    groups = groups.join(compared, "text_sha256", "left")
    keep_id = F.when(F.coalesce("same", F.lit(True)), F.col("keeper.doc_id")).otherwise(
        F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("text_sha256")))
    )
    return digests.join(groups.select("text_sha256", keep_id.alias("keep_id"), "group_size"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each text, with the columns of ``docs``."""
    found = stored(exact_duplicates(docs), "exact-duplicates")
    same = F.xxhash64(_digest(F.col("text")))
    dropped = stored(found.where("not kept").select(F.col("doc_id").alias("_id"), F.xxhash64("text_sha256").alias("_digest")), "dropped")
    left = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_id"]) & (same == dropped["_digest"]), "left_anti")

    # Rows that share id and text: few, if any.
    again = found.where("kept").groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    if again.isEmpty():
        return left
    repeated = left["doc_id"].eqNullSafe(again["_id"])
    return left.join(again, repeated, "left_anti").unionByName(left.join(again, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(documents(spark, tables_dir))
