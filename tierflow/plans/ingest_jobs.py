"""Jobs over a landing directory of CSV files.

Each job takes the folder holding the control tables (``tables_dir``), the
root the feeds' ``source_bucket_path`` values are relative to
(``landing_root``) and an output root for layers and checkpoints. The feed's
format, delimiter and glob come from its configuration. Its schema is stored
under the output root and widened from newly landed files when a stream starts.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.functions.rulemap import rule_entries
from tierflow.functions.timeparse import PARSERS
from tierflow.operators.medallion import IngestOptions, audit_log, current_silver, feed_keys, gold_table
from tierflow.operators.storage import FeedLayout, read_layer, write_partitions
from tierflow.plans.feeds import FEEDS, FeedSpec, feed_spec
from tierflow.session import use_utc
from tierflow.sources.control import FeedConfig, active_feed_ids, load_feed, load_rules
from tierflow.sources.csvfiles import (
    infer_header_schemas,
    read_feed_files,
    read_files_by_header,
    resolve,
    schema_from_inference,
    stream_feed_files,
)
from tierflow.sources.feeds import read_table
from tierflow.sources.schema_record import ingest_schema, read_record, schema_versions, update_record
from tierflow.streaming import joins, stateful
from tierflow.streaming.ingest import IngestJob, batch_files, process_micro_batch, run_ingest, start_ingest

# Preprocessing steps a feed may name: files are taken in arrival order, and
# gzip files are decompressed by Spark's codec on the executors.
SUPPORTED_STEPS = ("listByArrival", "gunzip")
# Files that a micro-batch takes from a backlog. Their rows are cached together.
BACKLOG_FILES = 100


def feed_schema(spark: SparkSession, landing_root: str, feed: FeedConfig) -> StructType:
    """Infer the feed's schema from every landed file matching its glob."""
    inferred = infer_header_schemas(spark, resolve(landing_root, feed), feed.source_file_pattern, feed.column_delimeter)
    return schema_from_inference(inferred)


def stored_feed_schema(spark: SparkSession, landing_root: str, out_root: str, feed: FeedConfig, as_text: Iterable[str] = ()) -> StructType:
    """The schema an ingest reads with, from the feed's record under ``out_root``; opens new files only.

    ``as_text`` names columns whose text is parsed later, such as a feed's event time.
    """
    record = update_record(spark, schema_record_path(out_root, feed), resolve(landing_root, feed), feed.source_file_pattern, feed.column_delimeter)
    fields = ingest_schema(record).fields
    return StructType([StructField(f.name, StringType() if f.name in as_text else f.dataType) for f in fields])


def schema_record_path(out_root: str, feed: FeedConfig) -> str:
    return f"{out_root}/_schemas/{feed.layer_base}"


def feed_schema_versions(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str) -> DataFrame:
    """Every type that a column of an active feed has had, and the file that brought it."""
    use_utc(spark)
    parts = []
    for pid in active_feed_ids(read_table(spark, tables_dir, "feed_config")):
        feed = load_feed(read_table(spark, tables_dir, "feed_config"), pid)
        stored_feed_schema(spark, landing_root, out_root, feed)
        parts.append(schema_versions(read_record(spark, schema_record_path(out_root, feed))).select(F.lit(pid).alias("process_id"), "*"))
    return reduce(DataFrame.unionByName, parts)


def unfit_values(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Quarantined rows with the text of each value that its column's type can't hold."""
    rows = read_layer(spark, job.layout.quarantine)
    return rows.select("*", F.inline("_unfit")).drop("_unfit")


def ingest_job(
    spark: SparkSession,
    tables_dir: str,
    landing_root: str,
    out_root: str,
    process_id: str,
    files_per_trigger: int | None = 1,
    options: IngestOptions = IngestOptions(),
    spec: FeedSpec | None = None,
) -> IngestJob:
    rules = lambda: read_table(spark, tables_dir, "column_rules")
    return configured_job(spark, read_table(spark, tables_dir, "feed_config"), rules, landing_root, out_root, process_id, files_per_trigger, options, spec)


def backlog_job(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str, files_per_trigger: int = BACKLOG_FILES) -> IngestJob:
    """An ingest that takes many waiting files at once; each is still a batch of its own in the layers."""
    return replace(ingest_job(spark, tables_dir, landing_root, out_root, process_id, files_per_trigger), batch_per_file=True)


def configured_job(
    spark: SparkSession,
    feed_config: DataFrame,
    column_rules: Callable[[], DataFrame],
    landing_root: str,
    out_root: str,
    process_id: str,
    files_per_trigger: int | None = 1,
    options: IngestOptions = IngestOptions(),
    spec: FeedSpec | None = None,
) -> IngestJob:
    """The ingest of one feed as its control rows describe it, wherever these are stored."""
    use_utc(spark)
    feed = load_feed(feed_config, process_id)
    check_preprocessing(spark, feed)
    # Refuse a feed without key columns before any file is read.
    spec = spec or feed_spec(feed)
    feed_keys(spec, spec.complete(load_rules(column_rules(), process_id)))
    return IngestJob(
        spark=spark,
        feed=feed,
        spec=spec,
        schema=stored_feed_schema(spark, landing_root, out_root, feed, spec.time_columns),
        landing_dir=resolve(landing_root, feed),
        layout=FeedLayout(out_root, feed.layer_base),
        column_rules=column_rules,
        options=options,
        files_per_trigger=files_per_trigger,
    )


def check_preprocessing(spark: SparkSession, feed: FeedConfig) -> list[str]:
    """The feed's preprocessing steps in order; unknown steps are rejected."""
    if not feed.preprocessing_steps:
        return []
    rows = spark.range(1).select(F.explode(rule_entries(F.lit(feed.preprocessing_steps))).alias("e")).collect()
    steps = [r.e.name for r in sorted(rows, key=lambda r: r.e.ordinal)]
    unknown = [s for s in steps if s not in SUPPORTED_STEPS]
    if unknown:
        raise ValueError(f"feed {feed.process_id!r} names unsupported preprocessing steps {unknown}")
    return steps


def gold_counts(spark: SparkSession, job: IngestJob, mode: str = "accumulate") -> DataFrame:
    return gold_table(spark, job.layout, job.feed.groupbykey or job.spec.event_time, mode)


def medallion_ingest(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str) -> DataFrame:
    """Stream one feed file by file through every layer; return its gold (accumulate mode)."""
    job = ingest_job(spark, tables_dir, landing_root, out_root, process_id)
    run_ingest(job)
    return gold_counts(spark, job)


def multi_feed_ingest(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str) -> DataFrame:
    """One running stream per active feed, concurrently, sharing the audit log; both feeds' gold."""
    ids = active_feed_ids(read_table(spark, tables_dir, "feed_config"))
    jobs = [ingest_job(spark, tables_dir, landing_root, out_root, pid) for pid in ids]
    queries = [start_ingest(job) for job in jobs]
    for q in queries:
        q.awaitTermination()
    parts = [
        gold_counts(spark, job).select(
            F.lit(job.feed.process_id).alias("process_id"),
            F.col(job.feed.groupbykey).alias("gold_date"),
            "count",
        )
        for job in jobs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_counts(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Rows per layer of one feed's output root."""
    layout = job.layout
    keys = feed_keys(job.spec, job.spec.complete(load_rules(job.column_rules(), job.feed.process_id)))
    counts = [
        ("bronze", read_layer(spark, layout.bronze).count()),
        ("quarantine", read_layer(spark, layout.quarantine).count()),
        ("silver", current_silver(spark, layout, keys).count()),
        ("gold", gold_counts(spark, job).count()),
        ("audit", audit_log(spark, layout.root).where(F.col("processid") == job.feed.process_id).count()),
    ]
    return spark.createDataFrame(counts, "layer string, row_count bigint")


def full_refresh(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str) -> DataFrame:
    """Rebuild one feed from every landed file into ``out_root`` with a new checkpoint; layer row counts."""
    job = backlog_job(spark, tables_dir, landing_root, out_root, process_id)
    run_ingest(job)
    return layer_counts(spark, job)


def resume_ingest(
    spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str, stop_after: int = 3
) -> DataFrame:
    """Cut the ingest off within the batch after ``stop_after`` committed ones, restart it from its checkpoint; the audit log."""
    job = ingest_job(spark, tables_dir, landing_root, out_root, process_id)
    name = f"ingest_{process_id}"
    reached = threading.Event()

    def watched(job: IngestJob, files: DataFrame, batch_id: int) -> None:
        if batch_id >= stop_after:
            reached.set()
        process_micro_batch(job, files, batch_id)

    # A query stopped while it lists files may hand two of them to its next batch, so it is stopped within one.
    first = start_ingest(job, query_name=name, on_batch=watched)
    while first.isActive and not reached.wait(0.05):
        pass
    first.stop()
    run_ingest(job, query_name=name)
    log = audit_log(spark, out_root).where(F.col("processid") == process_id)
    return log.select("batchID", "filename", "filecount", "file_error_records")


def rate_limited_ingest(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str) -> DataFrame:
    """One landed file per micro-batch, oldest first; what each batch of each active feed held."""
    use_utc(spark)
    running = []
    for pid in active_feed_ids(read_table(spark, tables_dir, "feed_config")):
        job = ingest_job(spark, tables_dir, landing_root, out_root, pid)
        out = f"{out_root}/{job.feed.layer_base}_batches"

        def record(job: IngestJob, files: DataFrame, batch_id: int, out: str = out) -> None:
            paths, listing = batch_files(files, batch_id)
            if not paths:
                return
            # One task reads a file anyway. Said so, counting its rows needs no shuffle.
            rows = read_files_by_header(job.spark, paths, job.schema, job.feed.column_delimeter).coalesce(1)
            counts = rows.groupBy("_filename").agg(F.count(F.lit(1)).alias("rows"))
            summary = listing.join(counts, "_filename", "left").select(
                "_batch_id", F.col("_filename").alias("file_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
            )
            write_partitions(summary, out, batch_id=batch_id)

        running.append((pid, out, start_ingest(job, on_batch=record, query_name=f"rate_limited_{pid}")))
    parts = []
    for pid, out, query in running:
        query.awaitTermination()
        parts.append(
            read_layer(spark, out).select(
                F.lit(pid).alias("process_id"), F.col("_batch_id").cast("bigint").alias("batch_id"), "file_name", "rows"
            )
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def file_stream_rows(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str) -> DataFrame:
    """Every CSV record of the feed's landed files, streamed with a fixed schema into a Parquet sink."""
    use_utc(spark)
    feed = load_feed(read_table(spark, tables_dir, "feed_config"), process_id)
    schema = feed_schema(spark, landing_root, feed)
    stream = stream_feed_files(
        spark, resolve(landing_root, feed), feed.source_file_pattern, schema, feed.column_delimeter, BACKLOG_FILES, feed.source_file_format
    )
    out = f"{out_root}/{feed.layer_base}_records"
    (
        stream.select(*[f.name for f in schema.fields], F.col("_filename").alias("file_name"))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_root}/_checkpoints/{feed.layer_base}_records")
        .trigger(availableNow=True)
        .start(out)
        .awaitTermination()
    )
    return spark.read.parquet(out)


def file_metadata_summary(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str) -> DataFrame:
    """Per file with records: name and stored size from file metadata, and its record count (streamed)."""
    use_utc(spark)
    feed = load_feed(read_table(spark, tables_dir, "feed_config"), process_id)
    schema = feed_schema(spark, landing_root, feed)
    stream = stream_feed_files(
        spark, resolve(landing_root, feed), feed.source_file_pattern, schema, feed.column_delimeter, BACKLOG_FILES, feed.source_file_format
    )
    out = f"{out_root}/{feed.layer_base}_file_sizes"

    def partial(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("_filename", "_file_size").agg(F.count(F.lit(1)).alias("rows"))
        write_partitions(counts.withColumn("_batch_id", F.lit(batch_id).cast("bigint")), out)

    (
        stream.writeStream.foreachBatch(partial)
        .option("checkpointLocation", f"{out_root}/_checkpoints/{feed.layer_base}_file_sizes")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_layer(spark, out).groupBy(
        F.col("_filename").alias("file_name"), F.col("_file_size").alias("file_size")
    ).agg(F.sum("rows").cast("bigint").alias("rows"))


def feed_records(spark: SparkSession, tables_dir: str, landing_root: str, process_id: str, feed_config: DataFrame | None = None) -> DataFrame:
    """Batch-read all of a feed's landed files with its delimiter and inferred schema."""
    use_utc(spark)
    config = feed_config if feed_config is not None else read_table(spark, tables_dir, "feed_config")
    feed = load_feed(config, process_id)
    schema = feed_schema(spark, landing_root, feed)
    return read_feed_files(spark, resolve(landing_root, feed), feed.source_file_pattern, schema, feed.column_delimeter)


def compressed_file_counts(spark: SparkSession, tables_dir: str, landing_root: str) -> DataFrame:
    """Records per landed file of every active feed, plain or gzip, files without records included."""
    use_utc(spark)
    listing = read_table(spark, tables_dir, "landing_files").select("file_name", "compression")
    parts = []
    for pid in active_feed_ids(read_table(spark, tables_dir, "feed_config")):
        feed = load_feed(read_table(spark, tables_dir, "feed_config"), pid)
        steps = check_preprocessing(spark, feed)
        directory = resolve(landing_root, feed)
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", feed.source_file_pattern)
            .load(directory)
            .select(F.col("_metadata.file_name").alias("file_name"))
        )
        if "gunzip" not in steps:
            files = files.where(~F.col("file_name").endswith(".gz"))
        schema = feed_schema(spark, landing_root, feed)
        records = read_feed_files(spark, directory, feed.source_file_pattern, schema, feed.column_delimeter)
        counts = records.groupBy(F.col("_filename").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            files.join(counts, "file_name", "left")
            .join(listing, "file_name", "left")
            .select(
                F.lit(pid).alias("process_id"),
                "file_name",
                F.coalesce("compression", F.when(F.col("file_name").endswith(".gz"), "gzip").otherwise("none")).alias("compression"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_schemas(spark: SparkSession, tables_dir: str, landing_root: str) -> DataFrame:
    """Inferred columns and types of every active feed's landed files."""
    parts = []
    for pid in active_feed_ids(read_table(spark, tables_dir, "feed_config")):
        feed = load_feed(read_table(spark, tables_dir, "feed_config"), pid)
        inferred = infer_header_schemas(spark, resolve(landing_root, feed), feed.source_file_pattern, feed.column_delimeter)
        parts.append(inferred.select(F.lit(pid).alias("process_id"), "column_name", "position", "data_type"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _valid_event_stream(stream: DataFrame, spec: FeedSpec) -> DataFrame:
    """Valid rows of a record stream: upper-cased key and parsed event time, both present."""
    parser = PARSERS[spec.time_columns[spec.event_time]]
    return (
        stream.withColumn("order_id", F.upper("order_id"))
        .withColumn("event_time", parser(F.col(spec.event_time).cast("string")))
        .where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
    )


def _record_stream(spark: SparkSession, tables_dir: str, landing_root: str, process_id: str) -> DataFrame:
    feed = load_feed(read_table(spark, tables_dir, "feed_config"), process_id)
    schema = feed_schema(spark, landing_root, feed)
    return stream_feed_files(
        spark, resolve(landing_root, feed), feed.source_file_pattern, schema, feed.column_delimeter, 1, feed.source_file_format
    )


def stream_dedup(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str, bounded: bool = False) -> DataFrame:
    """First arriving valid row per key across all micro-batches (files one per batch, in arrival order)."""
    use_utc(spark)
    spec = FEEDS[process_id]
    valid = _valid_event_stream(_record_stream(spark, tables_dir, landing_root, process_id), spec)
    rows = valid.select("order_id", "_filename", "order_status", "event_time")
    deduped = (
        stateful.first_arrival_within_watermark(rows, ["order_id"], "event_time")
        if bounded
        else stateful.first_arrival_per_key(rows, ["order_id"])
    )
    out = f"{out_root}/first_per_key"
    joins.append_to_path(deduped, out, f"{out_root}/_checkpoints/first_per_key", f"first_per_key_{process_id}").awaitTermination()
    return spark.read.parquet(out)


def watermark_late_rows(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str) -> DataFrame:
    """Per file: valid rows, and rows a 2-minute watermark on the event time drops as late."""
    use_utc(spark)
    spec = FEEDS[process_id]
    valid = _valid_event_stream(_record_stream(spark, tables_dir, landing_root, process_id), spec)
    out = f"{out_root}/late_counts"
    query = stateful.watermarked_counts(
        valid.select("_filename", "event_time"), ["_filename", "event_time"], "event_time", out,
        f"{out_root}/_checkpoints/late_counts", query_name=f"watermark_{process_id}",
    )
    query.awaitTermination()
    dropped = spark.createDataFrame(stateful.dropped_by_watermark(query) or [(0, 0)], "batch_id bigint, dropped bigint")
    write_partitions(dropped.withColumn("_batch_id", F.col("batch_id")), f"{out_root}/dropped_per_batch")
    kept = stateful.final_counts(spark, out, ["_filename", "event_time"]).groupBy("_filename").agg(F.sum("count").alias("kept"))
    feed = load_feed(read_table(spark, tables_dir, "feed_config"), process_id)
    records = read_feed_files(
        spark, resolve(landing_root, feed), feed.source_file_pattern, feed_schema(spark, landing_root, feed), feed.column_delimeter
    )
    arrived = _valid_event_stream(records, spec).groupBy("_filename").agg(F.count(F.lit(1)).alias("valid_rows"))
    return arrived.join(kept, "_filename", "left").select(
        F.col("_filename").alias("file_name"),
        F.col("valid_rows").cast("bigint"),
        (F.col("valid_rows") - F.coalesce("kept", F.lit(0))).cast("bigint").alias("late_rows"),
    )


def key_presence(spark: SparkSession, tables_dir: str, landing_root: str, out_root: str, process_id: str) -> DataFrame:
    """Stream the feed; per file with rows: whether it had every key column, rows and invalid rows."""
    job = backlog_job(spark, tables_dir, landing_root, out_root, process_id)
    run_ingest(job)
    log = audit_log(spark, out_root).where((F.col("processid") == process_id) & (F.col("filecount") > 0))
    return log.select(
        F.col("filename").alias("file_name"),
        (~F.col("comment").startswith("missing key")).alias("key_present"),
        F.col("filecount").cast("bigint").alias("rows"),
        F.col("file_error_records").cast("bigint").alias("invalid_rows"),
    )
