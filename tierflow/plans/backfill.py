"""Batch path of the medallion ingest: every landed file of a feed in one pass.

Rows come from a feed table that already carries each row's landed file
name. Each file becomes its batch (position in arrival order), and the same
per-batch steps as the streaming ingest run once over all batches, so the
layers equal those of a file-by-file stream while costing one job per layer.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.lineage import add_lineage, batch_time
from tierflow.operators.medallion import IngestOptions, feed_keys, process_arrivals, stage_arrivals
from tierflow.operators.storage import FeedLayout
from tierflow.plans.feeds import FeedSpec
from tierflow.session import use_utc
from tierflow.sources.control import FeedConfig, RuleSet, load_feed, load_rules
from tierflow.sources.feeds import feed_files, read_table, with_file_batches


@dataclass(frozen=True)
class FeedInputs:
    """A feed's settings, rules, listing and arrived rows, read from a tables folder."""

    spec: FeedSpec
    feed: FeedConfig
    rules: RuleSet
    files: DataFrame
    arrivals: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str, spec: FeedSpec, rules_pid: str | None = None) -> FeedInputs:
    use_utc(spark)
    feed = load_feed(read_table(spark, tables_dir, "feed_config"), spec.process_id)
    rules = spec.complete(load_rules(read_table(spark, tables_dir, "column_rules"), rules_pid or spec.process_id))
    files = feed_files(read_table(spark, tables_dir, "landing_files"), spec.process_id)
    rows = read_table(spark, tables_dir, spec.table)
    return FeedInputs(spec, feed, rules, files, table_arrivals(rows, files, spec))


def table_arrivals(rows: DataFrame, files: DataFrame, spec: FeedSpec, data_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Feed rows as a file stream would deliver them, with batch id and lineage."""
    cols = [c for c in (data_columns or spec.data_columns) if c in rows.columns]
    with_batches = with_file_batches(rows.select(*cols, "file_name"), files)
    return add_lineage(
        with_batches,
        F.col("file_name"),
        F.lit(batch_time()).cast("timestamp"),
        id_prefix=spec.process_id,
    ).drop("file_name")


def audit_files(files: DataFrame) -> DataFrame:
    return files.select("_batch_id", F.col("file_name").alias("_filename"), F.lit(None).cast("bigint").alias("file_size"))


def backfill(inputs: FeedInputs, layout: FeedLayout, options: IngestOptions | None = None) -> FeedLayout:
    """Write all layers of the feed for every landed file.

    The writes span many batches, so they are rebalanced by batch id: few,
    well-sized files per batch partition instead of one per task.
    """
    options = options or IngestOptions(rebalance_writes=True)
    arrivals = inputs.arrivals.persist()
    try:
        process_arrivals(arrivals, audit_files(inputs.files), inputs.spec, inputs.rules, inputs.feed, layout, options)
    finally:
        arrivals.unpersist()
    return layout


def landed_between(inputs: FeedInputs, since: datetime | None = None, until: datetime | None = None) -> FeedInputs:
    """The same feed with only the files that landed from ``since`` on and before ``until``; batch ids stay."""
    files, arrivals = inputs.files, inputs.arrivals
    if since is not None:
        files, arrivals = files.where(F.col("landed_at") >= F.lit(since)), arrivals.where(F.col("_file_landed_at") >= F.lit(since))
    if until is not None:
        files, arrivals = files.where(F.col("landed_at") < F.lit(until)), arrivals.where(F.col("_file_landed_at") < F.lit(until))
    return replace(inputs, files=files, arrivals=arrivals)


def staged(inputs: FeedInputs) -> DataFrame:
    """Arrived rows with parsed times and validity, without writing anything."""
    return stage_arrivals(inputs.arrivals, inputs.spec, inputs.rules)


def keys_of(inputs: FeedInputs) -> tuple[str, ...]:
    return feed_keys(inputs.spec, inputs.rules)
