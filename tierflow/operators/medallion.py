"""One pass of the medallion fan-out, shared by the streaming and batch paths.

``process_arrivals`` takes arrived rows (data columns plus ``_batch_id``,
``_file_landed_at`` and lineage) for one batch or for many, and writes, in
order: bronze, quarantine, silver changes, gold partials and, last, the audit
log, which therefore marks a batch complete. Every write replaces only the
partitions of the batches it holds, so a replay leaves no duplicates. The
streaming ingest calls it once per micro-batch; a backfill calls it once for
all files, which yields the same tables because every step is keyed by batch.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.audit import audit_rows, file_counts
from tierflow.operators.merge import carry_absent_columns, current_from_changes, dedup_by_key, latest_per_key
from tierflow.operators.quality import formatted_rows, missing_key_columns, quarantine_rows, stage
from tierflow.operators.rollups import gold_from_partials, gold_partials
from tierflow.operators.storage import FeedLayout, empty_batches, read_layer, without_erased, without_withdrawn, write_partitions
from tierflow.plans.feeds import FeedSpec
from tierflow.session import hadoop_list_dirs, hadoop_path_exists
from tierflow.sources.control import FeedConfig, RuleSet

ARRIVAL_COLUMNS = ("_filename", "_unique_id", "_execute_timestamp", "_record_type", "_file_landed_at", "_batch_id")


@dataclass(frozen=True)
class IngestOptions:
    """``on_invalid``: ``"quarantine"`` writes invalid rows aside; ``"keep"`` upserts them tagged."""

    on_invalid: str = "quarantine"
    hash_columns: bool = False
    parallel_writes: bool = True
    rebalance_writes: bool = False


def feed_keys(spec: FeedSpec, rules: RuleSet) -> tuple[str, ...]:
    keys = spec.key_columns or rules.key_columns
    if not keys:
        raise ValueError(f"feed {spec.process_id!r} has no key columns; refusing to dedup on an empty key")
    return tuple(keys)


def stage_arrivals(arrivals: DataFrame, spec: FeedSpec, rules: RuleSet) -> DataFrame:
    """Parse times and tag rows; validity follows the configured key and required columns."""
    return stage(arrivals, spec.time_columns, rules.key_columns, rules.required_columns)


def silver_rows(staged: DataFrame, rules: RuleSet, options: IngestOptions = IngestOptions()) -> DataFrame:
    """Formatted rows bound for silver, restamped with this pass's processing time."""
    rows = formatted_rows(
        staged,
        rules.chain,
        hashed_columns=rules.hashed_columns if options.hash_columns else (),
        keep_invalid=options.on_invalid == "keep",
    )
    return rows.withColumn("_execute_timestamp", F.current_timestamp())


def silver_changes(staged: DataFrame, spec: FeedSpec, rules: RuleSet, options: IngestOptions = IngestOptions()) -> DataFrame:
    """One row per key and batch: the version a batch upserts."""
    rows = silver_rows(staged, rules, options)
    keys = feed_keys(spec, rules)
    deduped = dedup_by_key(rows, keys, [F.col("_file_landed_at"), F.col("_filename"), *spec.preference()])
    return deduped.select(*rows.columns)


def current_from_arrivals(
    staged: DataFrame, spec: FeedSpec, rules: RuleSet, options: IngestOptions = IngestOptions()
) -> DataFrame:
    """Current silver straight from arrived rows, in one aggregation.

    Taking the latest batch, then the latest file, then the preferred version
    is one lexicographic maximum, so the per-batch dedup and the upsert fold
    into a single shuffle on the key; the result equals upserting batch by batch.
    """
    rows = silver_rows(staged, rules, options)
    order = [F.col("_batch_id"), F.col("_file_landed_at"), F.col("_filename"), *spec.preference()]
    return latest_per_key(rows, feed_keys(spec, rules), order).select(*rows.columns)


def process_arrivals(
    arrivals: DataFrame,
    files: DataFrame,
    spec: FeedSpec,
    rules: RuleSet,
    feed: FeedConfig,
    layout: FeedLayout,
    options: IngestOptions = IngestOptions(),
    batch_id: int | None = None,
    batch_ids: Collection[int] = (),
) -> dict[str, int]:
    """Write bronze, quarantine, silver changes and gold partials, then the audit rows.

    ``files`` lists the batch files (``_batch_id``, ``_filename``, ``file_size``)
    so files without rows are audited too. When ``arrivals`` is cached it is
    filled once; the four layer writes are independent and run as concurrent
    Spark jobs; the audit row comes last and so marks the batch complete.
    With ``batch_id`` all arrivals are of that batch, whose earlier rows are
    replaced in every layer even where it has none now. ``batch_ids`` does the same
    for several batches that came with the same columns. Returns which steps ran.
    """
    rules = spec.complete(rules)
    feed_keys(spec, rules)
    cached = arrivals if arrivals.is_cached else None
    arrivals = without_erased(without_withdrawn(arrivals, layout), layout.root)
    data_cols = [c for c in arrivals.columns if c not in ARRIVAL_COLUMNS]
    rebalance = options.rebalance_writes or bool(batch_ids)
    writes = [(arrivals.select(*data_cols, *ARRIVAL_COLUMNS), layout.bronze)]

    staged = stage_arrivals(arrivals, spec, rules)
    writes.append((quarantine_rows(staged).withColumnRenamed("_failed_columns", "failed_columns"), layout.quarantine))
    steps = {"bronze": 1, "quarantine": 1, "silver": 0, "gold": 0, "audit": 1}
    missing = missing_key_columns(arrivals, rules.key_columns)
    if not missing:
        gold_time = feed.groupbykey or spec.event_time
        changes = silver_changes(staged, spec, rules, options)
        if batch_id is not None or batch_ids:
            changes = changes.withColumn(PRESENT, F.array(*map(F.lit, sorted(set(data_cols) - {"_unfit"}))))
        writes.append((changes, layout.silver_changes))
        writes.append((gold_partials(silver_rows(staged, rules, options), gold_time), layout.gold_partials))
        steps["silver"] = steps["gold"] = 1
    for path in (layout.bronze, layout.quarantine, layout.silver_changes, layout.gold_partials) if batch_ids else ():
        empty_batches(arrivals.sparkSession, path, set(batch_ids))
    if cached is not None:
        # Fill the batch cache once, so the concurrent writes below share it.
        cached.count()
    # Per-file counts for the audit are computed alongside the layer writes
    # and cached, so the final audit write is a small projection.
    counts = file_counts(staged).persist()
    try:
        _run_concurrently([lambda df=df, path=path: write_partitions(df, path, rebalance=rebalance, batch_id=batch_id) for df, path in writes] + [counts.count],
                          options.parallel_writes)
        comment = f"missing key columns: {', '.join(missing)}" if missing else ""
        log = audit_rows(counts, files, feed.process_id, comment=comment)
        write_partitions(log.drop("processid"), f"{layout.audit}/processid={feed.process_id}", ("batchID",), rebalance)
    finally:
        counts.unpersist()
    return steps


def _run_concurrently(actions: list, parallel: bool) -> None:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure.

    The jobs belong to the caller's job group, so stopping a stream stops its writes.
    """
    if not parallel or len(actions) < 2:
        for action in actions:
            action()
        return
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for f in [pool.submit(inherit(action)) for action in actions]:
            f.result()


# The data columns that a change row's batch had, so that others keep what silver holds.
PRESENT = "_columns"
SNAPSHOT_PREFIX = "upto="


def _is_finished(spark: SparkSession, snapshot: str) -> bool:
    """Spark marks a folder that it has written completely."""
    return hadoop_path_exists(spark, f"{snapshot}/_SUCCESS")


def latest_snapshot(spark: SparkSession, layout: FeedLayout) -> tuple[int, str] | None:
    """(last batch folded in, path) of the newest silver snapshot, if any."""
    batches = [
        int(name[len(SNAPSHOT_PREFIX):])
        for name in hadoop_list_dirs(spark, layout.silver_snapshots)
        if name.startswith(SNAPSHOT_PREFIX) and name[len(SNAPSHOT_PREFIX):].isdigit() and _is_finished(spark, f"{layout.silver_snapshots}/{name}")
    ]
    if not batches:
        return None
    upto = max(batches)
    return upto, f"{layout.silver_snapshots}/{SNAPSHOT_PREFIX}{upto}"


def silver_as_of(spark: SparkSession, layout: FeedLayout, keys: tuple[str, ...], upto: int | None, from_snapshot: bool = True) -> DataFrame:
    """The silver table after batch ``upto``, or after all batches."""
    changes = read_layer(spark, layout.silver_changes)
    if upto is not None:
        changes = changes.where(F.col("_batch_id") <= upto)
    snap = latest_snapshot(spark, layout) if from_snapshot else None
    if snap is not None and (upto is None or snap[0] <= upto):
        base = spark.read.parquet(snap[1])
        newer = changes.where(F.col("_batch_id") > snap[0])
        changes = base.unionByName(newer, allowMissingColumns=True)
    if PRESENT not in changes.columns:
        return current_from_changes(changes, keys)
    # One row per set of columns that a batch has come with: a few.
    sets = [set(row[0]) for row in changes.where(F.col(PRESENT).isNotNull()).select(PRESENT).distinct().collect()]
    evolving = set().union(*sets) - set.intersection(*sets) if sets else set()
    return carry_absent_columns(changes, keys, sorted(evolving - set(keys)), PRESENT)


def current_silver(spark: SparkSession, layout: FeedLayout, keys: tuple[str, ...]) -> DataFrame:
    """The current silver table: the newest snapshot upserted with every later change batch.

    The filter on ``_batch_id`` prunes the change table's partitions, so a
    read costs the snapshot plus the batches since it, not the whole history.
    """
    return silver_as_of(spark, layout, keys, None)


def compact_silver(spark: SparkSession, layout: FeedLayout, keys: tuple[str, ...], upto: int | None = None) -> str:
    """Fold change batches up to ``upto`` (default: all) into a new snapshot folder.

    The snapshot is written to a new folder named for its last batch and the
    old one is left in place, since Spark cannot overwrite a table it reads.
    """
    changes = read_layer(spark, layout.silver_changes)
    if upto is None:
        upto = int(changes.agg(F.max("_batch_id")).first()[0])
    target = f"{layout.silver_snapshots}/{SNAPSHOT_PREFIX}{upto}"
    if _is_finished(spark, target):
        return target
    silver_as_of(spark, layout, keys, upto).write.mode("overwrite").parquet(target)
    return target


def refresh_snapshots(spark: SparkSession, layout: FeedLayout, keys: tuple[str, ...], since: int) -> None:
    """Write the snapshots anew that contain batch ``since``, after a change to it or later ones."""
    for name in hadoop_list_dirs(spark, layout.silver_snapshots):
        upto = name.removeprefix(SNAPSHOT_PREFIX)
        if upto.isdigit() and int(upto) >= since:
            silver_as_of(spark, layout, keys, int(upto), from_snapshot=False).write.mode("overwrite").parquet(f"{layout.silver_snapshots}/{name}")


def gold_table(spark: SparkSession, layout: FeedLayout, date_col: str, mode: str = "accumulate") -> DataFrame:
    return gold_from_partials(read_layer(spark, layout.gold_partials), date_col, mode)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    return read_layer(spark, f"{root}/streaming_log")
