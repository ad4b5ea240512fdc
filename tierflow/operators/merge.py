"""Deduplication and upsert (SCD type 1) on plain Parquet.

Silver is kept merge-on-read: each batch writes its deduplicated rows to a
change table partitioned by ``_batch_id``, and the current table is the latest
change per key. Both steps are one ``groupBy`` over the key taking the maximum
of an ordering struct, so Spark combines map-side before the shuffle: a key
that holds a third of all rows is collapsed in every map task instead of being
sorted in one reducer. Keys group null-safely (all NULL keys form one group).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Ties on ``order`` are broken by the row's own values, so the result is
    deterministic. ``columns`` selects the payload (default: all non-key columns).
    """
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    ordering = F.struct(*[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    winner = F.max(F.struct(ordering.alias("_order"), F.struct(*payload).alias("_row"))).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_winner._row").getField(c).alias(c) for c in payload])


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    preference: Sequence[Column | str] = (),
    within: Sequence[str] = ("_batch_id",),
) -> DataFrame:
    """Keep one row per key inside each batch (``within`` columns), best ``preference`` first."""
    if not keys:
        raise ValueError("dedup needs at least one key column; an empty key list would keep one row per batch")
    return latest_per_key(df, [*within, *keys], preference)


def lifecycle_completeness(columns: Sequence[str]) -> Column:
    """How many of the given columns are non-NULL: the more complete version wins."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def version_order(batch_col: str = "_batch_id") -> list[Column]:
    """Across batches, the later batch (then later file) wins."""
    return [F.col(batch_col), F.col("_file_landed_at"), F.col("_filename")]


def current_from_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current silver: the latest change of every key."""
    return latest_per_key(changes, keys, version_order())


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classic upsert: matched rows are replaced, the rest inserted, nothing deleted.

    Keys match null-safely. Target-only columns keep their values for matched
    rows when the update lacks them; update-only columns are added.
    """
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    untouched = target.join(updates, cond, "left_anti")
    target_only = [c for c in target.columns if c not in updates.columns]
    if target_only:
        carried = target.select(*[target[k].alias(f"_t_{k}") for k in keys], *target_only)
        jc = None
        for k in keys:
            c = updates[k].eqNullSafe(carried[f"_t_{k}"])
            jc = c if jc is None else jc & c
        updates = updates.join(carried, jc, "left").drop(*[f"_t_{k}" for k in keys])
    return untouched.unionByName(updates, allowMissingColumns=True)


def carry_absent_columns(changes: DataFrame, keys: Sequence[str], evolving: Sequence[str], present_col: str = "_columns") -> DataFrame:
    """Current rows where a column the winning batch lacked keeps its latest earlier value.

    ``present_col`` holds, per change row, the columns its batch carried. NULL in a
    column that the batch has is a value. Afterwards all ``evolving`` columns count as present.
    """
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    order = F.struct(*version_order())
    rest = [c for c in changes.columns if c not in keys and c not in evolving]
    winner = F.max(F.struct(order.alias("_order"), F.struct(*rest).alias("_row"))).alias("_winner")
    kept = [F.max_by(F.col(c), F.when(F.array_contains(present_col, c), order)).alias(c) for c in evolving]
    found = changes.groupBy(*keys).agg(winner, *kept).select(*keys, "_winner._row.*", *evolving)
    return found.withColumn(present_col, F.array_union(present_col, F.array(*map(F.lit, evolving)))).select(*changes.columns)
