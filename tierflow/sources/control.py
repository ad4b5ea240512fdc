"""The two control tables: feed configuration and column rules.

Both are small and fixed in size (a handful of rows per feed), so a feed's
settings are collected to the driver once and turned into frozen dataclasses. Everything that reads the data itself stays on the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.rulemap import ordered_rule_names, rule_entries

FEED_CONFIG_NOT_NULL = (
    "process_id",
    "source_bucket_path",
    "source_file_format",
    "source_file_pattern",
    "sink_delta_table",
)

FEED_CONFIG_DDL = (
    "process_id string, source_bucket_path string, source_file_format string, "
    "source_file_pattern string, sink_delta_table string, column_delimeter string, "
    "preprocessing_steps string, min_number_of_records bigint, max_latency_hours string, "
    "active string, checkpoint string, groupbykey string, count_col string"
)

COLUMN_RULES_DDL = (
    "process_id string, col_name string, is_primary_key string, is_required string, "
    "convert_hash string, formatting_rules string, active string"
)


def is_active(c: str = "active"):
    """A control row is active only when the flag is exactly ``'y'``."""
    return F.coalesce(F.col(c) == F.lit("y"), F.lit(False))


def _flag(c: str):
    return F.coalesce(F.col(c) == F.lit("y"), F.lit(False))


def active_feed_lookup(feed_config: DataFrame) -> DataFrame:
    """One row per process id: how many active rows it has and, when exactly one, its settings."""
    active = is_active()
    summary = feed_config.groupBy("process_id").agg(
        F.count_if(active).alias("active_rows"),
        F.max_by(
            F.struct(
                "source_file_pattern", "sink_delta_table", "groupbykey", "count_col", "min_number_of_records"
            ),
            F.when(active, F.lit(1)),
        ).alias("_row"),
    )
    ok = F.col("active_rows") == 1
    return summary.select(
        "process_id",
        F.col("active_rows").cast("bigint").alias("active_rows"),
        F.when(ok, "ok").when(F.col("active_rows") == 0, "missing").otherwise("ambiguous").alias("status"),
        *[
            F.when(ok, F.col("_row").getField(c)).alias(c)
            for c in ("source_file_pattern", "sink_delta_table", "groupbykey", "count_col", "min_number_of_records")
        ],
    )


def column_rule_lookup(column_rules: DataFrame) -> DataFrame:
    """Per feed with an active rule: its sorted key columns and required columns."""
    active = column_rules.where(is_active())
    return active.groupBy("process_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.when(_flag("is_primary_key"), F.col("col_name"))))).alias(
            "key_columns"
        ),
        F.array_sort(F.array_distinct(F.collect_list(F.when(_flag("is_required"), F.col("col_name"))))).alias(
            "required_columns"
        ),
    )


def rule_map_invert(column_rules: DataFrame) -> DataFrame:
    """Turn column -> rules into rule -> columns per feed, over active rules."""
    entries = column_rules.where(is_active()).select(
        "process_id", "col_name", F.explode(rule_entries("formatting_rules")).alias("e")
    )
    return entries.groupBy("process_id", F.col("e.name").alias("rule_name")).agg(
        F.array_sort(F.array_distinct(F.collect_list("col_name"))).alias("col_names")
    )


def rule_config_check(column_rules: DataFrame) -> DataFrame:
    """Every rule row with its rules in ordinal order and whether the map is valid."""
    from tierflow.functions.rulemap import rule_map_is_valid

    return column_rules.select(
        "process_id",
        "col_name",
        "active",
        ordered_rule_names("formatting_rules").alias("rules"),
        rule_map_is_valid("formatting_rules").alias("valid"),
    )


@dataclass(frozen=True)
class FeedConfig:
    """The single active configuration row of a feed."""

    process_id: str
    source_bucket_path: str
    source_file_format: str
    source_file_pattern: str
    sink_delta_table: str
    column_delimeter: str | None
    preprocessing_steps: str | None
    min_number_of_records: int | None
    max_latency_hours: str | None
    checkpoint: str | None
    groupbykey: str | None
    count_col: str | None

    @property
    def layer_base(self) -> str:
        """``default.orders_bronze`` -> ``orders``: the stem all layer names share."""
        name = self.sink_delta_table.split(".")[-1]
        return name[: -len("_bronze")] if name.endswith("_bronze") else name

    def layer(self, suffix: str) -> str:
        return f"{self.layer_base}_{suffix}"


def load_feed(feed_config: DataFrame, process_id: str) -> FeedConfig:
    """The feed's active row; exactly one must exist."""
    rows = (
        feed_config.where(is_active() & (F.col("process_id") == process_id))
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        state = "no active row" if not rows else "several active rows"
        raise ValueError(f"feed {process_id!r} has {state} in the feed configuration")
    r = rows[0].asDict()
    return FeedConfig(**{k: r.get(k) for k in FeedConfig.__dataclass_fields__})


def active_feed_ids(feed_config: DataFrame) -> list[str]:
    """Process ids with exactly one active configuration row, sorted."""
    rows = active_feed_lookup(feed_config).where("status = 'ok'").select("process_id").collect()
    return sorted(r.process_id for r in rows)


@dataclass(frozen=True)
class RuleSet:
    """A feed's active column rules, read per batch so edits apply at the next batch."""

    process_id: str
    key_columns: tuple[str, ...]
    required_columns: tuple[str, ...]
    hashed_columns: tuple[str, ...]
    chain: dict[str, tuple[str, ...]] = field(default_factory=dict)


def load_rules(column_rules: DataFrame, process_id: str) -> RuleSet:
    """Collect the feed's active rules (a few rows) into a RuleSet."""
    rows = (
        column_rules.where(is_active() & (F.col("process_id") == process_id))
        .select(
            "col_name",
            _flag("is_primary_key").alias("key"),
            _flag("is_required").alias("required"),
            _flag("convert_hash").alias("hashed"),
            ordered_rule_names("formatting_rules").alias("rules"),
        )
        .distinct()
        .collect()
    )
    chain: dict[str, tuple[str, ...]] = {}
    for r in sorted(rows, key=lambda r: r.col_name or ""):
        if r.col_name is None:
            continue
        if r.rules is None:
            raise ValueError(f"rule map of column {r.col_name!r} in feed {process_id!r} does not parse")
        chain[r.col_name] = tuple(chain.get(r.col_name, ())) + tuple(r.rules)
    return RuleSet(
        process_id=process_id,
        key_columns=tuple(sorted({r.col_name for r in rows if r.key and r.col_name})),
        required_columns=tuple(sorted({r.col_name for r in rows if r.required and r.col_name})),
        hashed_columns=tuple(sorted({r.col_name for r in rows if r.hashed and r.col_name})),
        chain=chain,
    )

