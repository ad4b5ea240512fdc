"""Validation and quarantine: the step between bronze and silver.

Times are parsed first, once. A row is invalid when any required column, or
any key column, is NULL after parsing, or when a key column is missing from
the batch altogether, or when a value didn't fit its column's type; ``_failed_columns`` names the checks that failed. Invalid
rows are written aside to a quarantine table by default; ``on_invalid="keep"``
passes them on tagged instead, for consumers that want every arrival in silver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.rules import apply_rule_chain, hash_value
from tierflow.functions.timeparse import PARSERS

PARSED_PREFIX = "_parsed_"


def parse_time_columns(df: DataFrame, time_columns: Mapping[str, str | Callable[[Column], Column]]) -> DataFrame:
    """Add ``_parsed_<col>`` for every configured time column present as text."""
    types = dict(df.dtypes)
    adds: dict[str, Column] = {}
    for c, parser in time_columns.items():
        if c not in types:
            continue
        if types[c] == "timestamp":
            adds[PARSED_PREFIX + c] = F.col(c)
        else:
            parse = PARSERS[parser] if isinstance(parser, str) else parser
            adds[PARSED_PREFIX + c] = parse(F.col(c).cast("string"))
    return df.withColumns(adds) if adds else df


def checked_value(df: DataFrame, c: str) -> Column:
    """The value a check looks at: the parsed time when there is one, else the column."""
    return F.col(PARSED_PREFIX + c) if PARSED_PREFIX + c in df.columns else F.col(c)


def tag_records(
    df: DataFrame, key_columns: Iterable[str], required_columns: Iterable[str]
) -> DataFrame:
    """Add ``_failed_columns`` (sorted) and ``_record_type`` ('silver' or 'invalid')."""
    checks: dict[str, Column] = {}
    for c in sorted(set(key_columns) | set(required_columns)):
        checks[c] = F.lit(True) if c not in df.columns else checked_value(df, c).isNull()
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(c)) for c, cond in checks.items()]) if checks else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    if "_unfit" in df.columns:  # values that their column's type can't hold
        failed = F.array_sort(F.array_union(failed, F.coalesce("_unfit.column_name", F.array().cast("array<string>"))))
    return df.withColumn("_failed_columns", failed).withColumn(
        "_record_type", F.when(F.size("_failed_columns") > 0, F.lit("invalid")).otherwise(F.lit("silver"))
    )


def missing_key_columns(df: DataFrame, key_columns: Iterable[str]) -> list[str]:
    return [c for c in key_columns if c not in df.columns]


def stage(
    df: DataFrame,
    time_columns: Mapping[str, str],
    key_columns: Iterable[str],
    required_columns: Iterable[str],
) -> DataFrame:
    """Parse times and tag every row; raw columns are kept for bronze and quarantine."""
    return tag_records(parse_time_columns(df, time_columns), key_columns, required_columns)


def drop_parsed(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(PARSED_PREFIX)])


def quarantine_rows(staged: DataFrame) -> DataFrame:
    """Invalid rows as they arrived, with the checks that failed."""
    return drop_parsed(staged.where(F.col("_record_type") == "invalid"))


def formatted_rows(
    staged: DataFrame,
    chain: Mapping[str, Iterable[str]],
    hashed_columns: Iterable[str] = (),
    keep_invalid: bool = False,
) -> DataFrame:
    """Rows bound for silver: parsed times replace their text, then the rule chain runs.

    ``hashed_columns`` adds ``<col>_hash`` of the raw value for each column
    whose convert_hash flag is set.
    """
    rows = staged if keep_invalid else staged.where(F.col("_record_type") == "silver")
    hashes = {f"{c}_hash": hash_value(F.col(c)) for c in hashed_columns if c in rows.columns}
    if hashes:
        rows = rows.withColumns(hashes)
    parsed = [c for c in rows.columns if c.startswith(PARSED_PREFIX)]
    rows = rows.withColumns({c[len(PARSED_PREFIX):]: F.col(c) for c in parsed}).drop(*parsed)
    rows = apply_rule_chain(rows, {c: tuple(r) for c, r in chain.items()})
    return rows.drop("_failed_columns", "_unfit")
