"""Formatting rules: named ``Column -> Column`` transforms applied per feed column.

Each rule is a plain Spark expression, so a whole rule chain collapses into one
projection inside whole-stage code generation. Text rules leave columns of
other types unchanged: a parsed time stays a timestamp even when UPPER is
listed for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.timeparse import display_text, parse_iso

# Characters kept by WITHOUT_SPECIAL_CHARS: Unicode letters, decimal digits, space.
SPECIAL_CHARS = r"[^\p{L}\p{Nd} ]"
# Formatted numbers: optional sign, digits with optional comma grouping, optional fraction.
NUMBER_SHAPE = r"^\s*[+-]?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?\s*$"
NUMBER_TYPE = "decimal(38,6)"


def upper(c: Column) -> Column:
    """UPPER: full Unicode upper case; blanks kept, NULL stays NULL."""
    return F.upper(c)


def strip_special_chars(c: Column) -> Column:
    """WITHOUT_SPECIAL_CHARS: keep only letters, decimal digits and spaces."""
    return F.regexp_replace(c, SPECIAL_CHARS, "")


def number_format(c: Column, number_type: str = NUMBER_TYPE) -> Column:
    """NUMBER_FORMAT: ``'1,234.50'`` -> ``1234.50``; malformed text is NULL."""
    text = c.cast("string")
    return F.when(text.rlike(NUMBER_SHAPE), F.regexp_replace(F.trim(text), ",", "").try_cast(number_type))


def hash_value(c: Column) -> Column:
    """convert_hash: lowercase hex SHA-256 of the value's UTF-8 text."""
    return F.sha2(c.cast("string"), 256)


@dataclass(frozen=True)
class Rule:
    """How one named rule changes a column.

    ``kind`` is ``"replace"`` (the column is rewritten in place) or
    ``"derive"`` (a new ``<column><suffix>`` column is added).
    """

    name: str
    fn: Callable[[Column], Column]
    kind: str
    applies_to: frozenset[str]
    suffix: str = ""


def _convert_datetime(c: Column) -> Column:
    return display_text(c)


RULES: Mapping[str, Rule] = {
    "UPPER": Rule("UPPER", upper, "replace", frozenset({"string"})),
    "WITHOUT_SPECIAL_CHARS": Rule("WITHOUT_SPECIAL_CHARS", strip_special_chars, "replace", frozenset({"string"})),
    "NUMBER_FORMAT": Rule("NUMBER_FORMAT", number_format, "replace", frozenset({"string"})),
    "CONVERT_DTTM_FORMAT": Rule(
        "CONVERT_DTTM_FORMAT", _convert_datetime, "derive", frozenset({"timestamp", "string"}), "_cnv"
    ),
}


def apply_rule_chain(df: DataFrame, chain: Mapping[str, Sequence[str]]) -> DataFrame:
    """Apply each column's rules in order, as one projection.

    ``chain`` maps a column name to its rule names, already sorted by ordinal.
    Columns missing from ``df`` are skipped; an unknown rule name is an error.
    """
    types = dict(df.dtypes)
    exprs: dict[str, Column] = {}
    derived: dict[str, Column] = {}
    for col_name, names in chain.items():
        if col_name not in types:
            continue
        current = F.col(col_name)
        current_type = types[col_name]
        for name in names:
            rule = RULES.get(name)
            if rule is None:
                raise ValueError(f"unknown formatting rule {name!r} for column {col_name!r}")
            if current_type not in rule.applies_to:
                continue
            if rule.kind == "replace":
                current = rule.fn(current)
                if rule.name == "NUMBER_FORMAT":
                    current_type = "decimal"
            else:
                source = current if current_type == "timestamp" else parse_iso(current)
                derived[col_name + rule.suffix] = rule.fn(source)
        exprs[col_name] = current
    if not exprs and not derived:
        return df
    out = df.withColumns(exprs) if exprs else df
    return out.withColumns(derived) if derived else out
