"""Reading the loose rule-map text of the column-rule table as data.

``formatting_rules`` holds text such as ``{1:'UPPER' , 2:'WITHOUT_SPECIAL_CHARS'}``:
bare integer ordinals, names in single or double quotes, free blanks, and
``{}`` for no rules. It is parsed with regular expressions on the executors and
never evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rule names a column may list, in the order the rule chain documents them.
KNOWN_RULES = ("UPPER", "WITHOUT_SPECIAL_CHARS", "NUMBER_FORMAT", "CONVERT_DTTM_FORMAT")

_ENTRY = r"""\s*[+-]?[0-9]+\s*:\s*(?:'[^']*'|"[^"]*")\s*"""
# The whole text: braces around zero or more comma-separated entries.
MAP_SHAPE = r"^\s*\{(" + _ENTRY + r"(," + _ENTRY + r")*|\s*)\}\s*$"
_ORDINAL = r"""([+-]?[0-9]+)\s*:\s*(?:'[^']*'|"[^"]*")"""
_NAME = r"""[+-]?[0-9]+\s*:\s*(?:'([^']*)'|"([^"]*)")"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rule_entries(text: Column | str) -> Column:
    """``array<struct<ordinal:bigint,name:string>>`` in written order; NULL if the text does not parse."""
    text = _col(text)
    ordinals = F.regexp_extract_all(text, F.lit(_ORDINAL), 1)
    quoted_single = F.regexp_extract_all(text, F.lit(_NAME), 1)
    quoted_double = F.regexp_extract_all(text, F.lit(_NAME), 2)
    entries = F.arrays_zip(ordinals, quoted_single, quoted_double)
    as_struct = F.transform(
        entries,
        lambda e: F.struct(
            e.getField("0").try_cast("bigint").alias("ordinal"),
            F.trim(F.when(e.getField("1") != "", e.getField("1")).otherwise(e.getField("2"))).alias("name"),
        ),
    )
    return F.when(text.rlike(MAP_SHAPE), as_struct)


def ordered_rule_names(text: Column | str) -> Column:
    """Rule names sorted by numeric ordinal; NULL when the text does not parse."""
    entries = rule_entries(text)
    return F.transform(F.array_sort(entries), lambda e: e.getField("name"))


def rule_map_is_valid(text: Column | str) -> Column:
    """Parses, ordinals are distinct integers, and every name is a known rule."""
    entries = rule_entries(text)
    ordinals = F.transform(entries, lambda e: e.getField("ordinal"))
    names = F.transform(entries, lambda e: e.getField("name"))
    known = F.array(*[F.lit(n) for n in KNOWN_RULES])
    return F.coalesce(
        entries.isNotNull()
        & F.forall(ordinals, lambda o: o.isNotNull())
        & (F.size(F.array_distinct(ordinals)) == F.size(ordinals))
        & F.forall(names, lambda n: F.array_contains(known, n)),
        F.lit(False),
    )
