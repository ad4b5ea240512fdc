"""Column -> Column building blocks: time parsing, formatting rules, rule maps."""

from tierflow.functions.rulemap import KNOWN_RULES, ordered_rule_names, rule_entries, rule_map_is_valid
from tierflow.functions.rules import RULES, apply_rule_chain, hash_value, number_format, strip_special_chars, upper
from tierflow.functions.timeparse import display_text, parse_day_first, parse_iso

__all__ = [
    "KNOWN_RULES",
    "RULES",
    "apply_rule_chain",
    "display_text",
    "hash_value",
    "number_format",
    "ordered_rule_names",
    "parse_day_first",
    "parse_iso",
    "rule_entries",
    "rule_map_is_valid",
    "strip_special_chars",
    "upper",
]
