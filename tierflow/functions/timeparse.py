"""Parsing of feed time text into timestamps.

Feeds deliver times as text. Parsing happens once, before validation and the
formatting rules, so every later step sees a real timestamp (a rule such as
UPPER never turns a time back into text). Parsing never raises: text that does
not have the exact expected shape, or names an impossible date, becomes NULL.
The session time zone must be UTC (see ``tierflow.session.use_utc``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first purchase text: two-digit day and month, four-digit year, a 24-hour
# clock and optional seconds.
DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
DAY_FIRST_WITH_SECONDS = "dd-MM-yyyy HH:mm:ss"
DAY_FIRST_WITHOUT_SECONDS = "dd-MM-yyyy HH:mm"

# ISO deadline text: space or T between date and time, optional 1-6 digit fraction.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

DISPLAY_PATTERN = "dd-MMM-yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """``dd-MM-yyyy HH:mm:ss`` or ``dd-MM-yyyy HH:mm`` (seconds 0) as a UTC timestamp."""
    c = _col(c)
    parsed = F.coalesce(
        F.try_to_timestamp(c, F.lit(DAY_FIRST_WITH_SECONDS)),
        F.try_to_timestamp(c, F.lit(DAY_FIRST_WITHOUT_SECONDS)),
    )
    return F.when(c.rlike(DAY_FIRST_SHAPE), parsed)


def parse_iso(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` (``T`` allowed) as a UTC timestamp."""
    c = _col(c)
    return F.when(c.rlike(ISO_SHAPE), F.regexp_replace(c, "T", " ").try_cast("timestamp"))


def parse_any(c: Column | str) -> Column:
    """A timestamp as it is, or text in the day-first or the ISO form."""
    text = _col(c).cast("string")
    return F.coalesce(parse_day_first(text), parse_iso(text))


def with_pattern(parser: str | Callable[[Column], Column], pattern: str) -> Callable[[Column], Column]:
    """A parser that also takes text written exactly in ``pattern``, in UTC."""
    known = PARSERS[parser] if isinstance(parser, str) else parser

    def parse(c: Column | str) -> Column:
        also = F.try_to_timestamp(_col(c), F.lit(pattern))
        return F.coalesce(known(c), F.when(F.date_format(also, pattern) == _col(c), also))

    return parse


def display_text(c: Column | str, pattern: str = DISPLAY_PATTERN) -> Column:
    """A timestamp as display text, e.g. ``04-Mar-2021 17:06:07`` (UTC, English months)."""
    return F.date_format(_col(c), pattern)


PARSERS = {
    "day_first": parse_day_first,
    "iso": parse_iso,
    "any": parse_any,
}
