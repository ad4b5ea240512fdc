"""Column functions on small invented values, odd ones included."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tierflow.functions import rulemap, rules, timeparse


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_day_first(spark):
    values = [
        "04-03-2021 17:06:07", "04-03-2021 17:06", "4-03-2021 17:06:07", "31-02-2022 10:00:00",
        "2021-03-04 17:06:07", "04-03-2021 24:00:00", " 04-03-2021 17:06:07", "n/a", None, "00-00-0000 00:00:00",
    ]
    got = _one(spark, values, timeparse.parse_day_first)
    assert got[0] == dt.datetime(2021, 3, 4, 17, 6, 7)
    assert got[1] == dt.datetime(2021, 3, 4, 17, 6, 0)
    assert got[2:] == [None] * 8


def test_parse_iso(spark):
    values = [
        "2021-01-16 03:24:38", "2021-01-16T03:24:38", "2021-01-16 03:24:38.5", "2021-01-16 03:24:38.000",
        "2021-01-16 03:24:38.1234567", "0000-00-00 00:00:00", "04/03/2022 10:00", "TBD", None,
    ]
    got = _one(spark, values, timeparse.parse_iso)
    assert got[:4] == [
        dt.datetime(2021, 1, 16, 3, 24, 38),
        dt.datetime(2021, 1, 16, 3, 24, 38),
        dt.datetime(2021, 1, 16, 3, 24, 38, 500000),
        dt.datetime(2021, 1, 16, 3, 24, 38),
    ]
    assert got[4:] == [None] * 5


def test_display_text_has_real_minutes_and_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 4, 17, 6, 7, 250000),)], "t timestamp")
    assert df.select(timeparse.display_text("t")).first()[0] == "04-Mar-2021 17:06:07"


@pytest.mark.parametrize(
    "text,names,valid",
    [
        ("{1:'UPPER' , 2:'WITHOUT_SPECIAL_CHARS' ,  3: 'CONVERT_DTTM_FORMAT' }", ["UPPER", "WITHOUT_SPECIAL_CHARS", "CONVERT_DTTM_FORMAT"], True),
        ("{2:'WITHOUT_SPECIAL_CHARS', 1:'UPPER'}", ["UPPER", "WITHOUT_SPECIAL_CHARS"], True),
        ('{1:"NUMBER_FORMAT"}', ["NUMBER_FORMAT"], True),
        ("{}", [], True),
        ("{ }", [], True),
        ("{1:'upper'}", ["upper"], False),
        ("{1:'UPPER', 1:'NUMBER_FORMAT'}", ["NUMBER_FORMAT", "UPPER"], False),
        ("{10:'UPPER', 9:'NUMBER_FORMAT'}", ["NUMBER_FORMAT", "UPPER"], True),
        ("UPPER", None, False),
        ("{1:UPPER}", None, False),
        (None, None, False),
    ],
)
def test_rule_map_parsing(spark, text, names, valid):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(rulemap.ordered_rule_names("t").alias("n"), rulemap.rule_map_is_valid("t").alias("ok")).first()
    assert row.n == names
    assert row.ok is valid


def test_strip_special_chars_keeps_letters_digits_and_spaces(spark):
    values = [" delivered", 'a,b"c', "livraison: à domicile", "ok\r\nnext\tline", "Ünïcödé 123", "", None]
    got = _one(spark, values, rules.strip_special_chars)
    assert got == [" delivered", "abc", "livraison à domicile", "oknextline", "Ünïcödé 123", "", None]
    again = _one(spark, [g for g in got], rules.strip_special_chars)
    assert again == got


def test_number_format(spark):
    got = _one(spark, ["1,234.50", "12", "-3.25", "1,23", "abc", None, " 7 "], rules.number_format)
    assert got == [decimal.Decimal("1234.500000"), decimal.Decimal("12.000000"), decimal.Decimal("-3.250000"), None, None, None, decimal.Decimal("7.000000")]


def test_upper_keeps_nulls_and_blanks(spark):
    assert _one(spark, ["abc ", "AbC", None], rules.upper) == ["ABC ", "ABC", None]


def test_rule_chain_skips_text_rules_on_timestamps(spark):
    df = spark.createDataFrame([("ab-c", dt.datetime(2021, 3, 4, 17, 6, 7))], "id string, t timestamp")
    out = rules.apply_rule_chain(df, {"id": ("UPPER", "WITHOUT_SPECIAL_CHARS"), "t": ("UPPER", "CONVERT_DTTM_FORMAT")})
    row = out.first()
    assert row.id == "ABC" and row.t == dt.datetime(2021, 3, 4, 17, 6, 7) and row.t_cnv == "04-Mar-2021 17:06:07"
    with pytest.raises(ValueError):
        rules.apply_rule_chain(df, {"id": ("NOT_A_RULE",)})
