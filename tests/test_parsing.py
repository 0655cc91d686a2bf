"""Parsing expressions on hand-written text values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.parsing import (
    decimal_int,
    decimal_long,
    digits_int,
    hhmm_value,
    normalise_code,
    pad_hhmm,
    split_on_delimiters,
    strict_date,
    strict_date_dmy,
)
from contrail.sources.extracts import MARKET_LINE_DELIMITERS


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_decimal_text_truncates_toward_zero(spark):
    values = ["1.00", "1", "-7.00", "-0.5", ".5", "+12.9", "n/a", "", None, "1e3", "NA", "1.2.3", "99999999999"]
    got = [r[0] for r in one_column(spark, values).select(decimal_int("x")).collect()]
    assert got == [1, 1, -7, 0, 0, 12, None, None, None, None, None, None, None]


def test_decimal_long_keeps_large_values(spark):
    got = one_column(spark, ["99999999999.00", "120.00"]).select(decimal_long("x")).collect()
    assert [r[0] for r in got] == [99999999999, 120]


def test_strict_dates(spark):
    values = ["2008-02-29", "2008-02-30", "2008-13-01", "01/15/2008", "2008-2-3", None]
    got = [r[0] for r in one_column(spark, values).select(strict_date("x")).collect()]
    assert got == [dt.date(2008, 2, 29), None, None, None, None, None]
    dmy = [r[0] for r in one_column(spark, ["27/06/2008", "2008-06-27", "31/02/2008"]).select(strict_date_dmy("x")).collect()]
    assert dmy == [dt.date(2008, 6, 27), None, None]


def test_scheduled_times(spark):
    values = ["0930", "930", "2400", "2401", "12345", "9:30", "", None]
    df = one_column(spark, values)
    assert [r[0] for r in df.select(hhmm_value("x")).collect()] == [930, 930, 2400, None, None, None, None, None]
    assert [r[0] for r in df.select(digits_int("x")).collect()] == [930, 930, 2400, 2401, 12345, None, None, None]
    padded = spark.createDataFrame([(930,), (2400,), (5,)], "t int").select(pad_hhmm("t")).collect()
    assert [r[0] for r in padded] == ["0930", "2400", "0005"]


def test_codes_are_trimmed_and_upper_cased(spark):
    got = one_column(spark, ["\t ord\r\n", "7k2", "ATL"]).select(normalise_code("x")).collect()
    assert [r[0] for r in got] == ["ORD", "7K2", "ATL"]


def test_delimiter_split_drops_empty_tokens(spark):
    lines = ["(120,ATL,ORD)", "(,JFK,ATL)", "[7]-a_b c\tt", "a/b*c{d}e@f!g?h;i:j"]
    got = one_column(spark, lines).select(split_on_delimiters("x", MARKET_LINE_DELIMITERS)).collect()
    assert [r[0] for r in got] == [
        ["120", "ATL", "ORD"],
        ["JFK", "ATL"],
        ["7", "a", "b", "c", "t"],
        ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j"],
    ]


def test_split_on_unusual_delimiters(spark):
    got = one_column(spark, ["a^b]c\\d-e"]).select(split_on_delimiters("x", "^]\\-")).collect()
    assert got[0][0] == ["a", "b", "c", "d", "e"]


def test_decimal_int_stays_in_codegen(spark):
    plan = one_column(spark, ["1.00"]).select(decimal_int(F.col("x"))).select("*")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
