"""Properties that hold for any input: parsing against a plain-Python reading, and algebraic laws."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.parsing import decimal_int, split_on_delimiters
from contrail.operators.endpoints import airport_endpoints
from contrail.plans import punctuality
from contrail.sources.extracts import MARKET_LINE_DELIMITERS
from contrail.sources.tables import read_ontime

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def python_decimal_int(text):
    """The reading of decimal text: an integer truncated toward zero, or None."""
    if text is None or not DECIMAL.fullmatch(text):
        return None
    whole = text.split(".", 1)[0]
    if whole in ("", "+", "-"):
        return 0
    value = int(whole)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.e \n", max_size=12)), min_size=1, max_size=300))
def test_decimal_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(decimal_int("x")).collect()]
    assert got == [python_decimal_int(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="AB12 \t,;.?!-:@[](){}_*/x", max_size=20), min_size=1, max_size=200))
def test_delimiter_split_matches_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "x string")
    got = [r[0] for r in df.select(split_on_delimiters("x", MARKET_LINE_DELIMITERS)).collect()]
    pattern = "[" + re.escape(MARKET_LINE_DELIMITERS) + "]"
    assert got == [[t for t in re.split(pattern, v) if t] for v in lines]


def test_endpoint_counts_sum_to_twice_the_rows(spark, small_dir):
    ontime = read_ontime(spark, small_dir)
    total = airport_endpoints(ontime).groupBy("airport").count().agg(F.sum("count")).first()[0]
    assert total == 2 * ontime.count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    ontime = read_ontime(spark, small_dir)
    shuffled = ontime.repartition(7, "flight_num")
    for fn in (punctuality.top_carriers_by_route, punctuality.route_delay_summary, punctuality.rank_weekdays):
        assert sorted(map(tuple, fn(ontime).collect())) == sorted(map(tuple, fn(shuffled).collect()))
