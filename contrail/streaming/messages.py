"""Parsing of completed-flight messages.

A message value is tab-separated: unique_carrier, airline_id, origin, dest,
dep_del15, arr_del15. One trailing carriage return is ignored. A message is
valid when it has exactly six fields, the first four non-empty and the two
flags decimal number text; damaged messages never fail a job, they are
flagged and kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import decimal_int, is_decimal_text

TEXT_FIELDS = ("unique_carrier", "airline_id", "origin", "dest")
FLAG_FIELDS = ("dep_del15", "arr_del15")
PARSED_COLUMNS = ("topic_partition", "msg_offset", *TEXT_FIELDS, *FLAG_FIELDS)


def _fields(value: Column) -> Column:
    return F.split(F.regexp_replace(value, r"\r\z", ""), "\t", -1)


def with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Messages with the six typed fields and a ``valid`` flag."""
    parts = _fields(F.col("value"))
    text = {name: F.get(parts, i) for i, name in enumerate(TEXT_FIELDS)}
    flags = {name: F.get(parts, 4 + i) for i, name in enumerate(FLAG_FIELDS)}
    valid = F.size(parts) == 6
    for c in text.values():
        valid = valid & (F.length(c) > 0)
    for c in flags.values():
        valid = valid & is_decimal_text(c) & decimal_int(c).isNotNull()
    return messages.select(
        "*",
        *[c.alias(n) for n, c in text.items()],
        *[decimal_int(c).alias(n) for n, c in flags.items()],
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Typed rows of the valid messages only."""
    return with_parsed_fields(messages).where(F.col("valid")).select(*PARSED_COLUMNS)


def damaged_messages(messages: DataFrame) -> DataFrame:
    """The damaged messages, value unchanged."""
    return with_parsed_fields(messages).where(~F.col("valid")).select("topic_partition", "msg_offset", "value")
