"""Readers for headerless extract files and free-form text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import DIGITS_TEXT, decimal_int, decimal_long, split_on_delimiters

# Tab-separated layout of the punctuality extract read by the batch rankings.
PUNCTUALITY_LAYOUT = (
    ("airline_id", "string"), ("origin", "string"), ("dest", "string"),
    ("dep_del15", "int"), ("arr_del15", "int"),
)

# Layout of the legs extract that the itinerary search reads; two status fields follow.
LEGS_LAYOUT = (
    ("flight_date", "string"), ("carrier", "string"), ("flight_num", "string"), ("origin", "string"),
    ("dest", "string"), ("crs_dep_time", "string"), ("arr_delay", "int"),
)

# Layout of the extract of airline ids and arrival flags.
CARRIER_ARRIVALS_LAYOUT = (("airline_id", "string"), ("arr_del15", "int"))

# Characters that separate tokens in free-form passenger market lines: space,
# tab, and , ; . ? ! - : @ [ ] ( ) { } _ * /
MARKET_LINE_DELIMITERS = " \t,;.?!-:@[](){}_*/"


def read_extract(
    spark: SparkSession, path: str, layout: Sequence[tuple[str, str]], sep: str = "\t",
    empty_is_null: bool = False,
) -> DataFrame:
    """Typed columns of a headerless delimited extract, one row per non-empty line.

    Fields are taken by position; a missing field, or a number field that is
    not decimal text, is null, and so is an empty text with ``empty_is_null``.
    Fields beyond the layout are ignored.
    """
    lines = spark.read.text(path).where(F.col("value") != "")
    fields = F.split(F.col("value"), rf"\Q{sep}\E", -1)
    cols = []
    for i, (name, typ) in enumerate(layout):
        raw = F.get(fields, i)
        if empty_is_null:
            raw = F.nullif(raw, F.lit(""))
        if typ == "int":
            raw = decimal_int(raw)
        elif typ == "bigint":
            raw = decimal_long(raw)
        cols.append(raw.alias(name))
    return lines.select(*cols)


def read_tokenized(
    spark_or_lines, path: str | None = None, delimiters: str = MARKET_LINE_DELIMITERS
) -> DataFrame:
    """Passengers, origin and destination from free-form market lines.

    Lines are split at every delimiter, empty tokens dropped. A line yields a
    row only with at least three tokens of which the first is all digits;
    extra tokens are ignored. Codes are upper-cased.
    """
    lines = spark_or_lines.read.text(path) if path is not None else spark_or_lines
    tokens = lines.select(split_on_delimiters("value", delimiters).alias("t"))
    ok = (F.size("t") >= 3) & F.get("t", 0).rlike(DIGITS_TEXT)
    return tokens.where(ok).select(
        F.get("t", 0).try_cast("bigint").alias("passengers"),
        F.upper(F.get("t", 1)).alias("origin"),
        F.upper(F.get("t", 2)).alias("dest"),
    )
