"""Readers for on-time and market CSV files (plain or gzip), by position.

Layouts are positional and applied on read: every field is read as text
with the quote-aware CSV reader (a doubled quote inside quotes is a quote),
then the used positions are typed with the same rules as the landed
tables. Gzip files are read natively (one task per file, as gzip cannot be
split), and so are plain files, because a quoted field may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.functions.parsing import decimal_int, decimal_long, strict_date
from contrail.sources.archives import (
    MARKET_CSV_FIELDS,
    MARKET_CSV_POSITIONS,
    NUMBER_FIELDS,
    ONTIME_CSV_FIELDS,
    ONTIME_CSV_POSITIONS,
)


def _text_schema(n: int) -> StructType:
    return StructType([StructField(f"c{i}", StringType()) for i in range(1, n + 1)])


def _text(position: int) -> Column:
    """A field as written; empty text is missing."""
    return F.nullif(F.col(f"c{position}"), F.lit(""))


def _read_positional(spark: SparkSession, path: str, fields: int, header: bool) -> DataFrame:
    return (
        spark.read.schema(_text_schema(fields + 1))
        .option("header", str(header).lower())
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true")
        .csv(path)
    )


def read_flights_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Typed flight rows from on-time CSV files, positions as in the monthly deliveries."""
    raw = _read_positional(spark, path, ONTIME_CSV_FIELDS, header)
    pick = {name: _text(pos) for name, pos in ONTIME_CSV_POSITIONS.items()}
    return raw.select(
        strict_date(pick["flight_date"]).alias("flight_date"),
        *[pick[c].alias(c) for c in ("unique_carrier", "airline_id", "carrier", "flight_num", "origin", "dest")],
        *[decimal_int(pick[c]).alias(c) for c in NUMBER_FIELDS],
    )


def read_markets_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Passengers (64-bit) and airport codes as written from market CSV files."""
    raw = _read_positional(spark, path, MARKET_CSV_FIELDS, header)
    pick = {name: _text(pos) for name, pos in MARKET_CSV_POSITIONS.items()}
    return raw.select(
        decimal_long(pick["passengers"]).alias("passengers"),
        pick["origin"].alias("origin"),
        pick["dest"].alias("dest"),
    )
