"""Typing and cleaning of landed on-time rows.

The landed table keeps every field as text. :func:`typed_view` adds the typed
readings that the questions need; Catalyst prunes whatever a plan does not
use, so every job can start from it without paying for unused parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import (
    decimal_int,
    digits_int,
    hhmm_value,
    is_decimal_text,
    strict_date,
    valid_hhmm,
)

# Landed text fields that hold numbers (delay flags, delays, status flags).
NUMERIC_FIELDS = ("dep_del15", "arr_delay", "arr_delay_minutes", "arr_del15", "cancelled", "diverted")


def typed_view(ontime: DataFrame) -> DataFrame:
    """Landed rows with typed readings under ``t_*`` names.

    ``t_flight_date`` is the real ``yyyy-MM-dd`` date or null; ``t_dep_time``
    the value of an all-digit scheduled time; ``t_hhmm`` the value of a valid
    ``hhmm`` (0 to 2400); the numeric fields are integers truncated toward
    zero, null when the text is not a number.
    """
    cols = [F.col(c) for c in ontime.columns]
    typed = [
        strict_date("flight_date").alias("t_flight_date"),
        digits_int("crs_dep_time").alias("t_dep_time"),
        hhmm_value("crs_dep_time").alias("t_hhmm"),
    ] + [decimal_int(c).alias(f"t_{c}") for c in NUMERIC_FIELDS]
    return ontime.select(*cols, *typed)


def is_completed(prefix: str = "t_") -> Column:
    """A completed flight: neither cancelled nor diverted, both delay flags known."""
    p = prefix
    return (
        (F.col(f"{p}cancelled") == 0)
        & (F.col(f"{p}diverted") == 0)
        & F.col(f"{p}dep_del15").isNotNull()
        & F.col(f"{p}arr_del15").isNotNull()
    )


def completed(ontime: DataFrame) -> DataFrame:
    """Typed view of the completed flights only, repeats kept."""
    return typed_view(ontime).where(is_completed())


def completed_flights(ontime: DataFrame) -> DataFrame:
    """The common input of punctuality questions, one row per completed flight.

    Carrier and airport text is copied unchanged; dates, times, flags and
    delays are typed.
    """
    return completed(ontime).select(
        F.col("t_flight_date").alias("flight_date"),
        "unique_carrier",
        "airline_id",
        "carrier",
        "flight_num",
        "origin",
        "dest",
        F.col("t_dep_time").alias("crs_dep_time"),
        F.col("t_dep_del15").alias("dep_del15"),
        F.col("t_arr_delay").alias("arr_delay"),
        F.col("t_arr_del15").alias("arr_del15"),
    )


def failure_reason() -> Column:
    """First failed validation check of a landed row, or null when it passes.

    Checks in order: a real ``yyyy-MM-dd`` date, a valid ``hhmm`` scheduled
    departure, and decimal text (or null) in every numeric field.
    """
    bad_number = F.lit(False)
    for c in NUMERIC_FIELDS:
        bad_number = bad_number | (F.col(c).isNotNull() & ~is_decimal_text(c))
    return (
        F.when(strict_date("flight_date").isNull(), F.lit("bad_date"))
        .when(~valid_hhmm("crs_dep_time"), F.lit("bad_time"))
        .when(bad_number, F.lit("bad_number"))
    )


def with_failure_reason(ontime: DataFrame) -> DataFrame:
    return ontime.withColumn("reason", failure_reason())


FLIGHTS_COLUMNS = (
    "flight_date", "year", "unique_carrier", "airline_id", "carrier", "tail_num", "flight_num",
    "origin", "dest", "crs_dep_time", "dep_del15", "arr_delay", "arr_delay_minutes", "arr_del15",
    "cancelled", "diverted", "loaded_at",
)


def typed_flights(ontime: DataFrame) -> DataFrame:
    """Valid landed rows as the typed flights table (date, year, typed numbers)."""
    flagged = with_failure_reason(ontime).where(F.col("reason").isNull())
    day = strict_date("flight_date")
    return flagged.select(
        day.alias("flight_date"),
        F.year(day).alias("year"),
        "unique_carrier", "airline_id", "carrier", "tail_num", "flight_num", "origin", "dest",
        hhmm_value("crs_dep_time").alias("crs_dep_time"),
        *[decimal_int(c).alias(c) for c in NUMERIC_FIELDS],
        "loaded_at",
    )


QUARANTINE_COLUMNS = (
    "flight_date", "unique_carrier", "carrier", "flight_num", "origin", "dest", "crs_dep_time",
    "loaded_at", "reason",
)


def validated_rows(ontime: DataFrame) -> DataFrame:
    """All landed rows from one validation: typed, and ``rejected`` with reason and source text where it fails."""
    flagged = with_failure_reason(ontime)
    day, rejected = strict_date("flight_date"), F.col("reason").isNotNull()
    return flagged.select(
        rejected.alias("rejected"),
        "reason",
        F.when(rejected, F.struct("flight_date", "crs_dep_time")).alias("source_text"),
        day.alias("flight_date"),
        F.year(day).alias("year"),
        "unique_carrier", "airline_id", "carrier", "tail_num", "flight_num", "origin", "dest",
        hhmm_value("crs_dep_time").alias("crs_dep_time"),
        *[decimal_int(c).alias(c) for c in NUMERIC_FIELDS],
        "loaded_at",
    )


def quarantined_rows(ontime: DataFrame) -> DataFrame:
    """Landed rows failing validation, with the first failing check as ``reason``."""
    return with_failure_reason(ontime).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
