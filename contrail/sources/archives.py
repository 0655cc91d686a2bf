"""Zip deliveries of on-time and passenger market CSV files.

Archives arrive as rows of (path, content bytes): the ``binaryFile`` source
gives exactly that shape for a folder of zip files, and a landed table of
deliveries has it too. Python on the executors only opens each archive and
streams its CSV members line by line, in bounded batches; CSV parsing, typing
and writing stay in Spark.

An archive counts as a whole: every member is read to its end before the first
line is given out, so a damaged archive yields no rows, only its status.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import decimal_int, decimal_long, normalise_code, strict_date

# A row is a record's line, or an archive's status: readable, CSV members and records.
CONTENT_SCHEMA = "path string, line string, ok boolean, csv_members int, records bigint"
BATCH_LINES = 8192

# 1-based positions of the on-time CSV layout that the jobs use.
ONTIME_CSV_POSITIONS = {
    "flight_date": 6, "unique_carrier": 7, "airline_id": 8, "carrier": 9, "flight_num": 11,
    "origin": 12, "dest": 18, "crs_dep_time": 24, "dep_del15": 28, "arr_delay": 37,
    "arr_delay_minutes": 38, "arr_del15": 39, "cancelled": 42, "diverted": 44,
}
ONTIME_CSV_FIELDS = 45
NUMBER_FIELDS = ("crs_dep_time", "dep_del15", "arr_delay", "arr_delay_minutes", "arr_del15", "cancelled", "diverted")

# 1-based positions of the market CSV layout that the jobs use. Deliveries have
# 32 fields, older files 25; the used ones are at the same places.
MARKET_CSV_POSITIONS = {"passengers": 1, "origin": 14, "dest": 21}
MARKET_CSV_FIELDS = 32


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _open_intact(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None unless every member decompresses to its end with the right checksum."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            with archive.open(member) as raw:
                while raw.read(1 << 20):
                    pass
    except Exception:  # damage can surface as almost any error of the decompressors
        return None
    return archive


def _member_lines(archive: zipfile.ZipFile, name: str) -> Iterator[str]:
    """The non-empty lines of a member after its header."""
    with archive.open(name) as raw:
        lines = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
        next(lines, None)
        for line in lines:
            line = line.rstrip("\r\n")
            if line:
                yield line


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "line", "ok", "csv_members", "records"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        kinds = {"ok": "boolean", "csv_members": "Int32", "records": "Int64"}
        return pd.DataFrame(rows, columns=columns).astype(kinds)

    rows: list[tuple] = []
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = _open_intact(content)
            if archive is None:
                rows.append((path, None, False, None, None))
                continue
            names, records = [n for n in archive.namelist() if _is_csv(n)], 0
            for name in names:
                for line in _member_lines(archive, name):
                    rows.append((path, line, None, None, None))
                    records += 1
                    if len(rows) >= BATCH_LINES:
                        yield frame(rows)
                        rows = []
            rows.append((path, None, True, len(names), records))
    if rows:
        yield frame(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """Record lines and one status row per archive, from a single pass over the archives.

    Opening archives is work per archive, whatever the splits of the table
    that holds them, so they are dealt out by path first.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path", "content").repartition(tasks, "path").mapInPandas(_contents, CONTENT_SCHEMA)


def archive_lines(contents: DataFrame) -> DataFrame:
    """(path, line) of every record in the contents of archives."""
    return contents.where(F.col("ok").isNull()).select("path", "line")


def archive_status(contents: DataFrame) -> DataFrame:
    """One row per archive: readable, its CSV members and its record lines."""
    return contents.where(F.col("ok").isNotNull()).select("path", "ok", "csv_members", "records")


def read_archive_directory(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """Archives of a folder tree as (path, content) rows, via the ``binaryFile`` source."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def _csv_schema(n: int) -> str:
    return ", ".join(f"c{i} STRING" for i in range(1, n + 1))


def parse_ontime_lines(lines: DataFrame) -> DataFrame:
    """Typed flight rows from raw on-time CSV lines (quote-aware, doubled quotes)."""
    parsed = lines.select(
        "path",
        F.from_csv("line", _csv_schema(ONTIME_CSV_FIELDS + 1), {"escape": '"', "mode": "PERMISSIVE"}).alias("r"),
    )
    pick = {name: F.col(f"r.c{pos}") for name, pos in ONTIME_CSV_POSITIONS.items()}
    return parsed.select(
        "path",
        strict_date(pick["flight_date"]).alias("flight_date"),
        *[pick[c].alias(c) for c in ("unique_carrier", "airline_id", "carrier", "flight_num", "origin", "dest")],
        *[decimal_int(pick[c]).alias(c) for c in NUMBER_FIELDS],
    )


def parse_market_lines(lines: DataFrame) -> DataFrame:
    """Passengers and normalised airport codes from raw market CSV lines."""
    parsed = lines.select("path", F.from_csv("line", _csv_schema(MARKET_CSV_FIELDS + 1), {"escape": '"'}).alias("r"))
    pick = {name: F.col(f"r.c{position}") for name, position in MARKET_CSV_POSITIONS.items()}
    return parsed.select(
        "path",
        decimal_long(pick["passengers"]).alias("passengers"),
        normalise_code(pick["origin"]).alias("origin"),
        normalise_code(pick["dest"]).alias("dest"),
    )
