"""Shared fixtures: a local Spark session and the folders of landed test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("contrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every landed table of a folder as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def make_ontime(spark: SparkSession, rows: list[dict]):
    """A landed on-time table from a few hand-written rows (all text, as landed)."""
    from pyspark.sql import functions as F

    columns = [
        "flight_date", "unique_carrier", "airline_id", "carrier", "tail_num", "flight_num", "origin",
        "origin_city_name", "dest", "dest_city_name", "crs_dep_time", "dep_time", "dep_delay", "dep_del15",
        "crs_arr_time", "arr_time", "arr_delay", "arr_delay_minutes", "arr_del15", "cancelled",
        "cancellation_code", "diverted", "distance", "loaded_at",
    ]
    defaults = {
        "flight_date": "2008-01-07", "unique_carrier": "AA", "airline_id": "19805", "carrier": "AA",
        "tail_num": "N1", "flight_num": "1", "origin": "ORD", "origin_city_name": "Chicago, IL",
        "dest": "LAX", "dest_city_name": "Los Angeles, CA", "crs_dep_time": "0900", "dep_time": "0900",
        "dep_delay": "0.00", "dep_del15": "0.00", "crs_arr_time": "1100", "arr_time": "1100",
        "arr_delay": "0.00", "arr_delay_minutes": "0.00", "arr_del15": "0.00", "cancelled": "0.00",
        "cancellation_code": None, "diverted": "0.00", "distance": "100.00", "loaded_at": "2008-02-10 00:00:00",
    }
    data = [tuple({**defaults, **r}[c] for c in columns) for r in rows]
    schema = ", ".join(f"{c} string" for c in columns)
    df = spark.createDataFrame(data, schema)
    return df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
