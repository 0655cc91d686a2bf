"""The tables that user lookups read, and where they are kept.

Each is a :class:`~contrail.sinks.stored.WholeTable` below the shared folder, one
set per input folder. It remembers the state of the on-time data it was built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.session import work_path
from contrail.sinks.files import input_stamp
from contrail.sinks.stored import WholeTable
from contrail.sources.tables import ONTIME, table_path

CARRIERS_BY_ORIGIN_TABLE = "t1g2q1"
DESTINATIONS_BY_ORIGIN_TABLE = "t1g2q2"
CARRIERS_BY_ROUTE_TABLE = "t1g2q3"
ITINERARIES_TABLE = "t1g3q2"

# The column that every lookup in the table names.
LOOKED_UP_BY = {
    CARRIERS_BY_ORIGIN_TABLE: "origin",
    DESTINATIONS_BY_ORIGIN_TABLE: "origin",
    CARRIERS_BY_ROUTE_TABLE: "origin",
    ITINERARIES_TABLE: "flight_date",
}


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> WholeTable:
    """The table ``name`` kept for the landed tables in ``tables_dir``."""
    return WholeTable(spark, work_path(spark, "lookups", tables_dir, name), LOOKED_UP_BY[name])


def store_result(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Store ``rows``, computed from the on-time data, and return them as stored.

    While the on-time data stays the same, the stored table does too, and ``rows`` are not computed again.
    """
    table = stored_table(spark, tables_dir, name)
    stamp = input_stamp(spark, table_path(tables_dir, ONTIME))
    if table.built_from() != stamp:
        table.replace(rows, built_from=stamp)
    return table.read()
