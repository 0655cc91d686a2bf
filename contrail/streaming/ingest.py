"""Incremental landing of on-time rows as they arrive, and publishing of flight messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.cleaning import FLIGHTS_COLUMNS, quarantined_rows, typed_flights
from contrail.plans.exports import EXPORT_STREAM_EXTRACT_SQL, stream_extract
from contrail.session import work_path
from contrail.sinks.text import write_lines
from contrail.sources.tables import ONTIME, read_ontime
from contrail.streaming.flights import LandedRun
from contrail.streaming.jobs import start_batches


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    # Dynamic partition overwrite replaces only this batch's partitions, so a
    # replayed micro-batch rewrites its own files and never adds a second copy.
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def start_ontime_ingest(
    stream: DataFrame, flights_path: str, quarantine_path: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Type each micro-batch of landed rows into the flights table (by year); quarantine the rest."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(typed_flights(batch), flights_path, batch_id, ["year"])
        _write_batch(quarantined_rows(batch), quarantine_path, batch_id, [])
        batch.unpersist()

    return start_batches(stream, checkpoint, per_batch, **trigger)


def ingest_ontime_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed rows through the incremental ingest, with a restart.

    Returns the flights table built by the stream; it equals the batch load.
    """
    run = LandedRun(spark, tables_dir, ONTIME)
    flights, quarantine = f"{run.dir}/flights", f"{run.dir}/quarantine"
    run.catch_up(lambda: start_ontime_ingest(run.stream(), flights, quarantine, run.checkpoint))
    schema = typed_flights(read_ontime(spark, tables_dir)).schema
    return spark.read.schema(schema).parquet(flights).select(*FLIGHTS_COLUMNS)


def publish_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every completed flight once, as a tab-separated message, to a topic folder.

    The folder is replaced as a whole, so a rerun publishes the same
    messages rather than adding copies. ``publish_kafka`` in
    :mod:`contrail.streaming.topics` sends the same values to a broker.
    """
    path = work_path(spark, "topics", tables_dir, "flight_messages")
    write_lines(stream_extract(read_ontime(spark, tables_dir)), path)
    return spark.read.text(path)


# Reference SQL (DuckDB): the published messages are the stream extract of completed flights.
PUBLISH_FLIGHT_MESSAGES_SQL = EXPORT_STREAM_EXTRACT_SQL.replace(" AS line ", " AS value ")
