"""Streaming jobs over the completed-flight message topic.

Each ``start_*`` function takes a streaming DataFrame of messages
(topic_partition, msg_offset, ts, value), an output folder and a checkpoint
folder, and starts the query. Running totals live in Spark's state store
and are checkpointed, so a restarted query resumes exactly where it
stopped. Rankings are recomputed in ``foreachBatch`` over the aggregated
state (one row per key, never per message) and stored under the micro-batch's
id, so a replayed one rewrites the same content.

Triggers: ``available_now=True`` processes what has arrived and stops (a
periodic deployment or a backfill); otherwise ``processing_time`` sets the
micro-batch interval of a continuously running query.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.endpoints import airport_endpoints
from contrail.operators.ranking import pack_top_map, top_n, top_n_per_group
from contrail.sinks.stored import WholeTable
from contrail.streaming.messages import PARSED_COLUMNS, valid_messages, with_parsed_fields

log = logging.getLogger(__name__)

BatchFn = Callable[[DataFrame, int], None]


def start_batches(
    df: DataFrame,
    checkpoint: str,
    fn: BatchFn,
    mode: str = "append",
    available_now: bool = True,
    processing_time: str = "10 seconds",
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query.

    ``state_partitions`` sets how many partitions the running state is
    spread over; a new query fixes it in its checkpoint, and a restarted
    query keeps the number it started with. It only applies at start, so
    the session setting is changed just for the call and then restored.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


# --------------------------------------------------------------------------
# Parsing and quarantine
# --------------------------------------------------------------------------


def start_parse_messages(stream: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append valid messages (typed), damaged messages, and per-batch counts.

    Counts of messages and dropped messages are reported twice: as the
    ``message_quality`` observed metrics of every micro-batch's progress
    event, and as a ``metrics`` table. Each micro-batch writes its own
    folder of each table, replacing an earlier attempt of the same batch,
    so nothing is repeated on restart.
    """
    parsed_stream = with_parsed_fields(stream).observe(
        "message_quality",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("dropped"),
    )

    def per_batch(parsed: DataFrame, batch_id: int) -> None:
        parsed = parsed.persist()
        folder = f"batch_id={batch_id:012d}"
        parsed.where(F.col("valid")).select(*PARSED_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/parsed/{folder}"
        )
        parsed.where(~F.col("valid")).select("topic_partition", "msg_offset", "value").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/damaged/{folder}")
        counts = parsed.agg(
            F.count_if(F.col("valid")).alias("valid"), F.count_if(~F.col("valid")).alias("dropped")
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        counts.write.mode("overwrite").parquet(f"{out_dir}/metrics/{folder}")
        row = counts.first()
        log.info("batch %d: %d valid messages, %d dropped", batch_id, row["valid"], row["dropped"])
        parsed.unpersist()

    return start_batches(parsed_stream, checkpoint, per_batch, **trigger)


def parsed_messages(spark, out_dir: str) -> DataFrame:
    """The valid messages written by :func:`start_parse_messages`."""
    return spark.read.parquet(f"{out_dir}/parsed").select(*PARSED_COLUMNS)


def damaged_messages(spark, out_dir: str) -> DataFrame:
    """The damaged messages written by :func:`start_parse_messages`."""
    return spark.read.parquet(f"{out_dir}/damaged").select("topic_partition", "msg_offset", "value")


def dropped_per_batch(spark, out_dir: str) -> DataFrame:
    """The per-batch counts written by :func:`start_parse_messages`."""
    return spark.read.parquet(f"{out_dir}/metrics").select("batch_id", "valid", "dropped")


# --------------------------------------------------------------------------
# Running leaderboards (complete mode: the batch is the whole aggregated state)
# --------------------------------------------------------------------------


def _publish(table: WholeTable, title: str, n: int) -> Callable[[DataFrame, int, DataFrame], None]:
    def publish(ranked: DataFrame, batch_id: int, state: DataFrame) -> None:
        table.replace(ranked, batch_id)
        seen = state.count()
        log.info("batch %d: %s, %d keys seen", batch_id, title, seen)
        print(f"--- {title} after batch {batch_id}: {seen} seen")
        table.read().orderBy("rank").show(n, truncate=False)

    return publish


def start_top_airports(stream: DataFrame, table: WholeTable, checkpoint: str, n: int = 10, **trigger) -> StreamingQuery:
    """Running busiest airports: each valid message counts for its origin and its dest."""
    counts = airport_endpoints(valid_messages(stream)).groupBy("airport").agg(F.count(F.lit(1)).alias("flights"))
    publish = _publish(table, f"top {n} airports", n)

    def per_batch(state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        ranked = top_n(state, [F.desc("flights"), F.desc("airport")], n).select("airport", "flights", "rank")
        publish(ranked, batch_id, state)
        state.unpersist()

    return start_batches(counts, checkpoint, per_batch, mode="complete", **trigger)


def start_top_carriers(stream: DataFrame, table: WholeTable, checkpoint: str, n: int = 10, **trigger) -> StreamingQuery:
    """Running carriers (unique_carrier) with the best exact on-time arrival ratio."""
    ratios = valid_messages(stream).groupBy(F.col("unique_carrier").alias("carrier")).agg(
        (F.lit(1.0) - F.avg("arr_del15")).alias("on_time_ratio")
    )
    publish = _publish(table, f"top {n} carriers", n)

    def per_batch(state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        ranked = top_n(state, [F.desc("on_time_ratio"), F.asc("carrier")], n).select("carrier", "on_time_ratio", "rank")
        publish(ranked, batch_id, state)
        state.unpersist()

    return start_batches(ratios, checkpoint, per_batch, mode="complete", **trigger)


def start_group_leaderboard(
    stream: DataFrame,
    table: WholeTable,
    checkpoint: str,
    group: list[str],
    member: str,
    flag: str,
    map_name: str,
    n: int = 10,
    **trigger,
) -> StreamingQuery:
    """Per group, the ``n`` members with the best on-time ratio of ``flag``, as a map.

    Every member keeps its running ratio in the state (an idle member can be
    promoted when others fall); each micro-batch ranks every group and
    stores all maps anew.
    """
    member_col = "unique_carrier" if member == "carrier" else member
    ratios = valid_messages(stream).groupBy(*group, F.col(member_col).alias(member)).agg(
        (F.lit(1.0) - F.avg(flag)).alias("ratio")
    )

    def per_batch(state: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(state, group, [F.desc("ratio"), F.asc(member)], n)
        packed = pack_top_map(ranked, group, member, "ratio").withColumnRenamed("entries", map_name)
        table.replace(packed, batch_id)
        log.info("batch %d: %s refreshed", batch_id, table.path)

    return start_batches(ratios, checkpoint, per_batch, mode="complete", **trigger)


def start_distinct_keys(stream: DataFrame, table: WholeTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Running counts of valid messages and of distinct airports, carriers and routes.

    The state holds one row per distinct key (tagged by kind), not per message.
    """
    v = valid_messages(stream)
    none = F.lit(None).cast("string")
    tagged = v.select(
        F.inline(
            F.array(
                F.struct(F.lit("m").alias("tag"), none.alias("k1"), none.alias("k2")),
                F.struct(F.lit("a").alias("tag"), F.col("origin").alias("k1"), none.alias("k2")),
                F.struct(F.lit("a").alias("tag"), F.col("dest").alias("k1"), none.alias("k2")),
                F.struct(F.lit("c").alias("tag"), F.col("unique_carrier").alias("k1"), none.alias("k2")),
                F.struct(F.lit("r").alias("tag"), F.col("origin").alias("k1"), F.col("dest").alias("k2")),
            )
        )
    )
    keys = tagged.groupBy("tag", "k1", "k2").agg(F.count(F.lit(1)).alias("seen"))

    def per_batch(state: DataFrame, batch_id: int) -> None:
        summary = state.agg(
            F.coalesce(F.sum(F.when(F.col("tag") == "m", F.col("seen"))), F.lit(0)).cast("bigint").alias("messages"),
            F.count_if(F.col("tag") == "a").alias("airports"),
            F.count_if(F.col("tag") == "c").alias("carriers"),
            F.count_if(F.col("tag") == "r").alias("routes"),
        )
        table.replace(summary, batch_id)

    return start_batches(keys, checkpoint, per_batch, mode="complete", **trigger)


def start_flights_by_route(stream: DataFrame, table: WholeTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Running flights and late arrivals per directed route, upserting only changed routes.

    Update mode emits just the routes a micro-batch touched, with their
    running totals; those rows replace the stored rows of the same routes.
    """
    totals = valid_messages(stream).groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arr_del15") != 0).alias("late_arrivals")
    )

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        table.upsert(changed, ["origin", "dest"], batch_id)

    return start_batches(totals, checkpoint, per_batch, mode="update", **trigger)


# --------------------------------------------------------------------------
# Approximate running top airports with bounded state
# --------------------------------------------------------------------------


def merge_heavy_hitters(summary: DataFrame | None, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge exact batch counts into a Misra-Gries summary of at most ``capacity`` counters.

    The union is summed per airport; if more than ``capacity`` airports
    remain, the (capacity + 1)-th largest count is subtracted from all of them.
    Estimates never exceed the true count and fall short of it by at most
    N / (capacity + 1) over N counted items. Counters that fall to 0 stay while
    there is room, so a top list has entries even when all airports tie.
    """
    merged = counts if summary is None else summary.unionByName(counts)
    merged = merged.groupBy("airport").agg(F.sum("flights").cast("bigint").alias("flights"))
    largest = merged.orderBy(F.desc("flights"), F.desc("airport")).limit(capacity + 1)
    place = F.row_number().over(Window.orderBy(F.desc("flights"), F.desc("airport")))
    cut = largest.withColumn("place", place)
    excess = F.coalesce(F.max(F.when(F.col("place") > capacity, F.col("flights"))).over(Window.partitionBy()), F.lit(0))
    return cut.withColumn("excess", excess).where(F.col("place") <= capacity).select(
        "airport", (F.col("flights") - F.col("excess")).alias("flights")
    )


def start_approx_top_airports(
    stream: DataFrame, table: WholeTable, checkpoint: str, capacity: int = 1000, **trigger
) -> StreamingQuery:
    """Approximate running airport counts kept in a summary of at most ``capacity`` rows.

    Each micro-batch counts its own airports exactly (a distributed
    aggregation), merges them into the previous summary and stores the new
    summary under its batch id, so state never grows with the number of
    airports and a replayed batch reproduces the same summary.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = airport_endpoints(valid_messages(batch)).groupBy("airport").agg(F.count(F.lit(1)).alias("flights"))
        summary = merge_heavy_hitters(table.read(before=batch_id), counts, capacity)
        table.replace(summary, batch_id)

    return start_batches(stream, checkpoint, per_batch, **trigger)


def approx_top_airports(summary: DataFrame, n: int = 10) -> DataFrame:
    """The current top ``n`` airports of the summary, with their estimates."""
    ranked = top_n(summary, [F.desc("flights"), F.desc("airport")], n)
    return ranked.select("airport", F.col("flights").alias("flights_estimate"), "rank")
