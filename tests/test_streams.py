"""Streams fed in parts, with a restart after each, and streams without a message."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.sinks.stored import PartitionedTable, WholeTable
from contrail.sources.tables import read_table
from contrail.streaming import episodes, flights, jobs, reports
from tests.conftest import as_multiset, duck
from tests.topic import FileTopic, deliver


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="stream-")


def test_leaderboard_over_deliveries_keeps_few_tables(spark, small_dir, work):
    messages = read_table(spark, small_dir, "flight_messages")
    topic = FileTopic(f"{work}/topic", messages)
    table = WholeTable(spark, f"{work}/board")
    highest = messages.agg(F.max("msg_offset")).first()[0]
    cuts = [highest // 3, highest // 2]
    deliver(topic, messages, F.col("msg_offset"), cuts, lambda: jobs.start_top_airports(topic.stream(spark), table, f"{work}/checkpoint"))
    expected = duck(small_dir).execute(flights.STREAM_TOP_AIRPORTS_SQL).fetchall()
    assert as_multiset(table.read().collect()) == as_multiset(expected)
    assert table.number() >= 2 and len(os.listdir(f"{work}/board")) == 2


def received_in_parts(spark, tables_dir, work):
    rows = read_table(spark, tables_dir, "flight_reports")
    low, high = rows.agg(F.min("report_id"), F.max("report_id")).first()
    return rows, FileTopic(f"{work}/topic", rows), [low + (high - low) * part // 5 for part in range(1, 5)]


def test_daily_leaderboards_over_deliveries(spark, small_dir, work):
    rows, topic, cuts = received_in_parts(spark, small_dir, work)
    counts = PartitionedTable(spark, f"{work}/counts", reports.DAILY_FLIGHTS, "day")
    board = PartitionedTable(spark, f"{work}/board", reports.DAILY_BOARD, "day")
    progress = []

    def start():
        query = reports.start_daily_top_airports(topic.stream(spark), counts, board, f"{work}/checkpoint")
        query.awaitTermination()
        progress.extend(query.recentProgress)
        return query

    deliver(topic, rows, F.col("report_id"), cuts, start)
    con = duck(small_dir)
    expected = con.execute(reports.STREAM_DAILY_TOP_AIRPORTS_SQL).fetchall()
    assert as_multiset(board.read().collect()) == as_multiset(expected)
    late = con.execute(
        "SELECT count(*) FROM flight_reports WHERE departed_at <= received_at "
        "AND date_diff('day', CAST(departed_at AS DATE), CAST(received_at AS DATE)) >= 3"
    ).fetchone()[0]
    seen = [p["observedMetrics"]["report_quality"]["too_late"] for p in progress if p["numInputRows"]]
    assert sum(map(int, seen)) == late > 0
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in progress if p["stateOperators"]]
    assert kept[-1] < rows.select("flight_id").distinct().count()


def test_delay_episodes_over_deliveries(spark, small_dir, work):
    rows, topic, cuts = received_in_parts(spark, small_dir, work)
    checkpoint = f"{work}/checkpoint"
    deliver(topic, rows, F.col("report_id"), cuts, lambda: episodes.start_delay_episodes(topic.stream(spark), work, checkpoint))
    expected = duck(small_dir).execute(episodes.STREAM_DELAY_EPISODES_SQL).fetchall()
    assert as_multiset(episodes.read_delay_episodes(spark, work, checkpoint).collect()) == as_multiset(expected)


def test_carrier_recoveries_over_deliveries_let_go_of_old_departures(spark, small_dir, work):
    rows, topic, cuts = received_in_parts(spark, small_dir, work)
    checkpoint = f"{work}/checkpoint"
    deliver(
        topic, rows, F.col("report_id"), cuts,
        lambda: episodes.start_carrier_recoveries(topic.stream(spark), work, checkpoint),
    )
    expected = duck(small_dir).execute(episodes.STREAM_CARRIER_RECOVERY_SQL).fetchall()
    assert as_multiset(episodes.read_carrier_recoveries(spark, work, checkpoint).collect()) == as_multiset(expected)
    held = spark.read.format("statestore").load(checkpoint).select(F.explode("value.groupState.at")).count()
    assert 0 < held < rows.count() / 2
    assert spark.read.parquet(f"{work}/settled").count() > 0


def plain_recoveries(rows, gap):
    """(carrier, last late departure, first departure on time after it or None) of every carrier hit by an episode."""
    late = sorted({(at, carrier) for carrier, at, kind in rows if kind == "late"})
    runs = []
    for at, carrier in late:
        if not runs or at - runs[-1][-1][0] >= gap:
            runs.append([])
        runs[-1].append((at, carrier))
    found = []
    for run in runs:
        for carrier in {c for _, c in run}:
            hit = max(at for at, c in run if c == carrier)
            found.append((carrier, hit, min((at for c, at, k in rows if k == "on_time" and c == carrier and at > hit), default=None)))
    return sorted(found, key=repr)


def test_settling_step_by_step_equals_comparing_all_departures():
    rng = random.Random(11)
    names = ["carrier", "at", "kind"]
    for _ in range(40):
        rows = [(rng.choice("ABC"), rng.randrange(400), rng.choice(["late", "late", "on_time"])) for _ in range(60)]
        # Reports arrive out of order, but none is of a departure before the time that is known to be complete.
        arrival = {row: row[1] + rng.randrange(100) for row in rows}
        found, held, read = [], [], 0
        for now in (150, 200, 330, 600):
            batch = [row for row in rows if read <= arrival[row] < now]
            read = now
            frame = pd.DataFrame(held + batch, columns=names).drop_duplicates().astype({"at": "int64"})
            settled, rest = episodes.settle_recoveries(frame, now - 100, 10)
            found += settled.itertuples(index=False, name=None)
            held = list(rest[names].itertuples(index=False, name=None))
        frame = pd.DataFrame(held, columns=names).astype({"at": "int64"})
        settled, waiting = episodes.settle_recoveries(frame, episodes.ALWAYS, 10)
        found += settled.itertuples(index=False, name=None)
        found += [(carrier, at, None) for carrier, at in zip(waiting["carrier"], waiting["at"])]
        assert sorted(found, key=repr) == plain_recoveries(rows, 10)


def test_streams_without_messages_give_empty_results(spark, small_dir, work):
    for name in ("flight_messages", "flight_reports"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0), f"{work}/{name}.parquet")
    for job in (
        flights.stream_parse_messages, flights.stream_top_airports, flights.stream_top_carriers_by_origin,
        flights.stream_flights_by_route, flights.approx_stream_top_airports, reports.stream_daily_top_airports,
        episodes.stream_delay_episodes, episodes.stream_carrier_recovery,
    ):
        assert job(spark, work).collect() == []
    assert [tuple(r) for r in flights.stream_distinct_keys(spark, work).collect()] == [(0, 0, 0, 0)]


def test_approximate_top_keeps_tied_airports(spark):
    counts = spark.createDataFrame([(f"A{n:02d}", 1) for n in range(30)], "airport string, flights long")
    summary = jobs.merge_heavy_hitters(None, counts, 12)
    assert summary.count() == 12 and {r["flights"] for r in summary.collect()} == {0}
