"""Delay episodes of airports, and how long carriers take to recover from them, from live reports.

An episode is a longest run of late departures from one airport, each less than a
gap after the one before. Every airport keeps the departures that coming reports can
still bear on in Spark's state store. The watermark tells up to when all departures
are known: what lies before is settled, written out and let go, and a timer settles
airports that fall silent. What is still open is read from the state store, so the
results are complete after every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType, StructType

from contrail.sinks.files import file_names
from contrail.sources.tables import REPORTS
from contrail.streaming.flights import LandedRun
from contrail.streaming.jobs import start_batches
from contrail.streaming.reports import OPEN_DAYS, usable_reports

GAP_MINUTES = 60
MINUTE = 60_000_000
# Later than any departure, for settling everything as it stands.
ALWAYS = 1 << 62

# From an airport's departures (times in microseconds) and the time up to which all are known:
# what is settled, and the departures to hold.
Settle = Callable[[pd.DataFrame, int, int], tuple[pd.DataFrame, pd.DataFrame]]

EPISODE_STATE = "flight_id long, at long"
EPISODES = "started_at long, ended_at long, late_flights long"
# ``kind`` is late, on_time, or waiting for the last late departure of a carrier in a settled episode.
RECOVERY_STATE = "carrier string, at long, kind string"
RECOVERIES = "carrier string, hit_at long, recovered_at long"


def _runs(times: pd.Series, gap: int) -> pd.Series:
    """Number of the run that each of the sorted times belongs to."""
    return (times.diff() >= gap).cumsum()


def settle_episodes(late: pd.DataFrame, until: int, gap: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Episodes that no departure from ``until`` on can lengthen, and the late departures of all others."""
    late = late.sort_values("at", ignore_index=True)
    run = _runs(late["at"], gap)
    episodes = late.groupby(run)["at"].agg(started_at="min", ended_at="max", late_flights="size")
    final = episodes["ended_at"] + gap <= until
    return episodes[final], late[~run.map(final).astype(bool)]


def settle_recoveries(rows: pd.DataFrame, until: int, gap: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Recoveries from settled episodes, and the departures and waiting carriers to hold.

    A carrier recovers with its first departure on time after its last late one in the episode.
    """
    late = rows[rows["kind"] == "late"].sort_values("at", ignore_index=True)
    run = _runs(late["at"], gap)
    closed = late.groupby(run)["at"].transform("max") + gap <= until
    hits = late[closed].assign(run=run).groupby(["run", "carrier"], as_index=False)["at"].max()[["carrier", "at"]]
    waiting = pd.concat([rows.loc[rows["kind"] == "waiting", ["carrier", "at"]], hits]).sort_values("at")
    on_time = rows[rows["kind"] == "on_time"].sort_values("at")
    found = pd.merge_asof(
        waiting.rename(columns={"at": "hit_at"}).astype({"hit_at": "int64"}),
        on_time[["carrier", "at"]].rename(columns={"at": "recovered_at"}),
        left_on="hit_at", right_on="recovered_at", by="carrier", direction="forward", allow_exact_matches=False,
    )
    known = found["recovered_at"] < until
    still = found.loc[~known, ["carrier", "hit_at"]].rename(columns={"hit_at": "at"}).assign(kind="waiting")
    # A departure on time matters as long as a late one before it is open or may still be reported.
    first_open = on_time["carrier"].map(late[~closed].groupby("carrier")["at"].min())
    needed = on_time[(on_time["at"] >= until) | (on_time["at"] > first_open)]
    return found[known].astype({"recovered_at": "int64"}), pd.concat([late[~closed], needed, still])


def _frame(rows: list[pd.DataFrame], names: list[str]) -> pd.DataFrame:
    """Distinct rows of several frames, which may all be empty."""
    filled = [part[names] for part in rows if len(part)]
    both = pd.concat(filled, ignore_index=True) if filled else pd.DataFrame(columns=names)
    return both.drop_duplicates(ignore_index=True).astype({"at": "int64"})


def settled_by_origin(departures: DataFrame, settle: Settle, state: str, results: str, gap: int) -> DataFrame:
    """Stream of what is settled per ``origin``, from a stream of ``state``'s columns and ``known_until``."""
    names = StructType.fromDDL(state).names
    found = StructType.fromDDL(f"origin string, {results}")
    arrays = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in StructType.fromDDL(state))

    def step(key: tuple[str], batches: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        before = [pd.DataFrame(dict(zip(names, held.get)))] if held.exists else []
        until = held.getCurrentWatermarkMs() * 1_000
        done, rest = settle(_frame([*before, *batches], names), until, gap)
        if rest.empty:
            held.remove()
        else:
            held.update(tuple(rest[name].tolist() for name in names))
            due = int(rest["at"].max()) + gap
            if due > until:
                held.setTimeoutTimestamp(due // 1_000 + 1)
        if len(done):
            yield done.assign(origin=key[0])[found.names]

    # Reports come in the order they were received. The watermark stays a day behind what the newest
    # one says, so that none of the same day counts as late.
    watched = departures.withWatermark("known_until", "1 day").groupBy("origin")
    return watched.applyInPandasWithState(step, found, arrays, "append", GroupStateTimeout.EventTimeTimeout)


def _departures(stream: DataFrame) -> DataFrame:
    """Usable reports with the departure in microseconds, and the time before which no more departures can come."""
    return usable_reports(stream).where(F.col("dep_del15").isin(0, 1)).select(
        "origin",
        "flight_id",
        F.col("unique_carrier").alias("carrier"),
        F.unix_micros(F.col("departed_at").cast("timestamp")).alias("at"),
        F.when(F.col("dep_del15") == 1, "late").otherwise("on_time").alias("kind"),
        F.date_sub(F.to_date("received_at"), OPEN_DAYS - 1).cast("timestamp").alias("known_until"),
    )


def _start(settled: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/settled/batch_id={batch_id:012d}")

    return start_batches(settled, checkpoint, per_batch, **trigger)


def start_delay_episodes(
    stream: DataFrame, out_dir: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, **trigger
) -> StreamingQuery:
    """Write every airport's episodes to ``out_dir`` once they can no longer change."""
    late = _departures(stream).where("kind = 'late'").select("origin", "flight_id", "at", "known_until")
    settled = settled_by_origin(late, settle_episodes, EPISODE_STATE, EPISODES, gap_minutes * MINUTE)
    return _start(settled, out_dir, checkpoint, **trigger)


def start_carrier_recoveries(
    stream: DataFrame, out_dir: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, **trigger
) -> StreamingQuery:
    """Write every carrier's recoveries from delay episodes to ``out_dir`` once they can no longer change."""
    departures = _departures(stream).select("origin", "carrier", "at", "kind", "known_until")
    settled = settled_by_origin(departures, settle_recoveries, RECOVERY_STATE, RECOVERIES, gap_minutes * MINUTE)
    return _start(settled, out_dir, checkpoint, **trigger)


def _results(
    spark: SparkSession,
    out_dir: str,
    checkpoint: str,
    columns: str,
    results: str,
    as_it_stands: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """What was settled so far, and what the state store holds in ``columns``, settled as it stands."""
    schema = f"origin string, {results}"
    if not file_names(spark, f"{checkpoint}/commits"):
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").load(checkpoint)
    columns = [f"value.groupState.{name}" for name in StructType.fromDDL(columns).names]
    held = state.select("key.origin", F.inline(F.arrays_zip(*columns)))
    names = StructType.fromDDL(schema).names

    def settle(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        return as_it_stands(rows).assign(origin=key[0])[names]

    still_open = held.groupBy("origin").applyInPandas(settle, schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/settled").select(*names).unionByName(still_open)


def _moment(column: str, kind: DataType) -> Column:
    return F.timestamp_micros(column).cast(kind).alias(column)


def read_delay_episodes(
    spark: SparkSession, out_dir: str, checkpoint: str, kind: DataType | str = "timestamp", gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """All episodes so far, the open ones included, with times of the type ``kind``."""

    def as_it_stands(late: pd.DataFrame) -> pd.DataFrame:
        return settle_episodes(late, ALWAYS, gap_minutes * MINUTE)[0]

    found = _results(spark, out_dir, checkpoint, EPISODE_STATE, EPISODES, as_it_stands)
    return found.select("origin", _moment("started_at", kind), _moment("ended_at", kind), "late_flights")


def read_carrier_recoveries(
    spark: SparkSession, out_dir: str, checkpoint: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Per carrier: episodes that hit it, how many it has recovered from, and the mean minutes that took."""

    def as_it_stands(rows: pd.DataFrame) -> pd.DataFrame:
        recovered, waiting = settle_recoveries(rows, ALWAYS, gap_minutes * MINUTE)
        waiting = waiting.rename(columns={"at": "hit_at"}).assign(recovered_at=None)
        return pd.concat([part for part in (recovered, waiting) if len(part)] or [recovered])

    found = _results(spark, out_dir, checkpoint, RECOVERY_STATE, RECOVERIES, as_it_stands)
    minutes = (F.col("recovered_at") - F.col("hit_at")) / MINUTE
    return found.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("recovered_at").alias("recovered"),
        F.avg(minutes).alias("mean_recovery_minutes"),
    )


def stream_delay_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of late departures after the last landed report."""
    run = LandedRun(spark, tables_dir, REPORTS)
    run.catch_up(lambda: start_delay_episodes(run.stream(), run.dir, run.checkpoint))
    return read_delay_episodes(spark, run.dir, run.checkpoint, run.stream().schema["departed_at"].dataType)


def stream_carrier_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How carriers recover from delay episodes, after the last landed report."""
    run = LandedRun(spark, tables_dir, REPORTS)
    run.catch_up(lambda: start_carrier_recoveries(run.stream(), run.dir, run.checkpoint))
    return read_carrier_recoveries(spark, run.dir, run.checkpoint)


# Reference SQL (DuckDB)
_USABLE = "departed_at <= received_at AND date_diff('day', CAST(departed_at AS DATE), CAST(received_at AS DATE)) < 3"

STREAM_DELAY_EPISODES_SQL = f"""
WITH d AS (SELECT DISTINCT flight_id, origin, departed_at FROM flight_reports WHERE {_USABLE} AND dep_del15 = 1),
m AS (SELECT *, CASE WHEN departed_at - lag(departed_at) OVER w < INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM d WINDOW w AS (PARTITION BY origin ORDER BY departed_at)),
e AS (SELECT *, SUM(fresh) OVER (PARTITION BY origin ORDER BY departed_at ROWS UNBOUNDED PRECEDING) AS episode FROM m)
SELECT origin, MIN(departed_at) AS started_at, MAX(departed_at) AS ended_at, COUNT(*) AS late_flights
FROM e GROUP BY origin, episode
"""

STREAM_CARRIER_RECOVERY_SQL = f"""
WITH d AS (SELECT DISTINCT origin, unique_carrier AS carrier, departed_at, dep_del15 FROM flight_reports WHERE {_USABLE}),
m AS (SELECT *, CASE WHEN departed_at - lag(departed_at) OVER w < INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM d WHERE dep_del15 = 1 WINDOW w AS (PARTITION BY origin ORDER BY departed_at)),
e AS (SELECT *, SUM(fresh) OVER (PARTITION BY origin ORDER BY departed_at ROWS UNBOUNDED PRECEDING) AS episode FROM m),
h AS (SELECT origin, episode, carrier, MAX(departed_at) AS hit_at FROM e GROUP BY ALL),
r AS (SELECT h.origin, h.episode, h.carrier, h.hit_at, MIN(d.departed_at) AS recovered_at FROM h LEFT JOIN d
        ON d.origin = h.origin AND d.carrier = h.carrier AND d.dep_del15 = 0 AND d.departed_at > h.hit_at
      GROUP BY ALL)
SELECT carrier, COUNT(*) AS episodes, COUNT(recovered_at) AS recovered,
       AVG(date_diff('microsecond', hit_at, recovered_at) / 60000000.0) AS mean_recovery_minutes
FROM r GROUP BY carrier
"""
