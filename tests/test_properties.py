"""Queries without reference SQL, checked against brute force, exact round trips and bounds."""

from __future__ import annotations

import csv
import io
import math
import zipfile
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators.cleaning import completed
from contrail.plans import approx, ingest, network, popularity, serving
from contrail.plans.sqltext import completed_cte
from contrail.sources.tables import read_markets, read_ontime, read_table
from contrail.streaming import flights as streams
from tests.topic import FileTopic
from tests.conftest import as_multiset, duck


def positive_totals(con):
    rows = con.execute(popularity._TOTALS + " SELECT passengers FROM totals WHERE passengers > 0").fetchall()
    return np.array(sorted(r[0] for r in rows), dtype=float)


def test_lognormal_fit_matches_numpy(spark, medium_dir):
    totals = positive_totals(duck(medium_dir))
    logs = np.log(totals)
    mu, sigma = logs.mean(), logs.std()
    n = len(totals)
    cdf = np.array([0.5 * math.erfc(-(x - mu) / sigma / math.sqrt(2)) for x in logs])
    at = np.searchsorted(totals, totals, side="right") / n
    below = np.searchsorted(totals, totals, side="left") / n
    ks = max(np.abs(at - cdf).max(), np.abs(below - cdf).max())
    row = popularity.fit_popularity_lognormal_job(spark, medium_dir).first()
    assert row["n"] == n
    assert row["mu"] == pytest.approx(mu, rel=1e-12)
    assert row["sigma"] == pytest.approx(sigma, rel=1e-9)
    assert row["ks"] == pytest.approx(ks, abs=1e-12)


def test_popularity_fit_on_exact_zipf_law(spark):
    # Made-up segments: each airport flies to itself, which counts its passengers twice,
    # so the totals are 720 / rank for six airports, and one airport has zero passengers.
    totals = {"A01": 720, "A02": 360, "A03": 240, "A04": 180, "A05": 144, "A06": 120, "A07": 0}
    rows = [(f"{v // 2}.00", f" {k.lower()} ", k) for k, v in totals.items()] + [("n/a", "A08", "A08"), (None, "A09", "A09")]
    markets = spark.createDataFrame(rows, "passengers string, origin string, dest string")
    assert dict(popularity.airport_totals(markets).collect()) == totals
    fits = {r["model"]: r for r in popularity.fit_popularity_distribution(markets).collect()}
    zipf = fits["zipf"]
    assert zipf["n"] == 6
    assert zipf["slope"] == pytest.approx(-1.0, abs=1e-9)
    assert zipf["intercept"] == pytest.approx(math.log(720), abs=1e-9)
    assert zipf["r2"] == pytest.approx(1.0, abs=1e-9)
    ranks = popularity.popularity_rank_frequency(markets).orderBy("rank").collect()
    assert [r["airport"] for r in ranks] == ["A01", "A02", "A03", "A04", "A05", "A06"]
    single = spark.createDataFrame([("5.00", "X", "Y")], "passengers string, origin string, dest string")
    one = {r["model"]: r for r in popularity.fit_popularity_distribution(single).collect()}
    assert one["zipf"]["n"] == 2
    assert one["zipf"]["slope"] == pytest.approx(0.0) and one["zipf"]["r2"] is None


def test_choose_distribution_picks_smallest_distance(spark, medium_dir):
    rows = popularity.choose_popularity_distribution_job(spark, medium_dir).collect()
    assert {r["model"] for r in rows} == {"zipf", "exponential", "lognormal"}
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["ks"] == min(r["ks"] for r in rows)


def test_pagerank_matches_power_iteration(spark, small_dir):
    con = duck(small_dir)
    w = con.execute(f"SELECT origin, dest, COUNT(*) FROM ({completed_cte()}) GROUP BY 1, 2").fetchall()
    nodes = sorted({a for a, _, _ in w} | {b for _, b, _ in w})
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, c in w:
        m[idx[b], idx[a]] += c
    out = m.sum(axis=0)
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(5000):
        y = 0.15 / len(nodes) + 0.85 * (m @ np.divide(x, out, out=np.zeros_like(x), where=out > 0) + x[out == 0].sum() / len(nodes))
        if np.abs(y - x).sum() < 1e-15:
            break
        x = y
    got = dict(network.airport_pagerank_job(spark, small_dir).collect())
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(abs(got[v] - x[idx[v]]) for v in nodes) < 1e-9


def test_equal_rows_are_sampled_apart(spark):
    import tempfile

    from contrail.operators.sampling import stratified_sample

    path = tempfile.mkdtemp(prefix="equal-") + "/rows"
    spark.createDataFrame([("AA",)] * 20_000 + [("UA",)] * 300 + [(None,)] * 50, "carrier string").write.parquet(path)
    taken = dict(stratified_sample(spark.read.parquet(path), "carrier", 0.1).groupBy("carrier").count().collect())
    assert taken == {"AA": 2_000, "UA": 30, None: 5}


def test_stratified_sample_bounds_and_reproducibility(spark, medium_dir):
    ontime = read_ontime(spark, medium_dir)
    sample = approx.sample_flights_by_carrier(spark, medium_dir, 0.01, seed=7)
    again = approx.sample_flights_by_carrier(spark, medium_dir, 0.01, seed=7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    sizes = dict(ontime.groupBy("unique_carrier").count().collect())
    taken = dict(sample.groupBy("unique_carrier").count().collect())
    for carrier, n in sizes.items():
        k = taken.get(carrier, 0)
        assert abs(k - n * 0.01) <= 3 * math.sqrt(n * 0.01) + 1
    counts = Counter(map(tuple, ontime.collect()))
    for row, k in Counter(map(tuple, sample.collect())).items():
        assert k <= counts[row]


def test_approx_distinct_routes_within_bound(spark, medium_dir):
    ontime = read_ontime(spark, medium_dir)
    exact = dict(ontime.groupBy("unique_carrier").agg(F.countDistinct("origin", "dest")).collect())
    for carrier, estimate in approx.approx_distinct_routes_by_carrier(ontime).collect():
        assert abs(estimate - exact[carrier]) <= 0.1 * exact[carrier]


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    con = duck(small_dir)
    delays = defaultdict(list)
    for o, d, v in con.execute(
        f"SELECT origin, dest, t_arr_delay FROM ({completed_cte()}) WHERE t_arr_delay IS NOT NULL"
    ).fetchall():
        delays[(o, d)].append(v)
    rows = approx.approx_arrival_delay_quantiles_by_route_job(spark, small_dir).collect()
    assert len(rows) == len(delays)
    for r in rows:
        values = sorted(delays[(r["origin"], r["dest"])])
        n = len(values)
        assert r["flights"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_approx_stream_top_airports_bounds(spark, small_dir):
    con = duck(small_dir)
    valid = con.execute(streams.STREAM_PARSE_MESSAGES_SQL).fetchall()
    true = Counter()
    for row in valid:
        true[row[4]] += 1
        true[row[5]] += 1
    n_items = 2 * len(valid)
    rows = streams.approx_stream_top_airports(spark, small_dir).collect()
    assert len(rows) == min(10, len(true))
    for r in rows:
        assert abs(r["flights_estimate"] - true[r["airport"]]) <= 0.005 * n_items
    tenth = sorted(true.values(), reverse=True)[min(9, len(true) - 1)]
    must = {a for a, c in true.items() if c > tenth + 0.01 * n_items}
    assert must <= {r["airport"] for r in rows}


def brute_force_archive_records(tables_dir):
    con = duck(tables_dir)
    records, audit = [], {}
    for path, content in con.execute("SELECT path, content FROM ontime_archives").fetchall():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [n for n in archive.namelist() if n.lower().endswith(".csv")]
            count = 0
            for name in members:
                lines = archive.read(name).decode("utf-8").split("\n")[1:]
                for line in lines:
                    line = line.rstrip("\r")
                    if line:
                        count += 1
                        records.append((path, next(csv.reader([line]))))
            for name in archive.namelist():
                archive.read(name)
            audit[path] = (True, len(members), count)
        except zipfile.BadZipFile:
            audit[path] = (False, None, None)
    return records, audit


def test_archive_ingest_matches_python_csv(spark, small_dir):
    records, audit = brute_force_archive_records(small_dir)
    got = ingest.ingest_ontime_archives(spark, small_dir)
    rows = got.select("path", "unique_carrier", "airline_id", "origin", "dest", "flight_num").collect()
    expected = [(p, f[6], f[7], f[11], f[17], f[10]) for p, f in records]
    assert sorted(map(tuple, rows)) == sorted(expected)
    got_audit = {r["path"]: (r["ok"], r["csv_members"], r["records"]) for r in ingest.audit_ontime_archives(spark, small_dir).collect()}
    assert got_audit == audit
    assert any(not ok for ok, _, _ in audit.values())


def test_questions_from_archives_equal_sql_over_their_records(spark, small_dir):
    from contrail.plans import punctuality, questions

    names = {
        5: "flight_date", 6: "unique_carrier", 7: "airline_id", 8: "carrier", 10: "flight_num", 11: "origin", 17: "dest",
        23: "crs_dep_time", 27: "dep_del15", 36: "arr_delay", 38: "arr_del15", 41: "cancelled", 43: "diverted",
    }
    records = [[fields[position] for position in names] for _, fields in brute_force_archive_records(small_dir)[0]]
    con = duckdb.connect()
    con.execute(f"CREATE TABLE ontime ({', '.join(f'{name} VARCHAR' for name in names.values())})")
    con.executemany(f"INSERT INTO ontime VALUES ({', '.join('?' * len(names))})", records)
    expected = []
    for question, columns in {
        "top_airports_by_flights": "NULL, NULL, airport, rank, flights",
        "top_carriers_on_time": "NULL, NULL, carrier, rank, on_time_pct",
        "rank_weekdays": "NULL, NULL, CAST(weekday AS VARCHAR), rank, on_time_ratio",
        "top_carriers_by_origin": "origin, NULL, carrier, rank, on_time_pct",
        "top_destinations_by_origin": "origin, NULL, dest, rank, on_time_pct",
        "top_carriers_by_route": "origin, dest, carrier, rank, on_time_pct",
        "mean_arrival_delay_by_route": "origin, dest, NULL, NULL, mean_arr_delay",
    }.items():
        rows = con.execute(f"SELECT {columns} FROM ({getattr(punctuality, f'{question.upper()}_SQL')})").fetchall()
        expected += [(question, *row[:-1], float(row[-1])) for row in rows]
    assert as_multiset(questions.answer_questions_from_archives(spark, small_dir).collect()) == as_multiset(expected)


def test_serving_rerun_changes_nothing(spark, small_dir):
    from contrail.plans.stores import CARRIERS_BY_ORIGIN_TABLE, stored_table

    serving.refresh_serving_tables(spark, small_dir).collect()
    table = stored_table(spark, small_dir, CARRIERS_BY_ORIGIN_TABLE)
    before = table.number()
    counts = {r["table_name"]: r["row_count"] for r in serving.refresh_serving_tables(spark, small_dir).collect()}
    assert table.number() == before
    assert counts[CARRIERS_BY_ORIGIN_TABLE] == table.read().count()


def test_lookups_cover_every_request_once(spark, small_dir):
    requests = read_table(spark, small_dir, "lookup_requests")
    ranked = {r[0] for r in serving.answer_ranking_lookups_job(spark, small_dir).select("request_id").collect()}
    itin = {r[0] for r in serving.answer_itinerary_lookups_job(spark, small_dir).select("request_id").collect()}
    missing = {r[0] for r in serving.unanswerable_lookup_requests_job(spark, small_dir).select("request_id").collect()}
    everyone = {r[0] for r in requests.select("request_id").collect()}
    assert not (ranked & itin) and not (ranked & missing) and not (itin & missing)
    assert ranked | itin | missing == everyone


def test_itineraries_equal_brute_force(spark, small_dir):
    from contrail.plans.itineraries import best_two_leg_itineraries

    ontime = read_ontime(spark, small_dir)
    legs = (
        completed(ontime)
        .where(F.col("t_flight_date").isNotNull() & F.col("t_hhmm").isNotNull() & F.col("t_arr_delay").isNotNull())
        .where(F.year("t_flight_date") == 2008)
        .select("t_flight_date", "origin", "dest", "carrier", "flight_num", "t_hhmm", "t_arr_delay")
        .collect()
    )
    import datetime as dt

    def best(rows):
        return min(rows, key=lambda r: (r[6], r[5], r[3], int(r[4]), r[4]))

    morning, evening = defaultdict(list), defaultdict(list)
    for r in legs:
        if r[5] < 1200:
            morning[(r[0], r[1], r[2])].append(r)
        elif r[5] > 1200:
            evening[(r[0], r[1], r[2])].append(r)
    by_start = defaultdict(list)
    for key, rows in evening.items():
        by_start[(key[0], key[1])].append(best(rows))
    expected = set()
    for (day, x, y), rows in morning.items():
        a = best(rows)
        for b in by_start.get((day + dt.timedelta(days=2), y), []):
            expected.add((day.strftime("%d/%m/%Y"), x, y, b[2], a[3], f"{a[5]:04d}", a[4], a[6], b[3], f"{b[5]:04d}",
                          b[0].strftime("%d/%m/%Y"), b[4], b[6]))
    got = {tuple(r) for r in best_two_leg_itineraries(ontime).collect()}
    assert got == expected


def test_delay_models_beat_constant_baselines(spark, medium_dir):
    from contrail.plans import models

    late = models.predict_late_arrival(spark, medium_dir).toPandas()
    train, _ = models._split(read_ontime(spark, medium_dir))
    share = train.agg(F.avg("arr_del15")).first()[0]

    def log_loss(y, p):
        p = np.clip(p, 1e-15, 1 - 1e-15)
        return float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))

    assert late["p_late"].between(0, 1).all()
    assert log_loss(late["arr_del15"], late["p_late"]) <= 0.995 * log_loss(late["arr_del15"], np.full(len(late), share))
    delay = models.predict_arrival_delay_minutes(spark, medium_dir).toPandas()
    median = train.where("arr_delay IS NOT NULL").agg(F.percentile("arr_delay", 0.5)).first()[0]
    mae = (delay["arr_delay"] - delay["predicted_delay"]).abs().mean()
    assert mae <= (delay["arr_delay"] - median).abs().mean()


def test_markets_loaded_with_wide_totals(spark, small_dir):
    totals = popularity.airport_totals(read_markets(spark, small_dir))
    assert dict(totals.dtypes)["passengers"] == "bigint"


def test_hub_connection_counts_sum_to_itineraries(spark, small_dir):
    from contrail.plans.itineraries import best_two_leg_itineraries, hub_connection_counts

    ontime = read_ontime(spark, small_dir)
    total = hub_connection_counts(ontime).agg(F.sum("itineraries")).first()[0] or 0
    assert total == best_two_leg_itineraries(ontime).count()


def test_incremental_ranking_takes_deliveries_with_one_load_time(spark, small_dir):
    import tempfile

    from contrail.plans.punctuality import top_carriers_by_origin
    from contrail.plans.serving import IncrementalCarrierRanking

    # Every row has the same load time, and the second half arrives later.
    ontime = read_ontime(spark, small_dir).withColumn("loaded_at", F.lit("2008-11-05 00:00:00").cast("timestamp_ntz"))
    first = F.pmod(F.xxhash64("flight_num", "origin"), F.lit(2)) == 0
    state = IncrementalCarrierRanking(spark, tempfile.mkdtemp(prefix="incremental-"))
    for rows in (ontime.where(first), ontime, ontime):
        state.apply(rows)
    expected = sorted(map(tuple, top_carriers_by_origin(ontime).collect()))
    assert sorted(map(tuple, state.ranking.read().select("origin", "carrier", "on_time_pct", "rank").collect())) == expected


def test_incremental_ranking_writes_nothing_without_new_rows(spark, small_dir):
    import tempfile

    from contrail.plans.punctuality import top_carriers_by_origin
    from contrail.plans.serving import IncrementalCarrierRanking

    ontime = read_ontime(spark, small_dir)
    state = IncrementalCarrierRanking(spark, tempfile.mkdtemp(prefix="incremental-"))
    state.apply(ontime.where(F.col("loaded_at") < F.lit("2008-10-01 00:00:00").cast("timestamp_ntz")))
    state.apply(ontime)
    before = state.sums.number(), sorted(state.ranking.read().inputFiles())
    # A run that was lost after storing the sums is simply repeated.
    IncrementalCarrierRanking(spark, state.sums.path.removesuffix("/sums")).apply(ontime)
    assert (state.sums.number(), sorted(state.ranking.read().inputFiles())) == before
    expected = sorted(map(tuple, top_carriers_by_origin(ontime).collect()))
    assert sorted(map(tuple, state.ranking.read().select("origin", "carrier", "on_time_pct", "rank").collect())) == expected


def test_stored_rankings_and_lookups_follow_the_flights(spark, small_dir):
    import shutil
    import tempfile

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from contrail.plans import punctuality

    folder = tempfile.mkdtemp(prefix="changing-")
    for name in ("ontime", "lookup_requests"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    punctuality.top_carriers_by_origin_job(spark, folder).count()
    serving.incremental_refresh_top_carriers_by_origin(spark, folder)
    before = serving.answer_ranking_lookups_job(spark, folder).count()
    hub = read_ontime(spark, small_dir).groupBy("origin").count().orderBy(F.desc("count")).first()["origin"]
    flights = pq.read_table(f"{small_dir}/ontime.parquet")
    pq.write_table(flights.filter(pc.equal(flights["origin"], hub)), f"{folder}/ontime.parquet")
    spark.catalog.refreshByPath(folder)
    answered = serving.answer_ranking_lookups_job(spark, folder)
    assert 0 < answered.count() < before
    for job in (
        punctuality.top_carriers_by_origin_job, punctuality.top_destinations_by_origin_job,
        punctuality.top_carriers_by_route_job, serving.incremental_refresh_top_carriers_by_origin,
    ):
        assert {r["origin"] for r in job(spark, folder).collect()} == {hub}


def test_parse_stream_reports_dropped_messages_per_batch(spark, small_dir):
    import tempfile

    from contrail.streaming import jobs

    messages = read_table(spark, small_dir, "flight_messages")
    work = tempfile.mkdtemp(prefix="parse-")
    topic = FileTopic(f"{work}/topic", messages)
    topic.publish(messages)
    query = jobs.start_parse_messages(topic.stream(spark), work, f"{work}/checkpoint")
    query.awaitTermination()
    observed = [p["observedMetrics"]["message_quality"] for p in query.recentProgress if p.get("observedMetrics")]
    per_batch = jobs.dropped_per_batch(spark, work).collect()
    total_dropped = sum(r["dropped"] for r in per_batch)
    assert sum(int(m["dropped"]) for m in observed) == total_dropped
    assert sum(int(m["messages"]) for m in observed) == messages.count()
    bad = duck(small_dir).execute(streams.STREAM_BAD_MESSAGES_SQL).fetchall()
    assert total_dropped == len(bad)


def test_grouping_set_rankings_equal_the_separate_ones(spark, odd_dir):
    from contrail.plans import punctuality as p
    from contrail.plans.stores import CARRIERS_BY_ORIGIN_TABLE, CARRIERS_BY_ROUTE_TABLE, DESTINATIONS_BY_ORIGIN_TABLE

    ontime = read_ontime(spark, odd_dir)
    together = p.per_group_rankings(ontime)
    for name, alone in (
        (CARRIERS_BY_ORIGIN_TABLE, p.top_carriers_by_origin(ontime)),
        (DESTINATIONS_BY_ORIGIN_TABLE, p.top_destinations_by_origin(ontime)),
        (CARRIERS_BY_ROUTE_TABLE, p.top_carriers_by_route(ontime)),
    ):
        assert sorted(map(tuple, together[name].collect())) == sorted(map(tuple, alone.collect()))


def test_leaderboard_runs_continuously_until_stopped(spark, small_dir):
    import tempfile

    from contrail.sinks.stored import WholeTable
    from contrail.streaming import jobs

    messages = read_table(spark, small_dir, "flight_messages")
    work = tempfile.mkdtemp(prefix="continuous-")
    topic = FileTopic(f"{work}/topic", messages)
    topic.publish(messages)
    table = WholeTable(spark, f"{work}/board")
    query = jobs.start_group_leaderboard(
        topic.stream(spark), table, f"{work}/checkpoint", ["origin"], "carrier", "dep_del15", "airlines",
        available_now=False, processing_time="1 second", state_partitions=4,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r["origin"]: dict(r["airlines"]) for r in table.read().collect()}
    expected = {r[0]: dict(r[1]) for r in duck(small_dir).execute(streams.STREAM_TOP_CARRIERS_BY_ORIGIN_SQL).fetchall()}
    assert got.keys() == expected.keys()
    for origin, members in expected.items():
        assert got[origin].keys() == members.keys()
        assert all(abs(got[origin][k] - v) < 1e-12 for k, v in members.items())
