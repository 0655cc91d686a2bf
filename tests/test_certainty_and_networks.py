"""Certainty of rankings, shifts in punctuality, distinct aircraft and betweenness, against plain Python and exact counts."""

from __future__ import annotations

import itertools
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.plans import aircraft, certainty
from contrail.plans.network import airport_betweenness
from contrail.plans.punctuality import top_carriers_by_origin
from contrail.sources.tables import read_ontime
from tests.conftest import duck, make_ontime


def test_certainty_of_ranks_equals_redrawing_all_flights(spark):
    rng = np.random.default_rng(8)
    days = [f"2008-01-{day:02d}" for day in range(1, 15)]
    flights = [(rng.choice(days), rng.choice(list("ABC")), int(rng.random() < 0.4)) for _ in range(60)]
    flights.append((days[3], "D", 0))
    rows = [{"flight_date": day, "airline_id": carrier, "dep_del15": str(late)} for day, carrier, late in flights]
    ontime = make_ontime(spark, rows)
    got = {r["carrier"]: r for r in certainty.carrier_rank_certainty(ontime).collect()}

    by_day = defaultdict(list)
    for day, carrier, late in flights:
        by_day[day].append((carrier, late))
    ranks = defaultdict(list)
    for _ in range(4_000):
        sums = {carrier: [0, 0] for carrier in "ABCD"}
        for day in rng.choice(sorted(by_day), len(by_day)):
            for carrier, late in by_day[day]:
                sums[carrier][0] += 1
                sums[carrier][1] += late
        order = sorted(sums, key=lambda c: (-int((1 - sums[c][1] / sums[c][0]) * 100) if sums[c][0] else 1, c))
        for carrier in order:
            ranks[carrier].append(order.index(carrier) + 1)
    actual = {r["carrier"]: (r["on_time_pct"], r["rank"]) for r in top_carriers_by_origin(ontime).collect()}
    for carrier, row in got.items():
        assert (row["on_time_pct"], row["rank"]) == actual[carrier]
        assert row["certainty"] == pytest.approx(np.mean(np.array(ranks[carrier]) == row["rank"]), abs=0.06)
        low, high = np.percentile(ranks[carrier], [2, 8]), np.percentile(ranks[carrier], [92, 98])
        assert low[0] <= row["rank_low"] <= low[1] and high[0] <= row["rank_high"] <= high[1]
    assert certainty.carrier_rank_certainty(ontime.limit(0)).count() == 0


def test_stretches_equal_trying_all_cuts():
    rng = np.random.default_rng(9)
    for _ in range(60):
        days = int(rng.integers(1, 17))
        flights = rng.integers(1, 20, days).astype(float)
        on_time = np.floor(flights * rng.choice([0.2, 0.9], days // 4 + 1).repeat(4)[:days])
        best = None
        for changes in range(max(1, days // 3)):
            for cuts in itertools.combinations(range(3, days - 2), changes):
                bounds = [0, *cuts, days]
                if changes and min(np.diff(bounds)) < 3:
                    continue
                error = 0.0
                for start, end in itertools.pairwise(bounds):
                    own, hits = flights[start:end], on_time[start:end]
                    error += (own * (hits / own - hits.sum() / own.sum()) ** 2).sum()
                score = (days * np.log(error) if error > 1e-9 else -np.inf) + 3 * changes * np.log(days)
                if best is None or score < best[0] - 1e-9:
                    best = (score, bounds[:-1])
        assert certainty.steady_stretches(flights, on_time, 3) == best[1]


def test_planted_shift_is_found_and_a_steady_carrier_has_none(spark):
    rows = []
    for day in range(90):
        date = f"2008-{day // 30 + 1:02d}-{day % 30 + 1:02d}" if day // 30 != 1 or day % 30 < 29 else "2008-12-31"
        for flight in range(10):
            rows.append({"flight_date": date, "airline_id": "steady", "arr_del15": str(int((flight + day) % 10 < 2))})
            rows.append({"flight_date": date, "airline_id": "worse", "arr_del15": str(int(flight < (1 if date < "2008-02-15" else 6)))})
    got = certainty.carrier_punctuality_shifts(make_ontime(spark, rows)).orderBy("carrier", "started_on").collect()
    assert [(r["carrier"], str(r["started_on"]), round(r["on_time_ratio"], 6)) for r in got] == [
        ("steady", "2008-01-01", 0.8), ("worse", "2008-01-01", 0.9), ("worse", "2008-02-15", 0.4)
    ]


def test_aircraft_are_estimated_well_and_a_new_month_is_only_added(spark, small_dir):
    exact = {(r[0], r[1], r[2]): r[3] for r in duck(small_dir).execute(aircraft.DISTINCT_AIRCRAFT_BY_AIRPORT_SQL).fetchall()}
    got = {tuple(r)[:3]: r[3] for r in aircraft.approx_distinct_aircraft_by_airport(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - count) <= max(1, 0.1 * count) for key, count in exact.items())

    ontime, path = read_ontime(spark, small_dir), tempfile.mkdtemp(prefix="aircraft-") + "/table"
    sketches = aircraft.sketch_table(spark, path)
    aircraft.add_months(ontime.where(F.col("flight_date") < "2008-03"), sketches)
    before = {name: os.listdir(f"{path}/{name}") for name in os.listdir(path) if "=" in name}
    assert sorted(before)[-1] == "month=2008-02"
    aircraft.add_months(ontime.where(F.col("flight_date") < "2008-04"), sketches)
    after = {name: os.listdir(f"{path}/{name}") for name in os.listdir(path) if "=" in name}
    assert after.keys() - before.keys() == {"month=2008-03"} and all(after[name] == files for name, files in before.items())


def plain_betweenness(links):
    airports = sorted({a for link in links for a in link})
    ways = {}
    for start in airports:
        paths, level = {start: [[start]]}, [start]
        while level:
            found = defaultdict(list)
            for a, b in links:
                if a in level and b not in paths:
                    found[b] += [path + [b] for path in paths[a]]
            paths |= found
            level = list(found)
        ways |= {(start, end): own for end, own in paths.items() if end != start}
    return {a: sum(np.mean([a in path[1:-1] for path in own]) for own in ways.values()) for a in airports}


def test_betweenness_equals_listing_all_shortest_paths(spark):
    rng = np.random.default_rng(10)
    drawn = {(f"A{a}", f"A{b}") for a, b in rng.integers(0, 12, (26, 2)) if a != b}
    for links in ({("A", "B"), ("B", "C"), ("A", "D"), ("D", "C")}, drawn):
        rows = [{"origin": a, "dest": b} for a, b in links] * 2
        got = {r["airport"]: r["betweenness"] for r in airport_betweenness(make_ontime(spark, rows)).collect()}
        assert got == pytest.approx(plain_betweenness(sorted(links)))
