"""Answers worked out by hand on a few made-up flights."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.plans import delays, exports, ingest, punctuality, trips
from contrail.plans.connections import earliest_arrivals
from contrail.plans.effects import carrier_and_airport_delay_effects
from contrail.plans.tails import fit_popularity_tail, fit_tail
from contrail.streaming.episodes import MINUTE, settle_episodes
from tests.conftest import make_ontime

CANCELLED = {"cancelled": "1.00", "dep_del15": None, "arr_del15": None, "arr_delay": None, "arr_delay_minutes": None}


def flights(spark):
    """Three flights ORD-LAX (one late by 20 minutes, one cancelled) and one diverted flight LAX-ORD."""
    return make_ontime(spark, [
        {"arr_delay": "-5.00"},
        {"arr_delay": "20.00", "arr_delay_minutes": "20.00", "arr_del15": "1", "crs_dep_time": "930", "origin_city_name": 'A "B", IL'},
        {**CANCELLED},
        {"origin": "LAX", "dest": "ORD", "diverted": "1.00", "arr_delay": None, "arr_del15": None},
    ])


def lines(df):
    return sorted(r["line"] for r in df.collect())


def test_extract_lines(spark):
    df = flights(spark)
    assert lines(exports.stream_extract(df)) == ["AA\t19805\tORD\tLAX\t0\t0", "AA\t19805\tORD\tLAX\t0\t1"]
    assert lines(exports.punctuality_extract(df)) == ["19805\tORD\tLAX\t0\t0", "19805\tORD\tLAX\t0\t1"]
    assert lines(exports.itinerary_legs_extract(df)) == [
        "2008-01-07\tAA\t1\tORD\tLAX\t0900\t-5\t0\t0", "2008-01-07\tAA\t1\tORD\tLAX\t930\t20\t0\t0",
    ]
    assert lines(exports.carrier_arrivals_extract(df)) == ["19805\t", "19805\t", "19805\t0", "19805\t1"]
    assert lines(exports.status_lines_extract(df)) == [
        "19805, LAX, ORD, 0.00, 0.00, 0.00, 1.00", "19805, ORD, LAX, , , 1.00, 0.00",
        "19805, ORD, LAX, 0.00, 0.00, 0.00, 0.00", "19805, ORD, LAX, 0.00, 20.00, 0.00, 0.00",
    ]


def test_market_lines(spark):
    markets = spark.createDataFrame([("120.00", " ord", "LAX"), ("n/a", "7K2", "LAX")], "passengers string, origin string, dest string")
    assert lines(exports.market_pairs_extract(markets)) == ["( ord,LAX)", "(7K2,LAX)"]
    assert lines(exports.market_passengers_extract(markets)) == ["(,7K2,LAX)", "(120, ord,LAX)"]


def test_route_delay_summary(spark):
    got = {(r["origin"], r["dest"]): tuple(r)[2:] for r in punctuality.route_delay_summary(flights(spark)).collect()}
    assert got == {("ORD", "LAX"): (3, 1, 0, 2, 1, 7.5, 20), ("LAX", "ORD"): (1, 0, 1, 0, 0, None, None)}


def test_on_time_by_departure_hour(spark):
    rows = [{"crs_dep_time": "0900"}, {"crs_dep_time": "930", "dep_del15": "1"}, {"crs_dep_time": "2400"}, {"crs_dep_time": "9:30"}]
    got = sorted(map(tuple, punctuality.on_time_by_departure_hour(make_ontime(spark, rows)).collect()))
    assert got == [("ORD", 9, 2, 0.5), ("ORD", 24, 1, 1.0)]


def test_deduplication_keeps_the_first_load(spark):
    rows = [{"loaded_at": "2008-03-01 00:00:00"}, {"loaded_at": "2008-02-10 00:00:00"}, {"flight_num": "2"}]
    got = sorted((r["flight_num"], r["loaded_at"], r["copies"]) for r in ingest.deduplicate_ontime(make_ontime(spark, rows)).collect())
    assert got == [("1", dt.datetime(2008, 2, 10), 2), ("2", dt.datetime(2008, 2, 10), 1)]


def test_late_loads(spark):
    # January ends on 1 February at midnight; 60 days later it is 1 April.
    loads = ["2008-02-10 12:00:00", "2008-03-31 23:59:59", "2008-04-01 00:00:00"]
    got = ingest.ontime_late_loads_by_month(make_ontime(spark, [{"loaded_at": at} for at in loads])).collect()
    assert list(map(tuple, got)) == [("2008-01", 3, 1, 60)]


def test_carrier_trend_skips_months_without_flights(spark):
    rows = [{"flight_date": "2008-01-07"}, {"flight_date": "2008-01-08", "arr_del15": "1"}, {"flight_date": "2008-04-01"}]
    got = sorted(map(tuple, delays.carrier_delay_trend_by_route(make_ontime(spark, rows)).collect()))
    assert got == [("ORD", "LAX", "19805", "2008-01", 2, 0.5, None), ("ORD", "LAX", "19805", "2008-04", 1, 1.0, 0.5)]


def test_carriers_are_judged_by_their_routes(spark):
    rows = [{"airline_id": "1"}, {"airline_id": "2", "arr_del15": "1"}, {"airline_id": "1", "dest": "JFK", "arr_del15": "1"}]
    got = {r["carrier"]: tuple(r)[1:] for r in delays.carrier_on_time_against_routes(make_ontime(spark, rows)).collect()}
    assert got == {"1": (2, 1, 0.5, 2.0), "2": (1, 0, 0.5, 0.0)}


def test_late_aircraft_knock_on(spark):
    rows = [
        {"crs_dep_time": "0900", "arr_del15": "1"},
        {"crs_dep_time": "1200", "origin": "LAX", "dest": "SFO", "dep_del15": "1"},
        {"crs_dep_time": "1500", "origin": "SFO", "dest": "ORD", "dep_del15": "1"},
        {"crs_dep_time": "1800", "origin": "JFK", "dest": "ORD"},
        {"crs_dep_time": "1000", "tail_num": " "},
    ]
    assert list(map(tuple, delays.late_aircraft_knock_on(make_ontime(spark, rows)).collect())) == [("19805", 2, 1, 1, 1)]


def test_trip_requests(spark):
    kinds = (
        "flight_date string, first_leg_origin string, first_leg_dest string, second_leg_dest string, first_leg_carrier string, "
        "first_leg_flight_number string, second_leg_carrier string, second_leg_flight_number string, "
        "first_leg_arr_delay int, second_leg_arr_delay int"
    )
    stored = spark.createDataFrame([
        ("01/03/2008", "ORD", "DEN", "LAX", "AA", "1", "UA", "2", 5, -3),
        ("02/03/2008", "ORD", "SLC", "LAX", "DL", "3", "DL", "4", -1, 0),
        ("09/03/2008", "ORD", "DEN", "LAX", "AA", "1", "UA", "2", -50, 0),
    ], kinds)
    first, last = dt.date(2008, 3, 1), dt.date(2008, 3, 2)
    asked = spark.createDataFrame([
        (1, " ord", "LAX", None, first, last), (2, "ORD", "lax", "den", first, last), (3, "ORD", "LAX", " ", last, first),
    ], "trip_id long, origin string, dest string, stop string, first_date date, last_date date")
    got = {r["trip_id"]: (r["flight_date"], r["stop"], r["total_arr_delay"]) for r in trips.answer_trip_requests(asked, stored).collect()}
    assert got == {1: (last, "SLC", -1), 2: (first, "DEN", 2)}


def test_delay_episodes_end_after_an_hour_and_are_final_an_hour_later():
    at = [minute * MINUTE for minute in (5, 64, 124, 124)]
    late = pd.DataFrame({"flight_id": range(4), "at": at})
    episodes, held = settle_episodes(late, until=183 * MINUTE, gap=60 * MINUTE)
    assert episodes.values.tolist() == [[at[0], at[1], 2]] and held["at"].tolist() == at[2:]
    episodes, held = settle_episodes(late, until=184 * MINUTE, gap=60 * MINUTE)
    assert episodes.values.tolist() == [[at[0], at[1], 2], [at[2], at[2], 2]] and held.empty


def test_earliest_arrivals_keep_change_times_and_pass_midnight(spark):
    def leg(origin, dest, leaves, arrives, day="2008-01-07", **more):
        return {"origin": origin, "dest": dest, "crs_dep_time": leaves, "crs_arr_time": arrives, "flight_date": day, **more}

    flights = make_ontime(spark, [
        leg("A", "B", "900", "1000"),
        leg("B", "C", "1044", "1100"),  # one minute short of the time to change
        leg("B", "C", "1045", "1200"),
        leg("A", "C", "0600", "1200"),  # as early as by way of B, with fewer legs
        leg("C", "D", "2330", "0015"),
        leg("D", "E", "0059", "0200", "2008-01-08"),
        leg("D", "E", "0100", "0100", "2008-01-08"),  # a whole day on its way
        leg("B", "A", "1100", "1130"),
        leg("A", "F", "0500", "2400", "2008-01-08"),  # reached by coming back to A
        leg("A", "G", "0975", "1000"),  # no clock shows such a time
        leg("A", "H", "1000", "1100", cancelled="1.00"),
    ])
    got = {
        (r["origin"], r["dest"]): (str(r["arrival_date"])[5:], r["arrival_time"], r["legs"])
        for r in earliest_arrivals(flights).where("flight_date = '2008-01-07'").collect()
    }
    assert got == {
        ("A", "B"): ("01-07", "1000", 1), ("A", "C"): ("01-07", "1200", 1), ("A", "D"): ("01-08", "0015", 2),
        ("A", "E"): ("01-09", "0100", 3), ("A", "F"): ("01-09", "0000", 3), ("B", "A"): ("01-07", "1130", 1),
        ("B", "C"): ("01-07", "1100", 1), ("B", "D"): ("01-08", "0015", 2), ("B", "E"): ("01-09", "0100", 3),
        ("B", "F"): ("01-09", "0000", 2), ("C", "D"): ("01-08", "0015", 1), ("C", "E"): ("01-09", "0100", 2),
    }
    assert earliest_arrivals(flights.limit(0)).count() == 0


def test_delay_effects_equal_least_squares(spark):
    rng = np.random.default_rng(2)
    pairs = [(c, a) for c in range(5) for a in range(7) if rng.random() < 0.5] + [(5, 7), (6, 7), (6, 8)]
    flights = [pairs[i] for i in rng.integers(0, len(pairs), 300)] + pairs
    delays = [int(10 * c - 3 * a + rng.integers(-9, 99)) for c, a in flights]
    rows = [{"airline_id": f"c{c}", "origin": f"a{a}", "dep_delay": f"{d}.00"} for (c, a), d in zip(flights, delays)]
    rows += [{"airline_id": "c9", "dep_delay": None}, {"airline_id": "c9", "dep_delay": "5.00", "cancelled": "1"}]
    got = {(r["kind"], r["code"]): r for r in carrier_and_airport_delay_effects(make_ontime(spark, rows)).collect()}

    # Unknowns are 7 carriers and 9 airports; the last rows set each part's weighted sum of airport effects to 0.
    design = np.zeros((len(flights) + 2, 16))
    for row, (c, a) in enumerate(flights):
        design[row, [c, 7 + a]] = 1
        design[len(flights) + (a > 6), 7 + a] += 1
    wanted = np.concatenate([np.array(delays) - np.mean(delays), [0, 0]])
    effects, _, rank, _ = np.linalg.lstsq(design, wanted)
    names = [("carrier", f"c{c}") for c in range(7)] + [("airport", f"a{a}") for a in range(9)]
    assert rank == 16 and got.keys() == set(names)
    for name, effect in zip(names, effects):
        assert got[name]["effect_minutes"] == pytest.approx(effect, abs=1e-9)
        assert got[name]["flights"] == sum(f"{name[0][0]}{pair[name[0] == 'airport']}" == name[1] for pair in flights)


def test_tail_fit_recovers_a_power_law_and_rejects_another_shape(spark):
    rng = np.random.default_rng(4)

    def fitted(totals):
        rows = [(str(int(total)), f"A{n}", "HUB", "AA", "1", 2008, 1) for n, total in enumerate(totals)]
        rows += [("n/a", "X", "HUB", "AA", "1", 2008, 1), ("0.00", "Y", "Z", "AA", "1", 2008, 1)]
        columns = "passengers string, origin string, dest string, unique_carrier string, airline_id string, year int, month int"
        return fit_popularity_tail(spark.createDataFrame(rows, columns), samples=200).first()

    law = fitted(1e6 * (1 - rng.random(1_500)) ** (-1 / 1.5))
    assert law["n"] == 1_501 and abs(law["alpha"] - 2.5) < 0.3 and law["p_value"] > 0.1
    # Even totals have no tail worth the name.
    even = fitted(rng.integers(1_000, 2_000, 1_500))
    assert even["n_tail"] < 500 or even["p_value"] < 0.1
    assert tuple(fitted([])) == (0, None, None, None, None, None)


def test_tail_fit_equals_trying_every_cut_off():
    rng = np.random.default_rng(6)
    for _ in range(30):
        values = np.sort(rng.integers(1, 30, rng.integers(1, 40))).astype(float)
        best = None
        for cut in np.unique(values):
            tail = values[values >= cut]
            if len(np.unique(tail)) < 2:
                continue
            alpha = 1 + len(tail) / np.log(tail / cut).sum()
            gaps = [abs(share - (1 - (x / cut) ** (1 - alpha))) for x in tail for share in ((tail <= x).mean(), (tail < x).mean())]
            if best is None or max(gaps) < best[3] - 1e-12:
                best = (cut, len(tail), alpha, max(gaps))
        fit = fit_tail(values)
        assert fit is None if best is None else fit == pytest.approx(best)


def test_days_are_searched_by_several_tasks(spark):
    days = [{"flight_date": f"2008-0{month}-{day:02}"} for month in (1, 3) for day in range(1, 31)]
    found = earliest_arrivals(make_ontime(spark, days)).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 60 and len({r["task"] for r in found}) > 1


def test_records_are_not_grouped_before_they_meet(spark, capsys):
    ingest.deduplicate_ontime(make_ontime(spark, [{}, {}])).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan.partition("Exchange")[2]
