"""Hand-computed answers on small made-up rows, including malformed and borderline ones."""

from __future__ import annotations

import datetime as dt


from contrail.operators.cleaning import completed_flights, quarantined_rows, typed_flights
from contrail.plans import itineraries, punctuality
from contrail.plans.popularity import airport_totals
from contrail.streaming.messages import damaged_messages, valid_messages
from tests.conftest import make_ontime


def test_on_time_pct_truncates(spark):
    # Made-up flights: 1 late of 3 at ORD, 9 late of 10 at JFK.
    rows = [{"origin": "ORD", "dep_del15": "1.00" if i == 0 else "0.00"} for i in range(3)]
    rows += [{"origin": "JFK", "dep_del15": "1" if i < 9 else "0"} for i in range(10)]
    got = {r["origin"]: r["on_time_pct"] for r in punctuality.top_carriers_by_origin(make_ontime(spark, rows)).collect()}
    assert got == {"ORD": 66, "JFK": 9}


def test_completed_filter_and_typing(spark):
    rows = [
        {"cancelled": "1.00", "dep_del15": None, "arr_del15": None, "arr_delay": None},
        {"diverted": "1", "arr_del15": None, "arr_delay": None},
        {"dep_del15": None},
        {"arr_del15": "NA"},
        {"flight_date": "2008-02-30", "crs_dep_time": "930", "arr_delay": "-7.00"},
        {"crs_dep_time": "09:30"},
    ]
    got = completed_flights(make_ontime(spark, rows)).collect()
    assert len(got) == 2
    first, second = got
    assert first["flight_date"] is None and first["crs_dep_time"] == 930 and first["arr_delay"] == -7
    assert second["crs_dep_time"] is None and second["flight_date"] == dt.date(2008, 1, 7)


def test_quarantine_reasons_in_order(spark):
    rows = [
        {"flight_date": "01/15/2008", "crs_dep_time": "2500"},
        {"crs_dep_time": "2401"},
        {"crs_dep_time": "2400", "arr_delay": "n/a"},
        {"crs_dep_time": "930"},
    ]
    df = make_ontime(spark, rows)
    assert [r["reason"] for r in quarantined_rows(df).collect()] == ["bad_date", "bad_time", "bad_number"]
    typed = typed_flights(df).collect()
    assert len(typed) == 1 and typed[0]["crs_dep_time"] == 930 and typed[0]["year"] == 2008


def test_rankings_break_ties_by_key(spark):
    rows = [{"origin": o, "dest": d} for o, d in [("AAA", "BBB"), ("BBB", "AAA"), ("CCC", "DDD")]]
    got = punctuality.top_airports_by_flights(make_ontime(spark, rows), n=3).orderBy("rank").collect()
    assert [(r["airport"], r["flights"], r["rank"]) for r in got] == [("BBB", 2, 1), ("AAA", 2, 2), ("DDD", 1, 3)]


def test_most_delayed_counts_all_rows_and_drops_null_flags(spark):
    rows = [
        {"airline_id": "1", "arr_del15": "1.00", "cancelled": "1.00"},
        {"airline_id": "1", "arr_del15": "0.00"},
        {"airline_id": "1", "arr_del15": "0.00"},
        {"airline_id": "2", "arr_del15": None},
    ]
    got = punctuality.most_delayed_carriers(make_ontime(spark, rows)).collect()
    assert [(r["carrier"], r["late_pct"], r["rank"]) for r in got] == [("1", 33, 1)]
    on_time = {r["carrier"]: r for r in punctuality.top_carriers_on_time(make_ontime(spark, rows)).collect()}
    assert on_time["1"]["on_time_pct"] == 66 and on_time["2"]["on_time_pct"] is None and on_time["2"]["rank"] == 2


def test_itinerary_boundaries(spark):
    # Made-up legs around the noon cutoff, an unpadded morning time and a late-evening 2400.
    rows = [
        {"flight_date": "2008-03-01", "origin": "AAA", "dest": "HUB", "crs_dep_time": "930", "arr_delay": "5.00", "flight_num": "10"},
        {"flight_date": "2008-03-01", "origin": "AAA", "dest": "HUB", "crs_dep_time": "0800", "arr_delay": "5.00", "flight_num": "11"},
        {"flight_date": "2008-03-01", "origin": "BBB", "dest": "HUB", "crs_dep_time": "1200", "arr_delay": "-9.00"},
        {"flight_date": "2008-03-03", "origin": "HUB", "dest": "CCC", "crs_dep_time": "2400", "arr_delay": "1.00", "flight_num": "7"},
        {"flight_date": "2008-03-03", "origin": "HUB", "dest": "AAA", "crs_dep_time": "1300", "arr_delay": "0.00", "flight_num": "8"},
        {"flight_date": "2008-12-30", "origin": "AAA", "dest": "HUB", "crs_dep_time": "0700", "arr_delay": "0.00"},
        {"flight_date": "2009-01-01", "origin": "HUB", "dest": "CCC", "crs_dep_time": "1500", "arr_delay": "0.00"},
    ]
    got = itineraries.best_two_leg_itineraries(make_ontime(spark, rows)).orderBy("second_leg_dest").collect()
    assert [(r["flight_date"], r["first_leg_origin"], r["second_leg_dest"], r["first_leg_departure_time"],
             r["first_leg_flight_number"], r["second_leg_departure_time"], r["second_leg_flight_date"]) for r in got] == [
        ("01/03/2008", "AAA", "AAA", "0800", "11", "1300", "03/03/2008"),
        ("01/03/2008", "AAA", "CCC", "0800", "11", "2400", "03/03/2008"),
    ]


def test_popularity_counts_self_loops_twice_and_drops_unreadable(spark):
    rows = [("10.00", " ord ", "ORD"), ("5.00", "ATL", "jfk"), ("n/a", "XXX", "YYY"), (None, "ZZZ", "ZZZ"), ("0.00", "QQQ", "ATL")]
    markets = spark.createDataFrame(rows, "passengers string, origin string, dest string")
    assert dict(airport_totals(markets).collect()) == {"ORD": 20, "ATL": 5, "JFK": 5, "QQQ": 0}


def test_message_validity(spark):
    # Made-up message values, some deliberately damaged.
    values = [
        "AA\t19805\tORD\tLAX\t0\t1",
        "AA\t19805\tORD\tLAX\t1.00\t0\r",
        "AA\t19805\tORD\tLAX\t0\t1\r\r",
        "AA\t19805\tORD\tLAX\tNA\t1",
        "AA\t19805\tORD",
        "",
        "AA\t\tORD\tLAX\t0\t1",
        "AA\t19805\tORD\tLAX\t0\t1\textra",
    ]
    msgs = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "topic_partition int, msg_offset long, value string")
    ok = valid_messages(msgs).orderBy("msg_offset").collect()
    assert [(r["msg_offset"], r["dep_del15"], r["arr_del15"]) for r in ok] == [(0, 0, 1), (1, 1, 0)]
    bad = damaged_messages(msgs).orderBy("msg_offset").collect()
    assert [r["msg_offset"] for r in bad] == [2, 3, 4, 5, 6, 7]
    assert bad[0]["value"].endswith("\r\r")


def test_weekday_is_iso(spark):
    rows = [{"flight_date": "2008-01-07"}, {"flight_date": "2008-01-13", "arr_del15": "1.00"}]
    got = {r["weekday"]: r["on_time_ratio"] for r in punctuality.rank_weekdays(make_ontime(spark, rows)).collect()}
    assert got == {1: 1.0, 7: 0.0}


def test_listed_airports_and_routes_are_normalised(spark, small_dir):
    from contrail.sources.tables import read_ontime

    ontime = read_ontime(spark, small_dir)
    full = punctuality.top_destinations_by_origin(ontime)
    some = [r["origin"] for r in full.select("origin").distinct().limit(2).collect()]
    listed = punctuality.top_destinations_for_airports(ontime, [f" {c.lower()} " for c in some] + ["ZZZ"])
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, full.where(full.origin.isin(some)).collect()))
    routes = punctuality.top_carriers_by_route(ontime)
    pair = routes.select("origin", "dest").first()
    got = punctuality.top_carriers_for_routes(ontime, [(pair["origin"].lower(), f" {pair['dest']}"), ("ZZZ", "YYY")])
    expected = routes.where((routes.origin == pair["origin"]) & (routes.dest == pair["dest"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_rankings_by_exact_ratio(spark):
    # Made-up flights: 1 late of 3 for carrier 1, 1 late of 4 for carrier 2, at one airport.
    rows = [{"airline_id": "1", "dep_del15": "1.00" if i == 0 else "0.00"} for i in range(3)]
    rows += [{"airline_id": "2", "dep_del15": "1.00" if i == 0 else "0.00"} for i in range(4)]
    df = make_ontime(spark, rows)
    by_pct = punctuality.top_carriers_by_origin(df).orderBy("rank").collect()
    by_ratio = punctuality.top_carriers_by_origin(df, metric="ratio").orderBy("rank").collect()
    assert [(r["carrier"], r["on_time_pct"]) for r in by_pct] == [("2", 75), ("1", 66)]
    assert [r["carrier"] for r in by_ratio] == ["2", "1"]
    assert abs(by_ratio[1]["on_time_ratio"] - 2 / 3) < 1e-12
    departures = punctuality.top_carriers_by_route(df, flag="dep_del15").orderBy("rank").collect()
    assert [r["carrier"] for r in departures] == ["2", "1"]


def test_lognormal_fit_degenerate_inputs(spark):
    import math

    from contrail.plans.popularity import fit_popularity_lognormal

    schema = "passengers string, origin string, dest string"
    none = fit_popularity_lognormal(spark.createDataFrame([("0.00", "AAA", "BBB")], schema)).first()
    assert (none["n"], none["mu"], none["sigma"], none["ks"]) == (0, None, None, None)
    one = fit_popularity_lognormal(spark.createDataFrame([("5.00", "AAA", "AAA")], schema)).first()
    assert one["n"] == 1 and abs(one["mu"] - math.log(10)) < 1e-12 and one["sigma"] == 0.0 and one["ks"] is None
    equal = fit_popularity_lognormal(spark.createDataFrame([("5.00", "AAA", "BBB")], schema)).first()
    assert equal["n"] == 2 and equal["sigma"] == 0.0 and equal["ks"] is None


def test_itinerary_legs_without_delay_never_win(spark):
    # Made-up legs: the morning flight with no recorded delay must not be chosen.
    rows = [
        {"flight_date": "2008-05-01", "origin": "AAA", "dest": "HUB", "crs_dep_time": "0600", "arr_delay": None, "flight_num": "1"},
        {"flight_date": "2008-05-01", "origin": "AAA", "dest": "HUB", "crs_dep_time": "0700", "arr_delay": "30.00", "flight_num": "2"},
        {"flight_date": "2008-05-03", "origin": "HUB", "dest": "CCC", "crs_dep_time": "1500", "arr_delay": "-3.00", "flight_num": "3"},
        {"flight_date": "2008-05-03", "origin": "HUB", "dest": "CCC", "crs_dep_time": "1600", "arr_delay": "-3.00", "flight_num": "4"},
    ]
    got = itineraries.best_two_leg_itineraries(make_ontime(spark, rows)).collect()
    assert [(r["first_leg_flight_number"], r["first_leg_arr_delay"], r["second_leg_flight_number"]) for r in got] == [
        ("2", 30, "3")
    ]
