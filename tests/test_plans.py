"""Physical plan shape: no Python in hot paths, no nested-loop joins, the intended top-n operators."""

from __future__ import annotations

import pytest

from contrail.plans import approx, itineraries, popularity, punctuality
from contrail.sources.tables import read_markets, read_ontime


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ontime(spark, small_dir):
    return read_ontime(spark, small_dir)


def test_punctuality_plans_stay_in_the_jvm(ontime):
    for df in (
        punctuality.top_carriers_by_origin(ontime),
        punctuality.route_delay_summary(ontime),
        punctuality.count_distinct_keys(ontime),
        approx.approx_distinct_routes_by_carrier(ontime),
    ):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_global_top_n_is_take_ordered(ontime):
    assert "TakeOrderedAndProject" in plan_text(punctuality.top_airports_by_flights(ontime))


def test_top_n_per_group_limits_before_the_shuffle(ontime):
    text = plan_text(punctuality.top_carriers_by_route(ontime))
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") < text.rindex("Exchange") or text.count("WindowGroupLimit") >= 2


def test_aggregations_are_partial_before_the_shuffle(ontime):
    text = plan_text(punctuality.mean_arrival_delay_by_route(ontime))
    assert "partial_avg" in text and "partial_count" in text


def test_scans_read_only_needed_columns(ontime):
    text = plan_text(punctuality.rank_weekdays(ontime))
    assert "ReadSchema: struct<flight_date:string,dep_del15:string,arr_del15:string,cancelled:string,diverted:string>" in text


def test_itinerary_join_is_an_equi_join(ontime):
    text = plan_text(itineraries.best_two_leg_itineraries(ontime))
    assert "NestedLoop" not in text and "Cartesian" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_popularity_totals_stay_in_the_jvm(spark, small_dir):
    text = plan_text(popularity.airport_popularity(read_markets(spark, small_dir)))
    assert "EvalPython" not in text


def test_itinerary_join_reads_stored_legs_not_the_flights(ontime):
    text = plan_text(itineraries.best_two_leg_itineraries(ontime))
    assert "ontime.parquet" not in text


def test_hub_connections_scan_the_flights_once(ontime):
    from contrail.plans.itineraries import hub_connection_counts

    text = plan_text(hub_connection_counts(ontime))
    assert text.count("FileScan parquet") == 1
    assert "StringStartsWith(flight_date,2008-)" in text


def test_shared_rankings_come_from_one_aggregation(ontime):
    rankings = punctuality.per_group_rankings(ontime)
    for df in rankings.values():
        assert "ontime.parquet" not in plan_text(df)


def test_listed_airports_filter_reaches_the_scan(ontime):
    text = plan_text(punctuality.top_destinations_for_airports(ontime, ["ORD", "atl"]))
    assert "In(origin, [ATL,ORD]" in text and "PushedFilters" in text
