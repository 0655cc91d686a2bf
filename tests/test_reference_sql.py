"""Each query against reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from contrail.plans import (
    connections,
    delays,
    exports,
    ingest,
    itineraries,
    network,
    popularity,
    punctuality,
    serving,
    trips,
)
from contrail.streaming import episodes, reports
from contrail.streaming import flights as streams
from contrail.streaming import ingest as stream_ingest
from tests.conftest import as_multiset, duck

BATCH = [
    (punctuality.completed_flights_job, punctuality.COMPLETED_FLIGHTS_SQL),
    (punctuality.top_airports_by_flights_job, punctuality.TOP_AIRPORTS_BY_FLIGHTS_SQL),
    (punctuality.top_carriers_on_time_job, punctuality.TOP_CARRIERS_ON_TIME_SQL),
    (punctuality.most_delayed_carriers_job, punctuality.MOST_DELAYED_CARRIERS_SQL),
    (punctuality.rank_weekdays_job, punctuality.RANK_WEEKDAYS_SQL),
    (punctuality.top_carriers_by_origin_job, punctuality.TOP_CARRIERS_BY_ORIGIN_SQL),
    (punctuality.top_destinations_by_origin_job, punctuality.TOP_DESTINATIONS_BY_ORIGIN_SQL),
    (punctuality.top_carriers_by_route_job, punctuality.TOP_CARRIERS_BY_ROUTE_SQL),
    (punctuality.top_destinations_for_airports_job, punctuality.TOP_DESTINATIONS_FOR_AIRPORTS_SQL),
    (punctuality.top_carriers_for_routes_job, punctuality.TOP_CARRIERS_FOR_ROUTES_SQL),
    (punctuality.mean_arrival_delay_by_route_job, punctuality.MEAN_ARRIVAL_DELAY_BY_ROUTE_SQL),
    (punctuality.on_time_by_departure_hour_job, punctuality.ON_TIME_BY_DEPARTURE_HOUR_SQL),
    (punctuality.carrier_on_time_by_month_job, punctuality.CARRIER_ON_TIME_BY_MONTH_SQL),
    (punctuality.route_delay_summary_job, punctuality.ROUTE_DELAY_SUMMARY_SQL),
    (punctuality.count_distinct_keys_job, punctuality.COUNT_DISTINCT_KEYS_SQL),
    (punctuality.route_on_time_by_month_job, punctuality.ROUTE_ON_TIME_BY_MONTH_SQL),
    (punctuality.late_arrival_by_route_and_hour_job, punctuality.LATE_ARRIVAL_BY_ROUTE_AND_HOUR_SQL),
    (itineraries.hub_connection_counts_job, itineraries.HUB_CONNECTION_COUNTS_SQL),
    (popularity.load_markets_job, popularity.LOAD_MARKETS_SQL),
    (popularity.airport_popularity_job, popularity.AIRPORT_POPULARITY_SQL),
    (popularity.popularity_rank_frequency_job, popularity.POPULARITY_RANK_FREQUENCY_SQL),
    (popularity.fit_popularity_distribution_job, popularity.FIT_POPULARITY_DISTRIBUTION_SQL),
    (popularity.top_airports_by_market_rows_job, popularity.TOP_AIRPORTS_BY_MARKET_ROWS_SQL),
    (itineraries.best_two_leg_itineraries_job, itineraries.BEST_TWO_LEG_ITINERARIES_SQL),
    (serving.incremental_refresh_top_carriers_by_origin, punctuality.TOP_CARRIERS_BY_ORIGIN_SQL),
    (serving.refresh_serving_tables, serving.REFRESH_SERVING_TABLES_SQL),
    (serving.answer_ranking_lookups_job, serving.ANSWER_RANKING_LOOKUPS_SQL),
    (serving.answer_itinerary_lookups_job, serving.ANSWER_ITINERARY_LOOKUPS_SQL),
    (serving.unanswerable_lookup_requests_job, serving.UNANSWERABLE_LOOKUP_REQUESTS_SQL),
    (ingest.load_ontime, ingest.LOAD_ONTIME_SQL),
    (ingest.quarantine_ontime_rows, ingest.QUARANTINE_ONTIME_ROWS_SQL),
    (ingest.deduplicate_ontime_job, ingest.DEDUPLICATE_ONTIME_SQL),
    (ingest.ontime_late_loads_by_month_job, ingest.ONTIME_LATE_LOADS_BY_MONTH_SQL),
    (exports.export_stream_extract, exports.EXPORT_STREAM_EXTRACT_SQL),
    (exports.export_punctuality_extract, exports.EXPORT_PUNCTUALITY_EXTRACT_SQL),
    (exports.export_itinerary_legs, exports.EXPORT_ITINERARY_LEGS_SQL),
    (exports.export_carrier_arrivals, exports.EXPORT_CARRIER_ARRIVALS_SQL),
    (exports.export_market_pairs, exports.EXPORT_MARKET_PAIRS_SQL),
    (exports.export_market_passengers, exports.EXPORT_MARKET_PASSENGERS_SQL),
    (exports.export_status_lines, exports.EXPORT_STATUS_LINES_SQL),
    (exports.read_extract_files, exports.READ_EXTRACT_FILES_SQL),
    (exports.tokenize_market_lines, exports.TOKENIZE_MARKET_LINES_SQL),
    (stream_ingest.publish_flight_messages, stream_ingest.PUBLISH_FLIGHT_MESSAGES_SQL),
    (network.route_network_components_job, network.ROUTE_NETWORK_COMPONENTS_SQL),
    (network.fewest_legs_between_airports_job, network.FEWEST_LEGS_BETWEEN_AIRPORTS_SQL),
    (delays.carrier_delay_trend_by_route_job, delays.CARRIER_DELAY_TREND_BY_ROUTE_SQL),
    (delays.carrier_on_time_against_routes_job, delays.CARRIER_ON_TIME_AGAINST_ROUTES_SQL),
    (delays.late_aircraft_knock_on_job, delays.LATE_AIRCRAFT_KNOCK_ON_SQL),
    (delays.late_passengers_by_route_job, delays.LATE_PASSENGERS_BY_ROUTE_SQL),
    (trips.answer_trip_requests_job, trips.ANSWER_TRIP_REQUESTS_SQL),
    (connections.earliest_arrivals_job, connections.EARLIEST_ARRIVALS_SQL),
    (connections.next_flight_after_cancellation_job, connections.NEXT_FLIGHT_AFTER_CANCELLATION_SQL),
]

STREAMS = [
    (streams.stream_parse_messages, streams.STREAM_PARSE_MESSAGES_SQL),
    (streams.stream_bad_messages, streams.STREAM_BAD_MESSAGES_SQL),
    (streams.stream_top_airports, streams.STREAM_TOP_AIRPORTS_SQL),
    (streams.stream_top_carriers, streams.STREAM_TOP_CARRIERS_SQL),
    (streams.stream_top_carriers_by_origin, streams.STREAM_TOP_CARRIERS_BY_ORIGIN_SQL),
    (streams.stream_top_destinations_by_origin, streams.STREAM_TOP_DESTINATIONS_BY_ORIGIN_SQL),
    (streams.stream_top_carriers_by_route, streams.STREAM_TOP_CARRIERS_BY_ROUTE_SQL),
    (streams.stream_top_carriers_by_route_departure, streams.STREAM_TOP_CARRIERS_BY_ROUTE_DEPARTURE_SQL),
    (streams.stream_distinct_keys, streams.STREAM_DISTINCT_KEYS_SQL),
    (streams.stream_flights_by_route, streams.STREAM_FLIGHTS_BY_ROUTE_SQL),
    (stream_ingest.ingest_ontime_incremental, ingest.LOAD_ONTIME_SQL),
    (reports.stream_daily_top_airports, reports.STREAM_DAILY_TOP_AIRPORTS_SQL),
    (reports.stream_delay_spread, reports.STREAM_DELAY_SPREAD_SQL),
    (episodes.stream_delay_episodes, episodes.STREAM_DELAY_EPISODES_SQL),
    (episodes.stream_carrier_recovery, episodes.STREAM_CARRIER_RECOVERY_SQL),
]


def check(spark, tables_dir, job, sql):
    df = job(spark, tables_dir)
    got = df.collect()
    res = duck(tables_dir).execute(sql)
    expected = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("job, sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_query_matches_reference_sql(spark, small_dir, job, sql):
    check(spark, small_dir, job, sql)


@pytest.mark.parametrize("job, sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_query_on_odd_rows(spark, odd_dir, job, sql):
    check(spark, odd_dir, job, sql)


@pytest.mark.parametrize("job, sql", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_stream_with_restarts_equals_batch(spark, small_dir, job, sql):
    check(spark, small_dir, job, sql)


def test_rankings_are_in_rank_order(spark, small_dir):
    rows = punctuality.top_airports_by_flights_job(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    counts = [(r["flights"], r["airport"]) for r in rows]
    assert counts == sorted(counts, reverse=True)
