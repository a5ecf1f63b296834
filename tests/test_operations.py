"""Tests for on-time performance, peak hours, cancellation episodes and distances on synthetic data."""

import datetime

import pytest

from airside.analytics import airports, operations
from airside.analytics.selection import Selection
from airside.model import AIRPORT_DIRECTORY_SCHEMA
from tests.support import (
    parse_date,
    make_flight,
    make_flights_df,
    make_df,
    collect_rows,
    parse_utc,
)


@pytest.fixture
def directory(spark):
    columns = ["entry_id", "iata_code", "timezone", "latitude", "longitude"]
    entries = [
        (1, "JFK", "Asia/Kolkata", 9.0, 9.0),
        (2, " jfk", "America/New_York", 0.0, -70.0),
        (3, "LGA", "GMT-ish", None, None),
        (4, "AAA", None, 0.0, 110.0),
    ]
    return make_df(
        spark,
        [dict(zip(columns, entry)) for entry in entries],
        AIRPORT_DIRECTORY_SCHEMA,
    )


def test_peak_hours_use_local_time_across_dst(spark, directory):
    rows = [
        make_flight(dep_scheduled=parse_utc(time))
        for time in ("2024-01-02T03:00", "2024-07-02T02:59")
    ]
    rows += [make_flight(dep_iata="LGA"), make_flight(dep_scheduled=None)]
    peak_hours_df = operations.rank_peak_hours(make_flights_df(spark, rows), directory)
    assert sorted(
        collect_rows(
            peak_hours_df, "time_zone", "day_of_week", "local_hour", "departures"
        )
    ) == [
        ("America/New_York", "Monday", 22, 2),
        ("UTC", "Tuesday", 10, 1),
    ]


def test_antipodal_distance_is_half_earth_circumference(spark, directory):
    routes_df = airports.build_route_map(
        make_flights_df(spark, [make_flight(), make_flight(dep_iata="LGA")]), directory
    )
    distances = dict(collect_rows(routes_df, "airport", "distance_km"))
    assert distances == {"JFK": pytest.approx(20_015, abs=1), "LGA": None}


def test_concentration_map_includes_only_selected_flights(spark, directory):
    rows = [
        make_flight(),
        make_flight(airline_name="Other"),
        make_flight(flight_date=parse_date("2024-08-01")),
    ]
    selection = Selection(airlines=["Kite Air"], seasons=["Spring"])
    concentration_df = airports.build_concentration_map(
        make_flights_df(spark, rows), directory, selection
    )
    actual = sorted(
        collect_rows(concentration_df, "airport", "movements", "share_pct", "longitude")
    )
    assert actual == [("AAA", 1, 50.0, 110.0), ("JFK", 1, 50.0, -70.0)]


def test_unknown_delay_is_not_counted_as_on_time(spark):
    departed_at = parse_utc("2024-03-05T10:00")
    rows = [
        make_flight(),
        make_flight(flight_status="cancelled"),
        make_flight(dep_delay=15),
    ]
    rows += [
        make_flight(dep_actual=departed_at),
        make_flight(dep_actual=departed_at, dep_delay=14),
    ]
    result_df = operations.compute_on_time_performance(make_flights_df(spark, rows))
    actual = collect_rows(
        result_df, "on_time", "late_15_to_59", "cancelled", "unreported", "on_time_pct"
    )
    assert actual == [(2, 1, 1, 1, 50.0)]


def test_consecutive_high_cancellation_days_form_one_episode(spark):
    dates = [
        parse_date("2024-01-01") + datetime.timedelta(offset) for offset in range(60)
    ]
    cancellations_by_date = dict.fromkeys(dates, 1) | {
        dates[30]: 20,
        dates[31]: 30,
        dates[33]: 25,
        dates[40]: 6,
    }
    rows = [
        make_flight(
            flight_date=date,
            flight_status="cancelled" if i < cancelled_count else "landed",
        )
        for date, cancelled_count in cancellations_by_date.items()
        for i in range(50)
    ]
    episodes_df = operations.detect_cancellation_episodes(make_flights_df(spark, rows))
    assert sorted(collect_rows(episodes_df, "first_day", "last_day", "cancelled")) == [
        (dates[30], dates[31], 50),
        (dates[33], dates[33], 25),
    ]


def test_utilization_ignores_duplicates_and_counts_unflown_flights_separately(spark):
    actual_times = {
        "dep_actual": parse_utc("2024-03-05T10:00"),
        "arr_actual": parse_utc("2024-03-05T20:00"),
    }
    rows = [make_flight(**actual_times)] * 3 + [make_flight()]
    rows += [
        make_flight(flight_date=parse_date("2024-03-06"), flight_status="scheduled")
    ] * 2
    rows += [make_flight(flight_iata="KT2", flight_status="cancelled")]
    flights_df = make_flights_df(
        spark, [row | {"aircraft_registration": "n1"} for row in rows]
    )
    utilization_df = operations.compute_aircraft_utilization(flights_df)
    assert collect_rows(utilization_df) == [("N1", "2024-03", 1, 1, 1, 1, 10.0)]
