"""Test data quality checks on synthetic edge cases missing from the sample data."""

from bisect import bisect_left, bisect_right

import pytest

from airside.analytics import duckdb_sql as analytics_sql
from airside.analytics import marts, sketches
from airside.quality import clipping, codes, duckdb_sql, reconcile
from airside.sources.tables import read_flights
from tests.support import (
    assert_same_table,
    make_flight,
    make_flights_df,
    collect_rows,
    run_sql,
    parse_utc,
)


@pytest.mark.parametrize("bins_per_task", [0, 7])
def test_distributed_and_single_task_clipping_match_reference_sql(
    spark, odd_dir, bins_per_task
):
    clipped_df = clipping.clipped_arrival_delays(
        read_flights(spark, odd_dir), bins_per_task
    )
    assert_same_table(clipped_df, run_sql(odd_dir, duckdb_sql.ARRIVAL_DELAY_CLIPPING))


def test_clipping_keeps_delay_at_exactly_three_standard_deviations(spark):
    delays = {"on the bound": [1] * 9 + [525_601], "beyond": [1] * 10 + [525_601]}
    rows = [
        make_flight(
            airline_name=name, arr_delay=delay, arr_actual=parse_utc("2024-03-05T12:00")
        )
        for name, values in delays.items()
        for delay in values
    ]
    clipped_df = clipping.clipped_arrival_delays(make_flights_df(spark, rows))
    assert sorted(collect_rows(clipped_df, "airline", "max_kept", "rounds")) == [
        ("beyond", 1, 1),
        ("on the bound", 525_601, 0),
    ]


def test_airline_codes_are_grouped_transitively_without_conflating_iata_and_icao(spark):
    chain = [(f"A{n // 2:02}", f"B{(n + 1) // 2:02}") for n in range(40)]
    pairs = [*chain, ("B00", None), (None, None)]
    rows = [make_flight(airline_iata=iata, airline_icao=icao) for iata, icao in pairs]
    groups_df = codes.group_airline_codes(make_flights_df(spark, rows))
    assert set(collect_rows(groups_df, "group_iata", "group_icao", "group_size")) == {
        ("A00", "B00", 40),
        ("B00", None, 1),
    }


def test_reconciliation_reports_stale_mart(spark, caplog):
    stale_marts = {
        "kpi_by_airport": marts.kpi_by_airport(make_flights_df(spark, [make_flight()]))
    }
    report = reconcile.reconcile_marts(
        make_flights_df(spark, [make_flight()] * 2), stale_marts
    )
    assert collect_rows(report, "source_rows", "mart_total", "is_match") == [
        (2, 1, False)
    ]
    assert "disagrees" in caplog.text


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def larger_dir(request, sample):
    is_sample = request.param.startswith("sf")
    return (
        sample(request.param)
        if is_sample
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approx_percentiles_are_group_values_within_rank_tolerance(spark, larger_dir):
    delays_by_group = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(larger_dir, analytics_sql.SORTED_DELAYS))
    }
    actual = collect_rows(
        sketches.estimate_delay_percentiles(
            read_flights(spark, larger_dir).repartition(8)
        )
    )
    assert {row[:2] for row in actual} == set(delays_by_group)
    for airport, airline, flight_count, *estimates in actual:
        delays = delays_by_group[airport, airline]
        assert flight_count == len(delays) and estimates == sorted(estimates)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert bisect_left(delays, estimate) / flight_count <= probability + 0.005
            assert bisect_right(delays, estimate) / flight_count >= probability - 0.005


def test_distinct_counts_are_within_five_percent(spark, larger_dir):
    expected = sorted(
        collect_rows(run_sql(larger_dir, analytics_sql.EXACT_DISTINCT_ACTIVITY))
    )
    actual = sorted(
        collect_rows(
            sketches.estimate_distinct_activity(read_flights(spark, larger_dir))
        )
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimates, exact_counts in zip(actual, expected):
        assert estimates[3:] == pytest.approx(exact_counts[3:], rel=0.05, abs=2)
