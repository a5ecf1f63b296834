"""Test the traffic report with every supported input type, using synthetic data."""

import csv

import pytest

from airside.analytics import airlines, dashboard, report
from airside.analytics.selection import Selection
from airside.model import STAR_TABLES
from airside.plans import name_keyed, silver, star, warehouse
from airside.sources.star import read_star
from tests.support import (
    collect_multiset,
    parse_date,
    make_flight,
    make_flights_df,
    collect_rows,
)


def run(spark, path, tmp_path, **options):
    result = report.write_traffic_report(
        spark, str(path), str(tmp_path / "report"), **options
    )
    return {(section, label): value for section, label, value in collect_rows(result)}


def read_output_csv(tmp_path, name):
    [part_file] = (tmp_path / "report" / name).glob("*.csv")
    return list(csv.reader(part_file.read_text().splitlines()))


@pytest.mark.parametrize("split_bytes", ["128m", "50"])
def test_report_resolves_column_aliases_and_writes_all_tables(
    spark, tmp_path, setting, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    source = tmp_path / "Flights.CSV"
    source.write_bytes(
        b" Departure.IATA ,Status,Dep Scheduled,Airline,departure delay\r\n"
        b"lga , Cancelled,2024-03-31 23:00:00-05:00,NA,n/a\r\n"
        b"LGA,landed,2024-03-31,,2.5\r\n"
        b"LGA,landed,junk,NA,100\r\n"
    )
    metrics = run(spark, source, tmp_path, min_flights=1)
    assert (metrics["month", "2024-03"], metrics["month", "2024-04"]) == (1, 1)
    assert (
        metrics["airline_cancel_rate", "NA"] == 100
        and metrics["top_airlines", "Unknown"] == 1
    )
    assert (
        metrics["airport_delay", "LGA"] == 2.5
        and metrics["airport_delay", "ISP"] is None
    )
    assert len(list((tmp_path / "report").iterdir())) == 9
    assert read_output_csv(tmp_path, "departures_by_airport.csv") == [
        ["airport", "departures"],
        ["JFK", "0"],
        ["LGA", "2"],
        ["ISP", "0"],
    ]
    assert read_output_csv(tmp_path, "kpi_summary.csv")[1:] == [
        ["2", "1", "50.0", "2.5"]
    ]


@pytest.mark.parametrize(
    "header", ["status,flight_date", "iata,flight_date", "iata,status"]
)
def test_airport_status_and_date_are_required(spark, tmp_path, header):
    (tmp_path / "flights.csv").write_text(f"{header}\na,b\n")
    with pytest.raises(ValueError, match="needs one of the columns"):
        run(spark, tmp_path / "flights.csv", tmp_path)


# These malformed records are synthetic.
@pytest.mark.parametrize(
    "record",
    [
        "2024-03-01",
        "2024-03-01,JFK,a,b",
        '2024-03-01,JFK,5" step',
        '2024-03-01,JFK,"open',
    ],
)
@pytest.mark.parametrize(
    "file, split_bytes",
    [("in.csv", "128m"), ("in.csv", "200"), ("in.csv/part.csv", "128m")],
)
def test_report_fails_on_malformed_record_regardless_of_split_size(
    spark, tmp_path, setting, record, file, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    valid_lines = "2024-03-01,JFK,landed\n" * 10
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text(
        f"flight_date,iata,status\n{valid_lines}{record}\n{valid_lines}"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        run(spark, tmp_path / "in.csv", tmp_path)
    assert not (tmp_path / "report").exists()


def test_rejects_unsupported_inputs(spark, tmp_path):
    (tmp_path / "flights.txt").touch()
    with pytest.raises(ValueError, match="neither"):
        run(spark, tmp_path / "flights.txt", tmp_path)
    with pytest.raises(FileNotFoundError, match="no fact_flights"):
        run(spark, tmp_path, tmp_path)


def test_star_without_airline_and_date_dimensions_uses_scheduled_departure(
    spark, tmp_path
):
    gold_dir = tmp_path / "gold"
    gold_dir.mkdir()
    (gold_dir / "Fact Flights.csv").write_text(
        "departure_airport_id,airline_id,date_id,flight_status,scheduled_departure\n"
        "1,7,7,landed,2022-12-01 10:00:00+00:00\n"
    )
    (gold_dir / "AIRPORTS.csv").write_text("Airport ID,iata\n1,isp\n")
    metrics = run(spark, gold_dir, tmp_path)
    assert metrics["airport", "ISP"] == metrics["season", "Winter"] == 1
    assert metrics["top_airlines", "Unknown"] == 1


def test_rejects_name_keyed_layout_that_duplicates_flights(spark, tmp_path):
    rows = [make_flight(dep_airport="Kennedy"), make_flight(dep_airport="Kennedy Intl")]
    silver.write_silver(make_flights_df(spark, rows), f"{tmp_path}/silver")
    name_keyed.build_gold_layer(spark, f"{tmp_path}/silver", f"{tmp_path}/named")
    with pytest.raises(ValueError, match="name-keyed"):
        run(spark, tmp_path / "named", tmp_path)
    with pytest.raises(ValueError, match="name-keyed"):
        read_star(spark, f"{tmp_path}/named")


def test_star_round_trips_through_csv_export_and_publish(spark, odd_dir, tmp_path):
    warehouse.export_csv(spark, odd_dir, f"{tmp_path}/csv", "gold_*")
    warehouse.publish(spark, f"{tmp_path}/csv", f"{tmp_path}/published")
    original = read_star(spark, odd_dir)
    published = read_star(spark, f"{tmp_path}/published")
    for table in STAR_TABLES:
        assert published.entries[table] == f"{table.name}.csv"
        assert collect_multiset(published[table]) == collect_multiset(original[table])


def test_silver_and_star_reports_match_for_each_selection(spark, tmp_path):
    rows = [
        make_flight(flight_status="cancelled"),
        make_flight(dep_delay=9, flight_date=parse_date("2023-07-01")),
    ]
    silver.write_silver(make_flights_df(spark, rows), f"{tmp_path}/silver")
    star.build_star(spark, f"{tmp_path}/silver", f"{tmp_path}/star")
    selections = {
        "summer": Selection(
            airlines=["Kite Air"], seasons=["Summer"], aircraft=["Unknown"]
        ),
        "none": Selection(airports=["JFK"], years=[2023], months=[3]),
    }
    kpis = dashboard.compute_filtered_kpis(
        read_star(spark, f"{tmp_path}/star"), selections
    )
    assert collect_rows(kpis) == [("summer", 1, 0, 0.0), ("none", 0, 0, None)]
    for selection, expected_total in zip(
        [Selection(), *selections.values()], (2, 1, 0)
    ):
        reports = [
            run(spark, tmp_path / layer, tmp_path, selection=selection)
            for layer in ("silver", "star")
        ]
        assert (
            reports[0] == reports[1]
            and reports[0]["kpi", "total_departures"] == expected_total
        )


def test_dashboard_and_report_prune_month_partitions(spark, tmp_path):
    rows = [
        make_flight(flight_date=parse_date(date))
        for date in ("2023-07-01", "2024-01-31", "2024-03-05")
    ]
    silver.write_silver(make_flights_df(spark, rows), f"{tmp_path}/silver")
    star.build_star(spark, f"{tmp_path}/silver", f"{tmp_path}/star")
    # Corrupt the March partition so that any query that scans it fails.
    [march_file] = tmp_path.glob("star/fact_flights/*=2024-03/*.parquet")
    march_file.write_text("unreadable")
    selections = {
        "winter": Selection(seasons=["Winter"]),
        "2023": Selection(years=[2023]),
    }
    kpis = dashboard.compute_filtered_kpis(
        read_star(spark, f"{tmp_path}/star"), selections
    )
    assert collect_rows(kpis, "selection", "total_flights") == [
        ("winter", 1),
        ("2023", 1),
    ]
    star_tables = read_star(spark, f"{tmp_path}/star")
    winter = selections["winter"]
    charts = dashboard.build_filtered_charts(star_tables, selections)
    assert collect_multiset(charts, "selection", "flights") == {
        ("winter", 1): 7,
        ("2023", 1): 7,
    }
    assert ("month", "2024-01", 1) in collect_rows(
        dashboard.build_basic_charts(star_tables, selection=winter)
    )
    period_counts = dashboard.count_by_airline_month_quarter(
        star_tables, selection=winter
    )
    assert collect_rows(period_counts) == [("Kite Air", 2024, 1, 1, 1, 1)]
    assert (
        run(spark, tmp_path / "star", tmp_path, selection=winter)["season", "Winter"]
        == 1
    )


@pytest.mark.parametrize("minutes, mean", [(5, 0.12), (107, 2.68)])
def test_kpi_summary_rounds_half_to_even(spark, minutes, mean):
    flights_df = make_flights_df(
        spark, [make_flight(dep_delay=minutes)] + [make_flight()] * 39
    )
    assert collect_rows(
        report.compute_kpi_summary(flights_df), "avg_departure_delay_min"
    ) == [(mean,)]


def test_cancellation_rankings_break_ties_by_name_and_apply_min_flights(spark):
    rows = [
        make_flight(airline_name=name) for name in ("b", "B", "a") for _ in range(2)
    ]
    rows += [
        make_flight(airline_name=name, flight_status="cancelled")
        for name in ("a", "tiny")
    ]
    ranked_df = airlines.get_extreme_cancellation_rates(
        make_flights_df(spark, rows), min_flights=2, limit=2
    )
    assert sorted(collect_rows(ranked_df, "side", "position", "airline")) == [
        ("highest", 1, "a"),
        ("highest", 2, "B"),
        ("lowest", 1, "B"),
        ("lowest", 2, "b"),
    ]
