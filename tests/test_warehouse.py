"""Tests for building, publishing and refreshing the star schema with synthetic flight data."""

import json
from collections import Counter

import pytest

from airside.analytics import marts
from airside.catalog import QUERIES
from airside.model import (
    DIM_AIRLINE,
    BUCKET_OBJECTS_SCHEMA,
    DIM_DATE,
    DIMENSIONS,
    FACT_FLIGHTS,
    FOREIGN_KEYS,
    STAR_TABLES,
)
from airside.operators.sizing import BROADCAST_CONFIG_KEY
from airside.plans import (
    dimensions,
    duckdb_sql,
    end_to_end,
    name_keyed,
    silver,
    star,
    warehouse,
)
from airside.plans.refresh import summarize_daily_facts, refresh_star
from airside.quality import constraints
from airside.sources import storage
from airside.sources.star import read_star
from airside.sources.tables import read_flights, read_stored_table, get_table_path
from tests.support import (
    assert_same_table,
    collect_multiset,
    parse_date,
    make_flight,
    make_flights_df,
    make_df,
    make_record,
    collect_rows,
    run_sql,
    stop_before_commit,
    parse_utc,
)

JANUARY = parse_date("2024-01-10")
MARCH = parse_date("2024-03-05")


def collect_star_tables(spark, star_dir):
    star_tables = read_star(spark, star_dir)
    return {table: collect_multiset(star_tables[table]) for table in STAR_TABLES}


def test_dimension_uses_first_seen_name_and_prioritizes_departures(spark):
    early = parse_utc("2024-03-05T09:00")
    late = parse_utc("2024-03-05T11:00")
    flights_df = make_flights_df(
        spark,
        [
            make_flight(airline_name="A never left", dep_airport="A"),
            make_flight(
                airline_name="Z first", dep_airport="Z", dep_actual=late, dep_iata="BBB"
            ),
            make_flight(airline_name=None, dep_actual=late, dep_airport="M"),
            make_flight(
                airline_icao=None,
                dep_iata="BBB",
                dep_actual=early,
                arr_iata="JFK",
                arr_icao="KJFK",
            ),
        ],
    )
    airlines_df = dimensions.build_dimension(flights_df, DIM_AIRLINE)
    assert dict(collect_rows(airlines_df, "icao", "airline_name")) == {
        "KIT": "Z first",
        None: "Kite Air",
    }
    airports_df = dimensions.build_dimension(flights_df, FOREIGN_KEYS[-1].dimension)
    assert dict(collect_rows(airports_df, "iata", "airport_name")) == {
        "JFK": "M",
        "BBB": None,
        "AAA": None,
    }


def test_dimension_ids_are_independent_of_row_order(spark, odd_dir):
    flights_df = read_flights(spark, odd_dir)
    expected_df = dimensions.build_dimension(flights_df, DIM_AIRLINE)
    assert collect_multiset(
        dimensions.build_dimension(flights_df.repartition(5), DIM_AIRLINE)
    ) == collect_multiset(expected_df)


def test_extend_dimensions_is_idempotent(spark, odd_dir, tmp_path):
    path = str(tmp_path / DIM_AIRLINE.name)
    flights_df = read_flights(spark, odd_dir)
    before = collect_multiset(
        storage.stored(read_star(spark, odd_dir)[DIM_AIRLINE], path)
    )

    def append_new_members():
        members_df = dimensions.extend_dimensions(
            flights_df, str(tmp_path), {DIM_AIRLINE: 0}
        )
        return collect_multiset(
            dimensions.to_dimension(members_df.filter("stored_id IS NULL"), DIM_AIRLINE)
        )

    added = append_new_members()
    assert added and not append_new_members()
    assert collect_multiset(spark.read.parquet(path)) == before + added


def test_build_star_conforms_to_model_and_overwrites_existing_tables(
    spark, odd_dir, sample, tmp_path
):
    gold_dir = str(tmp_path / "gold")
    star.build_star(
        spark, get_table_path(sample("sf0.001"), "flights_cleaned"), gold_dir
    )
    counts = star.build_star(
        spark, get_table_path(odd_dir, "flights_cleaned"), gold_dir
    )
    assert (
        counts[FACT_FLIGHTS.name]
        == counts["silver"]
        == read_flights(spark, odd_dir).count()
    )
    star_tables = read_star(spark, gold_dir)
    for check in (constraints.unique_keys, constraints.foreign_keys):
        assert set(collect_rows(check(star_tables), "passed")) == {(True,)}
    for dimension in DIMENSIONS:
        assert (
            spark.read.parquet(f"{gold_dir}/{dimension.name}").dtypes
            == star_tables[dimension].dtypes
        )


def test_name_keyed_layout_is_written_with_valid_foreign_keys(spark, tmp_path):
    rows = [
        make_flight(),
        make_flight(airline_icao=None),
        make_flight(airline_name=None, flight_date=JANUARY),
    ]
    flights_df = make_flights_df(spark, rows)
    gold_dir = str(tmp_path / "gold")
    silver.write_silver(flights_df, str(tmp_path / "silver"))
    for _ in range(2):
        name_keyed.build_gold_layer(spark, str(tmp_path / "silver"), gold_dir)
    fact_df, dates_df = (
        read_stored_table(spark, f"{gold_dir}/{name}")
        for name in (FACT_FLIGHTS.name, DIM_DATE.name)
    )
    assert fact_df.columns == [
        FACT_FLIGHTS.id,
        *[fk.column for fk in FOREIGN_KEYS],
        *name_keyed.MEASURES,
    ]
    assert sorted(collect_rows(fact_df, FACT_FLIGHTS.id)) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_multiset(fact_df, "date_id", "airline_id") == Counter(
        [(1, None), *[(2, 1), (2, 2)] * 2]
    )
    assert sorted(collect_rows(dates_df, "date_id", "day_of_week")) == [
        (1, "Wednesday"),
        (2, "Tuesday"),
    ]
    for name in marts.MARTS:
        assert_same_table(
            spark.read.parquet(f"{gold_dir}/{name}"), getattr(marts, name)(flights_df)
        )


def test_publish_is_idempotent(spark, odd_dir, tmp_path):
    target_dir = str(tmp_path / "warehouse")
    storage.stored(spark.range(3), f"{target_dir}/gold_flights")
    profiles = [
        collect_multiset(warehouse.publish(spark, odd_dir, target_dir, "gold_*"))
        for _ in range(2)
    ]
    assert profiles[0] == profiles[1]
    assert collect_star_tables(spark, target_dir) == collect_star_tables(spark, odd_dir)


def test_publish_fails_on_row_count_mismatch(spark, odd_dir, tmp_path, monkeypatch):
    original_stored = storage.stored
    monkeypatch.setattr(
        storage, "stored", lambda df, path: original_stored(df.limit(1), path)
    )
    with pytest.raises(RuntimeError, match="gold_dates arrived with 1 of"):
        warehouse.publish(spark, odd_dir, str(tmp_path), "gold_dates*")


class TestRefresh:
    @pytest.fixture
    def folder(self, spark, odd_dir, tmp_path):
        star.write_star(read_star(spark, odd_dir), str(tmp_path / "warehouse"))
        return str(tmp_path / "warehouse")

    def refresh(self, spark, odd_dir, folder, **options):
        report = refresh_star(
            spark, get_table_path(odd_dir, "flights_cleaned"), folder, **options
        )
        return report, summarize_daily_facts(
            read_star(spark, folder), report.last_old_id
        )

    def test_preserves_existing_members_and_loads_valid_foreign_keys(
        self, spark, odd_dir, folder
    ):
        before = collect_star_tables(spark, folder)
        report, _ = self.refresh(spark, odd_dir, folder)
        after = collect_star_tables(spark, folder)
        flights_df = read_flights(spark, odd_dir)
        assert (
            report.left_out_undated
            == flights_df.filter("flight_date IS NULL").count()
            > 0
        )
        assert all(before[dimension] <= after[dimension] for dimension in DIMENSIONS)
        loaded_facts = after[FACT_FLIGHTS] - before[FACT_FLIGHTS]
        new_ids = {fact[0] for fact in loaded_facts} - {
            fact[0] for fact in before[FACT_FLIGHTS]
        }
        assert len(new_ids) == report.loaded
        for index, fk in enumerate(FOREIGN_KEYS, 1):
            assert {fact[index] for fact in loaded_facts} <= {
                row[0] for row in after[fk.dimension]
            }

    def test_interrupted_refresh_preserves_facts_and_retry_succeeds(
        self, spark, odd_dir, folder
    ):
        before = collect_star_tables(spark, folder)[FACT_FLIGHTS]
        with stop_before_commit():
            self.refresh(spark, odd_dir, folder)
        assert collect_star_tables(spark, folder)[FACT_FLIGHTS] == before
        _, summary_df = self.refresh(spark, odd_dir, folder)
        assert_same_table(summary_df, run_sql(odd_dir, duckdb_sql.WAREHOUSE_REFRESH))

    def test_skips_dates_before_cutoff(self, spark, odd_dir, folder):
        _, summary_df = self.refresh(spark, odd_dir, folder, since=MARCH)
        loaded_dates = set(
            collect_rows(summary_df.filter("loaded_flights > 0"), "full_date")
        )
        assert loaded_dates == {(MARCH,), (parse_date("2024-07-01"),)}

    def test_incremental_refresh_prunes_older_month_partitions(
        self, spark, folder, tmp_path
    ):
        rows = [make_flight(flight_date=date) for date in (JANUARY, MARCH, MARCH, None)]
        silver.write_silver(make_flights_df(spark, rows), f"{tmp_path}/silver")
        first_report = refresh_star(spark, f"{tmp_path}/silver", folder)
        # Corrupt the January partitions so that any attempt to read them fails.
        assert [
            file.write_text("unreadable")
            for file in tmp_path.rglob("*=2024-01/*.parquet")
        ]
        second_report = refresh_star(spark, f"{tmp_path}/silver", folder, since=MARCH)
        assert (second_report.loaded, second_report.left_out_undated) == (2, 1)
        assert (
            second_report.last_old_id == first_report.last_old_id + first_report.loaded
        )

    def test_rejects_unsupported_storage_layout(self, spark, odd_dir):
        with pytest.raises(ValueError, match="store the star"):
            self.refresh(spark, odd_dir, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["warehouse_refresh", "silver_upsert", "star_denormalize", "gold_layer_with_marts"],
)
def test_jobs_match_sql_with_broadcast_joins_disabled(spark, odd_dir, setting, name):
    setting(BROADCAST_CONFIG_KEY, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = run_sql(odd_dir, getattr(duckdb_sql, name.upper()))
    assert_same_table(QUERIES[name](spark, odd_dir), expected)


def test_pipeline_aborts_on_stage_failure_and_completes_on_rerun(
    spark, tmp_path, monkeypatch
):
    content = json.dumps([make_record(), make_record(), make_record(flight_iata="KT2")])
    objects = [{"name": "feeds/flights/a.json", "http_status": 200, "content": content}]
    bucket_df = make_df(spark, objects, BUCKET_OBJECTS_SCHEMA)
    lake_dir = str(tmp_path / "lake")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="not publishing"
    ):
        patch.setattr(star, "build_star", lambda *_: {FACT_FLIGHTS.name: 1})
        end_to_end.run_all_layers(bucket_df, lake_dir)
    assert not (tmp_path / "lake/warehouse").exists()

    result = end_to_end.run_all_layers(bucket_df, lake_dir)
    assert result.landing.counts["skip-exists"] == 1
    assert (
        dict(collect_rows(result.published, "table_name", "row_count"))[
            FACT_FLIGHTS.name
        ]
        == 2
    )
    assert refresh_star(spark, f"{lake_dir}/silver", result.warehouse).loaded == 2
    assert read_star(spark, result.warehouse)[FACT_FLIGHTS].count() == 2


def test_pipeline_aborts_on_write_failure_but_tolerates_source_http_errors(
    spark, tmp_path
):
    def run(**statuses):
        objects = [
            {
                "name": f"{name}/1.json",
                "http_status": status_code,
                "content": json.dumps(record),
            }
            for name, status_code in statuses.items()
            for record in [make_record(flight_iata=name)]
        ]
        return end_to_end.run_all_layers(
            make_df(spark, objects, BUCKET_OBJECTS_SCHEMA), str(tmp_path)
        )

    before = collect_star_tables(
        spark, run(fine=200, forbidden=403, broken=500).warehouse
    )
    # Force a write failure by creating a file where the next run needs a directory.
    (tmp_path / "bronze/blocked").touch()
    with pytest.raises(OSError, match="1 files could not be written"):
        run(fine=200, forbidden=403, blocked=200, other=200)
    causes = dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/reports/landing"), "name", "cause")
    )
    assert causes["blocked/1.json"].startswith("target: ")
    assert causes["forbidden/1.json"] == "source: HTTP 403"
    assert (tmp_path / "bronze/other/1.json").exists()
    assert (
        before[FACT_FLIGHTS].total() == 1
        and collect_star_tables(spark, f"{tmp_path}/warehouse") == before
    )
