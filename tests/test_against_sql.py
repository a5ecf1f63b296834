"""Every query whose result SQL can state gives what DuckDB gives, on sample, odd and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airside.analytics import duckdb_sql as analytics_sql
from airside.catalog import QUERIES
from airside.plans import duckdb_sql as plans_sql
from airside.quality import duckdb_sql as quality_sql
from airside.streaming import duckdb_sql as streaming_sql
from tests.support import assert_same_table, collect_rows, run_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (plans_sql, analytics_sql, quality_sql, streaming_sql)
    if hasattr(module, name.upper())
}

# Queries that number their rows in an open order, with the SQL for all their other columns.
DIMENSION_MEMBERS_SQL = {
    "dim_airline": plans_sql.AIRLINE_MEMBERS,
    "dim_aircraft": plans_sql.AIRCRAFT_MEMBERS,
    "dim_airport": plans_sql.AIRPORT_MEMBERS,
    "fact_flights_name_keyed": plans_sql.NAME_KEYED_FACT_CONTENTS,
}

STAR_NATURAL_KEYS = {
    "date_id": ["full_date"],
    "airline_id": ["airline_iata", "airline_icao"],
    "aircraft_id": ["aircraft_registration", "aircraft_iata"],
}


def assert_consecutive_ids(ids, after=0):
    assert sorted(ids) == list(range(after + 1, after + 1 + len(ids)))


def assert_one_id_per_key(rows):
    members = set(rows)
    assert_consecutive_ids([member[0] for member in members])
    assert len({member[1:] for member in members}) == len(members)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """The queries of all selected comparisons, started side by side since each is small."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    }

    def run(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run, name) for name in REFERENCE_SQL if name in selected
        }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_its_sql(running, data_dir, name):
    assert_same_table(running[name].result(), run_sql(data_dir, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", DIMENSION_MEMBERS_SQL)
def test_numbered_query_matches_its_sql_and_has_gapless_ids(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir).toArrow()
    assert_consecutive_ids(result[0].to_pylist())
    assert_same_table(
        result.remove_column(0), run_sql(data_dir, DIMENSION_MEMBERS_SQL[name])
    )


def test_star_keeps_every_flight_and_gives_each_key_one_id(spark, data_dir):
    facts = QUERIES["silver_to_star"](spark, data_dir).toArrow()
    expected = run_sql(data_dir, plans_sql.FACT_CONTENTS)
    assert_same_table(facts.select(expected.column_names), expected)
    assert_consecutive_ids(facts["flight_id"].to_pylist())
    for column, key in STAR_NATURAL_KEYS.items():
        assert_one_id_per_key(collect_rows(facts, column, *key))
    assert_one_id_per_key(
        collect_rows(facts, "departure_airport_id", "dep_iata", "dep_icao")
        + collect_rows(facts, "arrival_airport_id", "arr_iata", "arr_icao")
    )


def test_known_members_keep_their_ids_and_new_ones_follow(spark, data_dir):
    result = QUERIES["dimension_key_upsert"](spark, data_dir).toArrow()
    expected = run_sql(data_dir, plans_sql.STORED_MEMBER_IDS)
    assert_same_table(result.drop_columns("member_id"), expected)
    assignments = collect_rows(result, "dimension", "stored_id", "member_id")
    assert all(stored in (None, given) for _, stored, given in assignments)
    tables = {"airline": "airlines", "aircraft": "aircraft", "airport": "airports"}
    for name, table in tables.items():
        [(last,)] = collect_rows(
            run_sql(data_dir, f"SELECT coalesce(max(#1), 0) FROM gold_{table}")
        )
        new = [
            given
            for kind, stored, given in assignments
            if kind == name and stored is None
        ]
        assert_consecutive_ids(new, last)
