"""Test star schema repair and reconciliation with Silver. Flights built here are synthetic."""

from collections import Counter

from airside.model import DIM_AIRLINE, FACT_FLIGHTS
from airside.plans import duckdb_sql, repair, silver, star
from airside.quality import constraints, reconcile
from airside.sources.star import read_star
from tests.support import (
    assert_same_table,
    collect_multiset,
    parse_date,
    make_flight,
    make_flights_df,
    collect_rows,
    run_sql,
    write_tables,
)


def test_repaired_star_passes_key_checks_and_preserves_flights(
    spark, data_dir, tmp_path
):
    repaired = repair.repair_star(spark, data_dir, str(tmp_path / "gold"))
    for check in (constraints.unique_keys, constraints.foreign_keys):
        assert set(collect_rows(check(repaired), "passed")) == {(True,)}

    actual = repaired[FACT_FLIGHTS].toArrow()
    expected = run_sql(data_dir, duckdb_sql.RELINKED_FACTS)
    assert_same_table(
        actual.drop_columns(FACT_FLIGHTS.id), expected.drop_columns(FACT_FLIGHTS.id)
    )
    id_counts = Counter(expected[FACT_FLIGHTS.id].to_pylist())
    unique_id_facts = {
        fact for fact in collect_multiset(expected) if id_counts[fact[0]] == 1
    }
    assert {
        fact for fact in collect_multiset(actual) if fact[0] in id_counts
    } == unique_id_facts


def test_repair_maps_orphan_keys_to_unknown_member_and_preserves_distinct_facts(
    spark, tmp_path
):
    airlines = [
        (1, "Codeless Air", None, None),
        (2, "Kite", "KT", "KIT"),
        (3, "Kyte", "KT", "KIT"),
    ]
    facts = [(1, 1), (2, 3), (2, 3), (3, None), (4, 98), (4, 99)]
    tables = {
        "gold_airlines": [dict(zip(DIM_AIRLINE.schema.names, row)) for row in airlines],
        "gold_flights": [dict(zip(("flight_id", "airline_id"), row)) for row in facts],
    }
    repaired = repair.repair_star(
        spark, write_tables(tmp_path / "old", tables), f"{tmp_path}/new"
    )
    assert sorted(collect_rows(repaired[DIM_AIRLINE])) == [
        airlines[1],
        (4, None, None, None),
    ]
    remapped_facts = sorted(
        collect_rows(repaired[FACT_FLIGHTS], "flight_id", "airline_id")
    )
    assert remapped_facts == [(1, 4), (2, 2), (3, 4), (5, 4), (6, 4)]
    blanked_members_df = spark.read.parquet(
        f"{tmp_path}/new/{repair.BLANKED_MEMBERS}/{DIM_AIRLINE.name}"
    )
    assert collect_rows(blanked_members_df) == airlines[:1]


def test_reconciliation_flags_only_dates_changed_since_load(spark, tmp_path):
    matching, updated, duplicated, deleted, added = (
        parse_date(f"2024-03-0{day}") for day in range(1, 6)
    )
    unchanged_rows = [
        make_flight(flight_date=date) for date in (matching, matching, duplicated, None)
    ]
    old_rows = [
        make_flight(flight_date=updated, dep_gate="A1"),
        make_flight(flight_date=deleted),
    ]
    silver.write_silver(
        make_flights_df(spark, unchanged_rows + old_rows), f"{tmp_path}/silver"
    )
    star.build_star(spark, f"{tmp_path}/silver", f"{tmp_path}/gold")

    new_rows = [make_flight(flight_date=updated, arr_gate="A1")]
    new_rows += [make_flight(flight_date=date) for date in (duplicated, added)]
    flights_df = make_flights_df(spark, unchanged_rows + new_rows)
    reconciliation_df = reconcile.reconcile_star(
        flights_df, read_star(spark, f"{tmp_path}/gold")
    )
    assert dict(collect_rows(reconciliation_df, "flight_date", "state")) == {
        matching: "matches",
        None: "matches",
        updated: "differs",
        duplicated: "differs",
        deleted: "not_in_silver",
        added: "not_loaded",
    }
