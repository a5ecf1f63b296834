"""Test successive incremental loads into one data lake, using synthetic feed files."""

import json

import pytest

from airside.model import DIM_AIRLINE, BUCKET_OBJECTS_SCHEMA, STAR_TABLES
from airside.plans import scheduled
from airside.quality import constraints
from airside.sources.star import read_star
from tests.support import (
    collect_multiset,
    parse_date,
    make_df,
    make_record,
    collect_rows,
    stop_before_commit,
)

MARCH = parse_date("2024-03-05")
APRIL = parse_date("2024-04-01")
DEPARTED_AT = "2024-03-05T10:30:00Z"
FIRST_BATCH = {
    "b.json": [
        make_record(),
        make_record(flight_iata="KT2", dep_actual=DEPARTED_AT),
        make_record(flight_date="?"),
    ]
}
SECOND_BATCH = {
    "a.json": [
        make_record(dep_actual=DEPARTED_AT, flight_status="cancelled"),
        make_record(flight_iata="KT2"),
    ],
    "c.json": [make_record(flight_date="2024-04-01", airline_iata="EM")],
}


def test_runs_load_incrementally_and_interrupted_run_preserves_warehouse(
    spark, tmp_path
):
    lake_path = str(tmp_path / "lake")

    def load_batch(files):
        objects = [
            {"name": name, "http_status": 200, "content": json.dumps(records)}
            for name, records in files.items()
        ]
        update = scheduled.update_warehouse(
            make_df(spark, objects, BUCKET_OBJECTS_SCHEMA), lake_path
        )
        changes = collect_rows(scheduled.count_daily_changes(spark, lake_path, update))
        return update.new_files, {row[0]: row[1:] for row in changes}

    def snapshot_warehouse():
        star = read_star(spark, f"{lake_path}/warehouse")
        return {table: collect_multiset(star[table]) for table in STAR_TABLES}

    assert load_batch(FIRST_BATCH) == (1, {MARCH: (2, 2, 0, 0), None: (1, 1, 0, 0)})
    before = snapshot_warehouse()
    with stop_before_commit("warehouse/fact_flights"):
        load_batch(FIRST_BATCH | SECOND_BATCH)
    assert snapshot_warehouse()[STAR_TABLES[0]] == before[STAR_TABLES[0]]

    expected = {MARCH: (2, 0, 1, 1), APRIL: (1, 1, 0, 0), None: (1, 0, 0, 0)}
    assert load_batch(FIRST_BATCH | SECOND_BATCH) == (2, expected)
    after = snapshot_warehouse()
    assert before[DIM_AIRLINE] < after[DIM_AIRLINE] and after[DIM_AIRLINE].total() == 2
    for check in (constraints.unique_keys, constraints.foreign_keys):
        assert set(
            collect_rows(check(read_star(spark, f"{lake_path}/warehouse")), "passed")
        ) == {(True,)}

    expected_on_rerun = {MARCH: (2, 0, 0, 1), APRIL: (1, 0, 0, 0), None: (1, 0, 0, 0)}
    assert load_batch(FIRST_BATCH | SECOND_BATCH) == (0, expected_on_rerun)
    assert snapshot_warehouse() == after


def test_rejects_lake_owned_by_another_job(spark, tmp_path):
    (tmp_path / "silver").mkdir()
    with pytest.raises(ValueError, match="their own lake"):
        scheduled.update_warehouse(
            make_df(spark, [], BUCKET_OBJECTS_SCHEMA), str(tmp_path)
        )
