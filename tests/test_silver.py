"""Test Silver cleaning and upserts on synthetic files and polls, some intentionally invalid."""

import json
from collections import Counter

import pytest

from airside.model import SILVER_SCHEMA
from airside.plans import bronze, cleaning, silver
from airside.plans.silver import CleaningResult
from airside.sources import csv
from airside.sources.tables import read_bucket
from tests.support import (
    collect_multiset,
    parse_date,
    make_flight,
    make_flights_df,
    make_poll,
    make_polls_df,
    make_record,
    collect_rows,
    count_rows_per_file,
    stop_before_commit,
    parse_utc,
)

EARLY = "2024-03-05T10:05:00Z"
LATE = "2024-03-05T10:30:00Z"


def test_build_silver_cleans_raw_files_and_accounts_for_all_records(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    (bronze_dir / "2024").mkdir(parents=True)
    contents = {
        "2024/a.json": [
            make_record(dep_actual=LATE, dep_gate="old"),
            make_record(flight_iata=None),
        ],
        "2024/b.json": [
            make_record(dep_actual=LATE),
            make_record(dep_actual=LATE, dep_gate=" new\xa0"),
        ],
        "c.json": make_record(
            dep_actual=None, dep_scheduled="2024-03-05 05:00:00-05:00"
        ),
        "d.json": make_record(flight_iata=" ", dep_delay=12.9, arr_gate="None"),
        "ignored.JSON": make_record(flight_iata="KT2"),
    }
    for name, content in contents.items():
        (bronze_dir / name).write_text(json.dumps(content))
    (bronze_dir / "cut.json").write_text(
        json.dumps([make_record(flight_iata="KT3")] * 2)[:-9]
    )
    (bronze_dir / "empty.json").touch()

    silver_path, quarantine_path, export_path = (
        str(tmp_path / name) for name in ("silver", "bad", "silver.csv")
    )
    silver.write_silver(
        make_flights_df(spark, [make_flight(flight_date=parse_date("1999-01-01"))]),
        silver_path,
    )
    result = silver.build_silver(
        spark, str(bronze_dir), silver_path, quarantine_path, export_path
    )

    assert result == CleaningResult(
        malformed_files=2, loaded=6, dropped=1, duplicates_removed=3, kept=2
    )
    assert sorted(collect_rows(spark.read.parquet(quarantine_path))) == [
        ("cut.json",),
        ("empty.json",),
    ]
    flights_df = silver.read_silver(spark, silver_path)
    actual = collect_multiset(
        flights_df, "flight_iata", "dep_gate", "dep_delay", "arr_gate"
    )
    assert actual == Counter([("KT1", "new", 0, None), ("", None, 12, None)])
    assert collect_multiset(
        csv.read_csv(spark, export_path, SILVER_SCHEMA)
    ) == collect_multiset(flights_df)
    assert collect_multiset(silver.read_silver(spark, export_path)) == collect_multiset(
        flights_df
    )


def test_read_silver_accepts_single_pandas_csv_file(spark, tmp_path):
    rows = [
        make_flight(dep_gate='a "b",\nc', flight_number="0042"),
        make_flight(flight_date=None),
    ]
    flights_df = make_flights_df(spark, rows)
    flights_df.toArrow().to_pandas().to_csv(tmp_path / "flights.csv", index=False)
    assert collect_multiset(
        silver.read_silver(spark, f"{tmp_path}/flights.csv")
    ) == collect_multiset(flights_df)


def test_audit_quarantines_malformed_files(spark, odd_dir, tmp_path):
    audit_df = bronze.write_file_audit(read_bucket(spark, odd_dir), str(tmp_path))
    malformed = collect_multiset(audit_df.where("state = 'malformed'"), "name")
    assert (
        malformed
        and collect_multiset(spark.read.parquet(str(tmp_path / "quarantine")))
        == malformed
    )


def test_dropped_polls_are_quarantined_unmodified(spark, tmp_path):
    invalid_polls = [
        make_poll(1, arr_iata=None, dep_gate=" A1"),
        make_poll(2) | {"flight": None},
    ]
    polls_df = make_polls_df(
        spark, [*invalid_polls, make_poll(3), make_poll(4, dep_iata=" ")]
    )
    quarantined_df = cleaning.quarantine_dropped_polls(
        polls_df, str(tmp_path / "dropped")
    )
    assert (
        quarantined_df.orderBy("poll_id").collect()
        == make_polls_df(spark, invalid_polls).collect()
    )


def test_typed_and_text_deduplication_differ_on_missing_departure_time(spark):
    polls_df = make_polls_df(
        spark,
        [make_poll(1, dep_actual=LATE), make_poll(2, dep_actual=EARLY), make_poll(3)],
    )
    assert collect_rows(cleaning.dedupe_polls(polls_df), "poll_id", "polls") == [(1, 3)]
    assert collect_rows(
        cleaning.dedupe_polls_as_text(polls_df), "poll_id", "lost_actual"
    ) == [(3, True)]


class TestUpsert:
    STORED = [
        make_flight(flight_iata="REPLACED", dep_actual=parse_utc("2024-03-05T10:05")),
        make_flight(flight_iata="REPLACED"),
        make_flight(flight_iata="LEFT LATER", dep_actual=parse_utc("2024-03-05T11:00")),
        make_flight(flight_iata="NO TIME", dep_scheduled=None),
        *[make_flight(flight_iata="COPIED", flight_date=None)] * 2,
    ]
    POLLS = [
        make_poll(1, flight_iata="REPLACED", dep_actual=EARLY, flight_status="new"),
        make_poll(2, flight_iata="REPLACED", flight_status="lost its time"),
        make_poll(3, flight_iata="LEFT LATER", dep_actual=LATE, flight_status="new"),
        make_poll(4, flight_iata=" NO TIME", dep_scheduled="TBD", flight_status="new"),
        make_poll(
            5, flight_iata="FRESH", flight_date="2024-04-01", flight_status="new"
        ),
        make_poll(6, flight_iata="nan"),
    ]
    MERGED = Counter(
        [
            ("REPLACED", "new"),
            ("LEFT LATER", "landed"),
            ("NO TIME", "new"),
            ("FRESH", "new"),
        ]
        + [("COPIED", "landed")] * 2
    )

    @pytest.fixture
    def merge(self, spark, tmp_path):
        silver_path = str(tmp_path / "silver")
        silver.write_silver(make_flights_df(spark, self.STORED), silver_path)

        def run_upsert():
            result = silver.upsert_polls(
                make_polls_df(spark, self.POLLS), silver_path, f"{tmp_path}/log"
            )
            return result, collect_multiset(
                silver.read_silver(spark, silver_path), "flight_iata", "flight_status"
            )

        return run_upsert

    def test_upsert_is_idempotent(self, merge):
        result, merged = merge()
        assert (result.inserted, result.updated, result.rejected) == (1, 2, 1)
        assert merged == self.MERGED
        assert merge()[1] == self.MERGED

    def test_restart_does_not_lose_or_duplicate_rows(self, spark, merge, tmp_path):
        with stop_before_commit():
            merge()
        after_failure_df = silver.read_silver(spark, f"{tmp_path}/silver")
        assert collect_multiset(after_failure_df) == collect_multiset(
            make_flights_df(spark, self.STORED)
        )
        assert merge()[1] == self.MERGED

    def test_single_poll_rewrites_only_affected_date_once(self, spark, tmp_path):
        silver_path = str(tmp_path / "silver")
        march_dates = [parse_date(f"2024-03-{day:02}") for day in range(1, 32)]
        rows = [
            make_flight(flight_date=date, flight_iata=f"KT{n}")
            for date in march_dates
            for n in range(10)
        ]
        silver.write_silver(make_flights_df(spark, rows), silver_path)
        before = count_rows_per_file(silver_path)
        silver.upsert_polls(
            make_polls_df(spark, [make_poll(1)]), silver_path, f"{tmp_path}/log"
        )
        assert (
            before <= count_rows_per_file(silver_path)
            and (count_rows_per_file(silver_path) - before).total() == 10
        )
        statuses = collect_multiset(
            silver.read_silver(spark, silver_path), "flight_status"
        )
        assert statuses == {("landed",): 309, ("scheduled",): 1}
