"""Tests that incremental jobs match their batch SQL regardless of input order, batching or restarts."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest

from airside.sources.dated import DatePartitionedTable
from airside.sources.tables import SCHEMAS, get_table_path
from airside.streaming import (
    cancellations,
    duckdb_sql,
    ingest,
    runner,
    upserts,
    windows,
)
from tests.support import (
    to_arrow_table,
    assert_same_table,
    make_poll,
    make_record,
    collect_rows,
    run_sql,
)

JOBS = {
    "stream_silver_upsert": (
        "flight_polls",
        upserts.update_silver,
        upserts.read_silver,
    ),
    "stream_gold_refresh": (
        "flight_polls",
        upserts.update_monthly_kpis,
        upserts.read_monthly_kpis,
    ),
    "stream_sliding_activity": ("flight_polls", windows.update_load, windows.read_load),
    "stream_cancellation_tracking": (
        "flight_polls",
        cancellations.update_cancellations,
        cancellations.read_cancellations,
    ),
    "stream_departure_windows": (
        "flights_cleaned",
        windows.update_hourly_departures,
        windows.read_hourly_departures,
    ),
}


class StreamHarness:
    """Append Parquet files to a source table and run a streaming job over it."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.source = folder / "source"
        self.output = str(folder / "output")
        self.table, self.update, self.read = JOBS[name]
        self.source.mkdir()

    def deliver(self, batch):
        pq.write_table(
            batch, self.source / f"{len(list(self.source.iterdir()))}.parquet"
        )

    def deliver_polls(self, *polls):
        self.deliver(to_arrow_table(polls, SCHEMAS[self.table]))
        return self.run()

    def run(self):
        stream = runner.stream_table(self.spark, str(self.source), SCHEMAS[self.table])
        return self.update(stream, self.output)

    def result(self):
        return self.read(self.spark, self.output)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_sql_after_crash_recovery(
    spark, odd_dir, tmp_path, setting, monkeypatch, name
):
    setting(runner.BYTES_PER_BATCH_KEY, "1")
    harness = StreamHarness(spark, tmp_path, name)
    source_table = pq.read_table(get_table_path(odd_dir, harness.table))
    shuffled_indices = random.Random(1).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    harness.deliver(source_table.take(shuffled_indices[0::3]))
    harness.deliver(source_table.take(shuffled_indices[1::3]))
    harness.run()

    original_merge = DatePartitionedTable.merge
    original_conf = spark.conf.getAll

    def crash_after_merging(*args):
        assert spark.conf.getAll == original_conf
        original_merge(*args)
        raise InterruptedError("the batch is stored but not committed")

    harness.deliver(source_table.take(shuffled_indices[2::3]))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="not committed"
    ):
        patch.setattr(DatePartitionedTable, "merge", crash_after_merging)
        harness.run()
    harness.run()
    assert_same_table(
        harness.result(), run_sql(odd_dir, getattr(duckdb_sql, name.upper()))
    )


def test_rejected_polls_are_counted_across_runs(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_silver_upsert")
    assert (
        harness.deliver_polls(
            make_poll(1, flight_date="soon"), make_poll(2, dep_iata="None")
        )
        == 2
    )
    assert harness.deliver_polls(make_poll(3), make_poll(4, arr_iata=None)) == 3
    assert harness.run() == 3


def test_mart_retracts_flight_when_departure_airport_changes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_gold_refresh")
    harness.deliver_polls(make_poll(1, flight_status="cancelled"))
    assert collect_rows(harness.result(), "airport", "cancelled_flights") == [
        ("JFK", 1)
    ]
    harness.deliver_polls(make_poll(2, dep_iata="AAA"))
    assert harness.result().isEmpty()


def test_late_arriving_cancellation_does_not_override_newer_status(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_cancellation_tracking")
    harness.deliver_polls(make_poll(9, flight_status="Landed"))
    assert harness.result().isEmpty()
    harness.deliver_polls(make_poll(1, flight_status="cancelled"))
    actual = collect_rows(
        harness.result(), "first_cancelled_at", "latest_status", "still_cancelled"
    )
    assert actual == [(make_poll(1)["polled_at"], "landed", False)]


def test_raw_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    bronze_dir = str(tmp_path / "bronze")
    (landing_dir / "late").mkdir(parents=True)
    content = json.dumps([make_record(), make_record(dep_gate="B2")])
    (landing_dir / "a.json").write_text(content)
    # Intentionally malformed input: one truncated file and one empty file.
    (landing_dir / "cut.json").write_text(content[:-5])
    (landing_dir / "empty.json").touch()
    ingest.ingest_new_files(spark, str(landing_dir), bronze_dir)

    (landing_dir / "late/b.json").write_text(content)
    os.utime(landing_dir / "late/b.json", (86400, 86400))
    for _ in range(2):
        ingest.ingest_new_files(spark, str(landing_dir), bronze_dir)
    records = ingest.read_records(spark, bronze_dir).select(
        "file_name", "position", "departure.gate"
    )
    assert sorted(collect_rows(records)) == [
        ("a.json", 0, None),
        ("a.json", 1, "B2"),
        ("late/b.json", 0, None),
        ("late/b.json", 1, "B2"),
    ]
    quarantine = spark.read.parquet(f"{bronze_dir}/quarantine")
    assert sorted(collect_rows(quarantine)) == [("cut.json",), ("empty.json",)]
