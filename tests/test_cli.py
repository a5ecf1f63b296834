"""End-to-end CLI tests that run every job on synthetic feed files."""

import json

import pyarrow.parquet as pq
import pytest

from airside import cli
from airside.model import POLLS
from airside.sources import csv
from airside.streaming import ingest, upserts
from tests.support import to_arrow_table, make_poll, make_record, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed/2024").mkdir(parents=True)
    records = [make_record(), make_record(flight_iata="KT2", flight_status="cancelled")]
    (tmp_path / "feed/2024/a.json").write_text(json.dumps(records))
    (tmp_path / "feed/empty.json").touch()
    (tmp_path / "polls").mkdir()
    pq.write_table(
        to_arrow_table([make_poll(1, flight_iata="KT3")], POLLS),
        tmp_path / "polls/1.parquet",
    )


def test_individual_jobs_run_from_feed_to_report(spark, run, feed, tmp_path, capsys):
    assert run("land --source @feed --bronze @bronze --journal @journal --dry-run") == 0
    assert not (tmp_path / "bronze").exists()
    for command in (
        "land --source @feed --bronze @bronze --journal @journal",
        "clean --bronze @bronze --silver @silver --quarantine @bad --export @silver.csv",
        "star --silver @silver.csv --gold @gold",
        "publish --gold @gold --warehouse @warehouse",
        "upsert --polls @polls --silver @silver --changes @changes",
        "refresh --silver @silver --warehouse @warehouse --since 2024-03-01",
        "check --gold @warehouse",
        "export --gold @warehouse --output @csv",
        "report --input @csv --output @report --airports JFK",
        "charts --gold @csv --output @charts --months 3",
        "kpis --gold @warehouse --years 2024 --seasons Spring",
    ):
        assert run(command) == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/bad")) == [("empty.json",)]
    kpis_df = csv.read_csv(spark, f"{tmp_path}/report/kpi_summary.csv")
    assert collect_rows(kpis_df) == [("3", "1", "33.33", "0.0")]
    assert "|chosen|3|1|" in capsys.readouterr().out.replace(" ", "")


def test_run_command_builds_all_layers(spark, run, feed, tmp_path):
    assert run("run --source @feed --lake @lake") == 0
    assert spark.read.parquet(f"{tmp_path}/lake/warehouse/fact_flights").count() == 2


def test_update_command_reads_live_source(run, feed, capsys):
    assert run("update --source @feed --lake @lake") == 0
    assert "|2024-03-05|2|2|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_incremental_jobs_process_available_data_and_exit(spark, run, feed, tmp_path):
    assert run("ingest --landing @feed --output @bronze") == 0
    assert ingest.read_records(spark, f"{tmp_path}/bronze").count() == 2
    assert run("follow silver --table @polls --output @live") == 0
    assert collect_rows(
        upserts.read_silver(spark, f"{tmp_path}/live"), "flight_iata"
    ) == [("KT3",)]


def test_jobs_refuse_to_overwrite_their_input(spark, run, feed, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/gold/dim_date")
    paths_before = set(tmp_path.rglob("*"))
    for command in (
        "clean --bronze @feed/2024 --silver @silver --quarantine @feed",
        "upsert --polls @polls --silver @gold/silver --changes @gold",
        "publish --gold @gold --warehouse @gold/",
        "repair --gold @gold --output @gold",
        "query kpi_summary --data @gold --output @gold",
        "report --input @gold/dim_date --output @gold",
    ):
        with pytest.raises(ValueError, match="must not be or hold"):
            run(command)
    assert set(tmp_path.rglob("*")) == paths_before


def test_check_command_fails_on_invalid_star_schema(run, odd_dir, capsys):
    assert run(f"check --gold {odd_dir}") == 1
    assert "dangling_rows" in capsys.readouterr().out


def test_query_command_writes_full_result_and_rejects_unknown_query(
    spark, run, odd_dir, tmp_path
):
    assert run(f"query busiest_weekdays --data {odd_dir} --output @days") == 0
    assert spark.read.parquet(f"{tmp_path}/days").count() == 28
    with pytest.raises(SystemExit):
        run(f"query nonesuch --data {odd_dir}")
