"""Tests that landing copies new objects once and reports accurate outcomes, using synthetic data."""

import logging

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from airside.model import BUCKET_OBJECTS_SCHEMA, LANDED_BLOBS_SCHEMA
from airside.plans import bronze, landing
from airside.plans.landing import Scope
from airside.sources import files
from airside.sources.bucket import read_source
from tests.support import make_df, collect_rows

PREFIX = "feeds/flights"
OBJECTS = {
    "feeds/flights/a.json": (200, '{"é": 1}\r\n'),
    "feeds/flights/b/empty.json": (200, ""),
    "feeds/flights/c.json": (404, None),
    "feeds/flights/d.json": (None, "timed out"),
    "feeds/flights/folder/": (200, ""),
    "other/e.json": (200, "{}"),
}


def make_bucket_df(spark, objects=OBJECTS):
    rows = [
        {"name": name, "http_status": status, "content": content, "size_bytes": 3}
        for name, (status, content) in objects.items()
    ]
    return make_df(spark, rows, BUCKET_OBJECTS_SCHEMA).coalesce(1)


@pytest.fixture
def land(spark, tmp_path):
    def run_landing(objects=OBJECTS, scope=Scope(PREFIX), **options):
        selected_df = landing.select_source_objects(
            make_bucket_df(spark, objects), scope
        )
        return landing.land(
            selected_df, str(tmp_path / "bronze"), str(tmp_path / "log"), **options
        )

    return run_landing


def test_rerun_skips_existing_files(land, tmp_path):
    first_run = land()
    assert first_run.counts == {"ok": 2, "skip-exists": 0, "missing": 1, "error": 1}
    assert (first_run.landed_files, first_run.landed_bytes) == (2, 11)
    assert (tmp_path / "bronze/a.json").read_bytes() == '{"é": 1}\r\n'.encode()
    assert land().counts == {"ok": 0, "skip-exists": 2, "missing": 1, "error": 1}


def test_resumes_after_limited_run_without_recopying(land):
    assert collect_rows(land(scope=Scope(PREFIX, limit=1)).outcomes) == [
        ("feeds/flights/a.json", "a.json", "ok", 11, None)
    ]
    statuses = dict(collect_rows(land().outcomes, "blob_name", "status"))
    assert (statuses["a.json"], statuses["b/empty.json"]) == ("skip-exists", "ok")


def test_existing_file_is_replaced_only_with_overwrite(land, tmp_path):
    scope = Scope(PREFIX, target_prefix="in/")
    landed_path = tmp_path / "bronze/in/a.json"
    land({"feeds/flights/a.json": (200, "old")}, scope)
    land({"feeds/flights/a.json": (200, "new")}, scope)
    assert landed_path.read_text() == "old"
    land({"feeds/flights/a.json": (200, "new")}, scope, overwrite=True)
    assert landed_path.read_text() == "new"


def test_write_failure_does_not_block_other_files(land):
    overlong_name = "x" * 300
    result = land(
        {f"feeds/flights/{name}": (200, "{}") for name in (overlong_name, "fine.json")}
    )
    assert dict(collect_rows(result.outcomes, "blob_name", "status")) == {
        overlong_name: "error",
        "fine.json": "ok",
    }
    assert result.landed_files == 1


def test_rejects_invalid_paths_and_deduplicates_colliding_names(spark, land, tmp_path):
    expected = {
        "///twin": ("missing", "source: not found"),
        "//twin": ("ok", None),
        "/twin": ("skip-exists", None),
        "/2024": ("error", "name: a folder of other files"),
        "/2024/a.json": ("ok", None),
        "/old": ("error", "name: a folder of other files"),
        "/old/file/a.json": ("error", "name: below a landed file"),
        **dict.fromkeys(
            ["", "/a//b", "/../a", "/nul\0"], ("error", "name: not a valid path")
        ),
    }
    objects = {
        PREFIX + name: (404 if name == "///twin" else 200, name) for name in expected
    }
    existing_df = make_df(
        spark, [{"name": "old/file", "size_bytes": 1}], LANDED_BLOBS_SCHEMA
    )
    result = land(objects, landed_before=existing_df)
    outcomes = collect_rows(result.outcomes, "name", "status", "cause")
    assert {row[0].removeprefix(PREFIX): row[1:] for row in outcomes} == expected
    assert (
        tmp_path / "bronze/twin"
    ).read_text() == "//twin" and not result.failed_writes


def test_raw_files_with_edge_case_names_are_readable(spark, tmp_path):
    names = [
        "feed/2024/a.json",
        "feed/2024/a.json/b.json",
        "feed//../" + "é" * 200 + ".json",
    ]
    objects_df = make_bucket_df(
        spark, dict.fromkeys([*names, "feed/2024"], (200, "{}"))
    )
    landing.unpack(objects_df, f"{tmp_path}/unpacked")
    landing.land_raw_files(objects_df, "feed", f"{tmp_path}/landed", f"{tmp_path}/log")
    for raw_dir in (f"{tmp_path}/unpacked", f"{tmp_path}/landed"):
        parsed_df = bronze.parse_files(
            bronze.list_raw_files(spark, raw_dir), raw_dir, f"{raw_dir}-table"
        )
        assert dict(collect_rows(parsed_df, "file_name", "state")) == dict.fromkeys(
            names, "object"
        )


def test_task_retried_after_write_reports_files_as_copied(land, monkeypatch):
    original_copy_files = files.copy_files

    def fail_first_attempt(batches):
        completed_batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        yield from completed_batches

    def copy_then_fail(*args):
        written_df = original_copy_files(*args)
        return written_df.mapInArrow(fail_first_attempt, written_df.schema)

    monkeypatch.setattr(files, "copy_files", copy_then_fail)
    result = land()
    assert (result.counts["ok"], result.counts["skip-exists"], result.landed_files) == (
        2,
        0,
        2,
    )


@pytest.mark.parametrize("count", [100, 1000])
def test_worker_batch_size_is_bounded_regardless_of_listed_sizes(
    spark, tmp_path, monkeypatch, count
):
    original_copy_batches = files._copy_batches
    chunk_bytes = 40_000

    def copy_with_size_check(uri, batches):
        for batch in batches:
            assert batch["content"].nbytes < 2 * chunk_bytes
            yield from original_copy_batches(uri, [batch])

    monkeypatch.setattr(files, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(files, "_copy_batches", copy_with_size_check)
    contents = {f"{i}.json": f"{i:1000}" for i in range(count)}
    objects_df = make_bucket_df(
        spark, {name: (200, content) for name, content in contents.items()}
    )
    landing.unpack(objects_df, str(tmp_path))
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == contents


def test_dry_run_previews_first_objects(spark, caplog):
    objects = {f"feeds/flights/{i:02}.json": (200, "{}") for i in range(25)}
    with caplog.at_level(logging.INFO, landing.log.name):
        totals_df = landing.dry_run(
            landing.select_source_objects(make_bucket_df(spark, objects), Scope(PREFIX))
        )
    assert collect_rows(totals_df, "object_count", "total_bytes") == [(25, 75)]
    assert len(caplog.messages) == 20
    assert (
        caplog.messages[-1] == "would copy feeds/flights/19.json to 19.json (3 bytes)"
    )


class TestLiveSource:
    NOT_TEXT = b"\x1f\x8b\xff\x00"

    @pytest.fixture
    def source(self, spark, tmp_path):
        (tmp_path / "feed").mkdir()
        for name in ("10:00.json.gz", "vanished.json", "unreadable.json"):
            (tmp_path / "feed" / name).write_bytes(self.NOT_TEXT)
        return read_source(spark, str(tmp_path / "feed"))

    def test_existing_objects_are_filtered_out_before_copy(
        self, spark, source, tmp_path, monkeypatch
    ):
        existing_df = spark.range(100_000).selectExpr(
            "id || '.json' AS name", "1L AS size_bytes"
        )
        listing_df = existing_df.withColumn("origin", F.lit("nowhere")).union(source)
        original_copy_files = files.copy_files
        copy_inputs = []
        monkeypatch.setattr(
            files,
            "copy_files",
            lambda df, target: copy_inputs.append(df)
            or original_copy_files(df, target),
        )
        objects_df = landing.select_source_objects(listing_df)
        result = landing.land(
            objects_df, f"{tmp_path}/raw", f"{tmp_path}/log", landed_before=existing_df
        )
        assert (
            copy_inputs[0].count(),
            result.counts["ok"],
            result.counts["skip-exists"],
        ) == (3, 3, 100_000)

    def test_large_object_is_copied_in_chunks(self, source, tmp_path, monkeypatch):
        monkeypatch.setattr(files, "CHUNK_BYTES", 1)
        landing.land(
            landing.select_source_objects(source), f"{tmp_path}/raw", f"{tmp_path}/log"
        )
        assert [file.read_bytes() for file in (tmp_path / "raw").iterdir()] == [
            self.NOT_TEXT
        ] * 3

    def test_read_failures_after_listing_do_not_block_other_objects(
        self, source, tmp_path
    ):
        for name in ("vanished.json", "unreadable.json"):
            (tmp_path / "feed" / name).unlink()
        (tmp_path / "feed/unreadable.json").mkdir()
        objects_df = landing.select_source_objects(source)
        target_dir = tmp_path / "bronze"
        first_run, second_run = (
            landing.land(objects_df, str(target_dir), f"{tmp_path}/log")
            for _ in range(2)
        )
        assert first_run.counts == {"ok": 1, "skip-exists": 0, "missing": 1, "error": 1}
        assert second_run.counts == {
            "ok": 0,
            "skip-exists": 1,
            "missing": 1,
            "error": 1,
        }
        assert [file.read_bytes() for file in target_dir.iterdir()] == [self.NOT_TEXT]

    def test_rerun_skips_all_landed_objects(self, source, tmp_path):
        objects_df = landing.select_source_objects(source)
        for status in ("ok", "skip-exists"):
            assert (
                landing.land(objects_df, f"{tmp_path}/raw", f"{tmp_path}/log").counts[
                    status
                ]
                == 3
            )
