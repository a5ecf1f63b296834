"""Tests for file I/O, CSV, partitioned tables and shared storage. All test data is synthetic."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from airside.model import DATE, INT, LONG, SILVER_SCHEMA, TEXT, columns
from airside.operators.sizing import BROADCAST_CONFIG_KEY
from airside.sources import csv, files, storage
from airside.sources.dated import (
    DAY_COLUMN,
    MONTH_COLUMN,
    DatePartitionedTable,
    collect_partition_days,
    with_partition_day,
)
from airside.sources.star import read_star
from airside.sources.tables import read_stored_table
from tests.support import (
    collect_multiset,
    parse_date,
    make_flight,
    make_flights_df,
    make_df,
    get_executed_plan,
    collect_rows,
    count_rows_per_file,
    stop_before_commit,
    parse_utc,
)

FILE_NAMES = [
    "a/b/c/d/e.json",
    "a/é (1).json",
    "../out.json",
    "_a/.b.json",
    "x//10:00.json",
]
FILE_NAMES += ["%2E%25%20.json", "[*]?#+{}.json.gz", "line\nbreak.json"]
FILE_NAMES += [
    "a.json",
    "a.json/b.json",
    "nul\0.json",
    "é_." * 200 + "json",
    "%2B/%2B.json",
]
EVENTS_SCHEMA = columns(date=DATE, value=INT)


def write(spark, folder, contents):
    rows = [
        {"name": name, "blob_name": name, "content": text}
        for name, text in contents.items()
    ]
    files_df = make_df(
        spark, rows, columns(name=TEXT, blob_name=TEXT, size_bytes=LONG, content=TEXT)
    )
    return dict(collect_rows(files.copy_files(files_df, str(folder)), "name", "cause"))


def test_special_file_names_round_trip_within_target_folder(spark, tmp_path):
    folder = tmp_path / "raw é %41"
    contents = {name: f"é of {name}" for name in FILE_NAMES}
    assert write(spark, folder, contents) == dict.fromkeys(contents)
    assert list(tmp_path.iterdir()) == [folder]
    assert (folder / "a/é (1).json").read_text() == contents["a/é (1).json"]
    paths = files.list_paths(spark, str(folder))
    assert dict(collect_rows(files.with_content(paths, str(folder)))) == contents
    sizes = {name: len(content.encode()) for name, content in contents.items()}
    for budget in (1, 1000):
        listing = files.list_files(spark, str(folder), budget)
        assert collect_multiset(listing, "name", "size_bytes") == Counter(sizes.items())


def test_small_files_are_read_in_bounded_batches(tmp_path):
    contents = {f"{number}.json": b"{}" * (number % 3) for number in range(1000)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    listing = pa.record_batch(
        {"name": [*contents], "size_bytes": [*map(len, contents.values())]}
    )
    batches = list(files._read_batches(tmp_path.as_uri(), iter([listing])))
    assert max(batch.num_rows for batch in batches) < len(contents) / 4
    assert collect_rows(pa.Table.from_batches(batches)) == list(contents.items())


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NA",
        "0042",
        '"',
        '""',
        "\\",
        'a\\"b',
        ",",
        "\r",
        "\n",
        "a\r\nb",
        "\0",
    ]
    texts += ["﻿", "#", "null", "é𝒵" * 50_000]
    rows = [make_flight(flight_status=text, arr_baggage=text) for text in texts]
    rows += [
        make_flight(
            flight_date=parse_date("0001-01-01"),
            dep_actual=parse_utc("1582-10-10T00:00:00.000001"),
        )
    ]
    flights = make_flights_df(spark, rows * 2)
    for _ in range(2):
        csv.write_csv(flights, str(tmp_path / "export"))
    assert collect_multiset(
        csv.read_csv(spark, str(tmp_path / "export"), SILVER_SCHEMA)
    ) == collect_multiset(flights)


@pytest.mark.parametrize(
    "count, tasks, per_file", [(0, 1, 1), (200, 4, 7), (1010, 1, 1)]
)
def test_write_large_csv_concatenates_part_files_in_order(
    spark, tmp_path, monkeypatch, count, tasks, per_file
):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", per_file)
    df = spark.range(0, count, 1, tasks).selectExpr("id", """'é "a",\nb' AS text""")
    csv.write_large_csv(df, f"{tmp_path}/big.csv")
    records = "".join(f'{number},"é ""a"",\nb"\n' for number in range(count))
    assert (tmp_path / "big.csv").read_bytes() == f"id,text\n{records}".encode()


def test_large_csv_part_files_are_smaller_than_final_file(spark, tmp_path, monkeypatch):
    concatenate, part_sizes = storage.concatenate, []

    def measure_and_concatenate(session, parts, path):
        part_sizes.extend(storage.get_file_size(session, part) for part in parts)
        concatenate(session, parts, path)

    monkeypatch.setattr(storage, "concatenate", measure_and_concatenate)
    flights = make_flights_df(
        spark, [make_flight(dep_delay=minutes) for minutes in range(5000)]
    )
    csv.write_large_csv(flights, f"{tmp_path}/big.csv")
    assert 0 < sum(part_sizes) < (tmp_path / "big.csv").stat().st_size / 2
    assert collect_multiset(
        csv.read_csv(spark, f"{tmp_path}/big.csv", SILVER_SCHEMA)
    ) == collect_multiset(flights)


def test_write_large_csv_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "big.csv").write_text("older")
    with pytest.raises(FileExistsError):
        csv.write_large_csv(spark.range(3), f"{tmp_path}/big.csv")
    assert (tmp_path / "big.csv").read_text() == "older"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_large_csv_preserves_order_across_splits(
    spark, tmp_path, setting, line_end
):
    texts = [
        "NA",
        " 0042 ",
        'a "b",\nc',
        "\n\n",
        '"\r\n"',
        "x\r",
        "long\n" * 300,
        "é",
        None,
    ] * 30
    quoted = ['"{}"'.format(text.replace('"', '""')) if text else "" for text in texts]
    lines = [
        "number,text",
        *(f"{position},{field}" for position, field in enumerate(quoted, 1)),
        "",
        "",
    ]
    (tmp_path / "big.csv").write_bytes(line_end.join(lines).encode())
    setting("spark.sql.files.maxPartitionBytes", "1000")
    records = csv.read_large_csv(
        spark, f"{tmp_path}/big.csv", columns(number=INT, text=TEXT), "at"
    )
    assert sorted(collect_rows(records)) == [
        (position, position, text) for position, text in enumerate(texts, 1)
    ]
    with pytest.raises(ValueError, match="has the columns"):
        csv.read_large_csv(spark, f"{tmp_path}/big.csv", EVENTS_SCHEMA, "at")


def test_read_large_csv_shuffles_only_to_reassemble_multiline_records(spark, tmp_path):
    (tmp_path / "big.csv").write_text('number,text\n1,one\n2,"two\nlines"\n3,one\n')
    records = csv.read_large_csv(
        spark, f"{tmp_path}/big.csv", columns(number=INT, text=TEXT), "at"
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(records)
    ) == ["record"]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_csv_records_keep_their_positions_across_blocks_and_splits(
    spark, tmp_path, setting, monkeypatch, broadcast_bytes
):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices('ab",\n\r', k=rng.choice([1, 2, 40]))) for _ in range(300)
    ]
    content = "number,text"
    for number, text in enumerate(texts, 1):
        content += rng.choice(["\n", "\r\n", "\n", "\n\n\r\n"])
        content += '{},"{}"'.format(number, text.replace('"', '""'))
    (tmp_path / "big.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv, "LINES_PER_BLOCK", 5)
    setting("spark.sql.files.maxPartitionBytes", "300")
    setting("spark.sql.files.maxPartitionNum", "4")
    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    records = csv.read_large_csv(
        spark, f"{tmp_path}/big.csv", columns(number=INT, text=TEXT), "at"
    )
    assert sorted(collect_rows(records)) == [
        (position, position, text) for position, text in enumerate(texts, 1)
    ]


def test_split_csv_read_matches_whole_file_read(spark, tmp_path, setting):
    csv_path = tmp_path / "big.csv"
    csv_path.write_text(
        '"a,b",position,x.y\n' + '1,"two\nlines",""\n2,," ""quoted"" "\n' * 40
    )
    unsplit_df = csv.read_csv(spark, str(csv_path))
    setting("spark.sql.files.maxPartitionBytes", "200")
    split_df = csv.read_csv(spark, str(csv_path))
    assert "from_csv" in split_df._jdf.queryExecution().executedPlan().toString()
    assert split_df.columns == unsplit_df.columns == ["a,b", "position", "x.y"]
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect())


def test_split_read_fails_on_unmatched_quote_instead_of_dropping_rows(
    spark, tmp_path, setting
):
    (tmp_path / "big.csv").write_text('gate,note\nA1,5" step\n' + "B2,none\n" * 50)
    setting("spark.sql.files.maxPartitionBytes", "200")
    with pytest.raises(Exception, match="MALFORMED"):
        csv.read_csv(spark, f"{tmp_path}/big.csv").select("gate").collect()


@pytest.mark.parametrize(
    "content", ["value,date\n1,2024-01-01\n", "date,value\n2024-01-01,x\n"]
)
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "events.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv.read_csv(spark, str(tmp_path / "events.csv"), EVENTS_SCHEMA).collect()


def make_events_df(table, *rows):
    records = [
        {"date": date and parse_date(date), "value": value} for date, value in rows
    ]
    return with_partition_day(make_df(table.spark, records, EVENTS_SCHEMA), "date")


def merge(table, *rows):
    updates = make_events_df(table, *rows)
    table.merge(updates, collect_partition_days(updates), DataFrame.distinct)


def read_sorted_values(table):
    return sorted(value for (value,) in collect_rows(table.read(), "value"))


def test_merge_writes_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "events"), EVENTS_SCHEMA)
    table.overwrite(
        make_events_df(table, ("2024-02-04", 1), ("2024-02-05", 2), (None, 3))
    )
    for _ in range(2):
        before = count_rows_per_file(tmp_path)
        merge(table, ("2024-02-05", 2), ("2024-02-06", 4), ("2024-03-01", 5))
        assert read_sorted_values(table) == [1, 2, 3, 4, 5]
        assert (
            before <= count_rows_per_file(tmp_path)
            and (count_rows_per_file(tmp_path) - before).total() == 3
        )


def test_reads_latest_partition_versions_until_table_is_overwritten(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "events"), EVENTS_SCHEMA)
    merge(table, ("2024-01-05", 1), ("2024-01-06", 2), ("2024-01-07", 3), (None, 4))
    table.replace_days(
        make_events_df(table, ("2024-01-06", 5)), ["2024-01-06", "2024-01-07"]
    )
    assert read_sorted_values(table) == [1, 4, 5]
    assert collect_rows(
        table.read(["2024-01-06", "2024-01-07", "1999-01-01"]), "value"
    ) == [(5,)]
    assert collect_multiset(read_stored_table(spark, table.path)) == collect_multiset(
        table.read().drop(DAY_COLUMN)
    )
    table.overwrite(make_events_df(table, ("2024-01-07", 6)))
    assert (
        read_sorted_values(table) == [6] and count_rows_per_file(tmp_path).total() == 1
    )


def test_read_after_interrupted_write_returns_previous_snapshot_or_fails(
    spark, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path / "events"), EVENTS_SCHEMA)
    table.overwrite(make_events_df(table, ("2024-01-05", 1), ("2024-02-05", 2)))
    with stop_before_commit():
        merge(table, ("2024-01-05", 3))
    assert read_sorted_values(table) == [1, 2]
    merge(table, ("2024-01-07", 4))
    assert read_sorted_values(table) == [1, 2, 4]
    with stop_before_commit():
        table.overwrite(make_events_df(table, ("2024-01-05", 5)))
    with pytest.raises(ValueError, match="unfinished"):
        read_stored_table(spark, table.path, EVENTS_SCHEMA)


def test_merge_rejects_table_not_partitioned_by_day(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "events"), EVENTS_SCHEMA)
    make_events_df(table, ("2024-01-05", 1)).write.parquet(table.path)
    with pytest.raises(ValueError, match="not stored by day"):
        merge(table, ("2024-01-05", 1))


def test_empty_table_preserves_columns(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "events"), EVENTS_SCHEMA)
    table.overwrite(make_events_df(table))
    assert spark.read.parquet(table.path).columns == [
        "date",
        "value",
        DAY_COLUMN,
        MONTH_COLUMN,
    ]


def test_temporary_tables_use_configured_checkpoint_folder(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    with storage.working_folder(spark, "test") as folder:
        assert checkpoint_dir in folder
        storage.stored(spark.range(3), folder)
    assert not storage.exists(spark, folder)


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_star_fails_on_missing_table(spark, tmp_path):
    Path(tmp_path / "Fact Flights").mkdir()
    with pytest.raises(FileNotFoundError, match="lacks dim_date"):
        read_star(spark, str(tmp_path))
