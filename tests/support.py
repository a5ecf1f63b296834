"""Helpers for building small synthetic tables and comparing results regardless of row order."""

import datetime
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from airside.model import POLLS, RAW_PATHS, SILVER_SCHEMA
from airside.sources.dated import DatePartitionedTable
from airside.sources.tables import SCHEMAS, get_table_path


def parse_date(text):
    return datetime.date.fromisoformat(text)


def parse_utc(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_flight(**overrides):
    """Build a Silver flight row from default values and the given overrides."""
    defaults = {
        "flight_date": parse_date("2024-03-05"),
        "flight_status": "landed",
        "airline_name": "Kite Air",
        "airline_iata": "KT",
        "airline_icao": "KIT",
        "flight_iata": "KT1",
        "dep_iata": "JFK",
        "dep_icao": "KJFK",
        "dep_delay": 0,
        "dep_scheduled": parse_utc("2024-03-05T10:00"),
        "arr_iata": "AAA",
        "arr_delay": 0,
    }
    return defaults | overrides


def make_record(**overrides):
    """Build a nested feed record, with overrides keyed by flat column name."""
    defaults = {
        "flight_date": "2024-03-05",
        "flight_status": "scheduled",
        "flight_iata": "KT1",
        "dep_iata": "JFK",
        "dep_scheduled": "2024-03-05T10:00:00+00:00",
        "arr_iata": "AAA",
    }
    record = {}
    for name, value in (defaults | overrides).items():
        parent, _, leaf = RAW_PATHS[name].rpartition(".")
        (record.setdefault(parent, {}) if parent else record)[leaf] = value
    return record


def make_poll(poll_id, **overrides):
    polled_at = parse_utc("2024-03-05T00:00") + datetime.timedelta(minutes=poll_id)
    return {"poll_id": poll_id, "polled_at": polled_at, **make_record(**overrides)}


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_flights_df(spark, rows):
    return make_df(spark, rows, SILVER_SCHEMA)


def make_polls_df(spark, rows):
    return make_df(spark, rows, POLLS)


def write_tables(data_dir, rows_by_table):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            get_table_path(data_dir, name),
        )
    return str(data_dir)


@contextmanager
def stop_before_commit(path_ending=""):
    """Interrupt a load after its data files are written but before they are committed."""
    original_commit = DatePartitionedTable._commit

    def interrupt_commit(table, *manifest):
        if table.path.endswith(path_ending):
            raise InterruptedError
        original_commit(table, *manifest)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "_commit", interrupt_commit)
        yield


def count_rows_per_file(directory):
    """Return the row count of each Parquet file under a directory."""
    return Counter(
        {
            f: pq.read_metadata(f).num_rows
            for f in Path(directory).rglob("part-*.parquet")
        }
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def collect_multiset(result, *columns):
    return Counter(collect_rows(result, *columns))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def _row_sort_key(row):
    return [
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual, expected):
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *[sorted(collect_rows(t), key=_row_sort_key) for t in (actual, expected)]
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
