"""Test the physical plan properties that affect job performance on a cluster."""

import re

import pytest

from airside.catalog import QUERIES
from airside.operators.sizing import BROADCAST_CONFIG_KEY, fits_broadcast
from airside.sources import files
from tests.support import get_executed_plan


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)", plan)[1]))


@pytest.fixture
def plan(spark, sample, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_executed_plan(QUERIES[name](spark, sample("sf0.001")))


def test_mart_prunes_columns_and_pushes_down_filters(plan):
    mart_plan = plan("kpi_by_airport")
    assert get_scanned_columns(mart_plan) == {"dep_iata", "dep_delay", "flight_status"}
    assert "In(dep_iata, [ISP,JFK,LGA])" in mart_plan
    assert mart_plan.count("Exchange") == 1


def test_deduplication_prunes_nested_fields_and_preaggregates_before_single_shuffle(
    plan,
):
    dedupe_plan = plan("dedupe_flights")
    assert not get_scanned_columns(dedupe_plan) & {
        "airline",
        "aircraft",
        "gate",
        "delay",
    }
    assert dedupe_plan.count("Exchange") == 1 and "partial_max_by" in dedupe_plan


@pytest.mark.parametrize(
    "name",
    ["standardize_polls", "analysis_view", "star_denormalize", "arrival_delay_repair"],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search(r"Exchange (hash|range|Single|RoundRobin)|Python", plan(name))


@pytest.mark.parametrize("name", ["activity_cube", "null_profile", "peak_periods"])
def test_multiple_aggregations_use_single_scan(plan, name):
    assert plan(name).count("FileScan") == 1


def test_broadcast_check_uses_actual_file_listing_size(spark, setting, tmp_path):
    for i in range(300):
        (tmp_path / f"{i}.json").touch()
    setting(BROADCAST_CONFIG_KEY, "200")
    assert not fits_broadcast(files.list_files(spark, str(tmp_path)))


def test_salted_lookups_preserve_fact_column_pruning(plan, setting):
    setting(BROADCAST_CONFIG_KEY, "0")
    [scan] = re.findall(".*gold_flights.*", plan("dashboard_filtered_kpis"))
    join_keys = {"date_id", "airline_id", "aircraft_id", "departure_airport_id"}
    assert get_scanned_columns(scan) == {*join_keys, "flight_status"}
