"""Silver layer: build the cleaned flights table, export it to CSV and upsert new polls."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.model import FLIGHT_KEY, SILVER_SCHEMA
from airside.operators.lookup import lookup_join
from airside.operators.parallel import run_concurrently
from airside.operators.sizing import repartition_if_small
from airside.plans import bronze as raw
from airside.plans import cleaning
from airside.sources import csv, storage
from airside.sources.dated import (
    DAY_COLUMN,
    UNDATED,
    DatePartitionedTable,
    collect_partition_days,
    is_in_days,
    month_of,
    with_partition_day,
)
from airside.sources.tables import read_stored_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """The number of malformed files and the record counts for each cleaning step."""

    malformed_files: int
    loaded: int
    dropped: int
    duplicates_removed: int
    kept: int


@dataclass(frozen=True)
class StagedPolls:
    """The latest poll per flight, the days covered, and the count rejected for a missing flight key."""

    flights: DataFrame
    days: list[str]
    rejected: int


@dataclass(frozen=True)
class UpsertResult:
    """Result of an upsert. ``changes`` holds the key, day and ``action`` of each flight written."""

    changes: DataFrame
    rewritten_days: list[str]
    new_days: list[str]
    inserted: int
    updated: int
    rejected: int


def get_silver_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the Silver table at ``path``, partitioned by flight date."""
    return DatePartitionedTable(spark, path, SILVER_SCHEMA)


def write_silver(flights: DataFrame, path: str) -> None:
    """Overwrite the Silver table with ``flights``."""
    get_silver_table(flights.sparkSession, path).overwrite(
        with_partition_day(flights, "flight_date")
    )


def read_silver(
    spark: SparkSession, path: str, since: datetime.date | None = None
) -> DataFrame:
    """Read Silver with its declared schema, pruning month partitions that end before ``since``.

    Jobs scan Silver several times, so a ``.csv`` export is parsed once into a temporary table.
    """
    if not csv.is_csv(path):
        first_month = month_of(since.isoformat()) if since else ""
        return read_stored_table(
            spark, path, SILVER_SCHEMA, lambda month: month >= first_month
        )
    if storage.is_folder(spark, path):
        return storage.materialize_temp_table(
            read_stored_table(spark, path, SILVER_SCHEMA), "silver"
        )
    records = csv.read_large_csv(spark, path, SILVER_SCHEMA, "position")
    return storage.materialize_temp_table(records.drop("position"), "silver")


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str,
    export_path: str | None = None,
) -> CleaningResult:
    """Build the Silver table, and optionally a CSV export, from raw files under ``bronze_path``.

    Malformed file names are written to ``quarantine_path``. The JSON is parsed once into a
    temporary table, from which the flights, malformed file names and counts are all derived.
    """
    for output_path in filter(None, (silver_path, quarantine_path, export_path)):
        storage.validate_no_overlap(spark, bronze_path, output_path)
    with storage.working_folder(spark, "records") as temp_path:
        parsed = raw.parse_files(
            raw.list_raw_files(spark, bronze_path), bronze_path, temp_path
        )
        flat_records = raw.flatten_records(parsed)
        _, malformed_file_count, (loaded_count, valid_count) = run_concurrently(
            spark,
            lambda: write_silver(
                cleaning.standardize(raw.deduplicate_raw_records(parsed)), silver_path
            ),
            lambda: raw.quarantine_malformed(parsed, quarantine_path).count(),
            lambda: flat_records.agg(
                F.count("*"), F.count_if(cleaning.has_required_fields())
            ).first(),
        )

    flights = read_silver(spark, silver_path)
    if export_path:
        csv.write_csv(flights, export_path)
    output_count = flights.count()
    result = CleaningResult(
        malformed_file_count,
        loaded_count,
        loaded_count - valid_count,
        valid_count - output_count,
        output_count,
    )
    if malformed_file_count:
        log.warning(
            "skipped %d malformed files, named in %s",
            malformed_file_count,
            quarantine_path,
        )
    log.info("built %s: %s", silver_path, result)
    return result


def stage_polls(flat_polls: DataFrame, table: DatePartitionedTable) -> StagedPolls:
    """Deduplicate and stage flattened polls for an upsert into ``table``, scanning them only once."""
    latest_polls = cleaning.select_latest_polls(repartition_if_small(flat_polls))
    latest_polls = storage.checkpoint_to_shared_folder(
        with_partition_day(latest_polls, "flight_date")
    )
    poll_counts_by_day = dict(
        latest_polls.groupBy(DAY_COLUMN).agg(F.sum("polls")).collect()
    )
    rejected_count = poll_counts_by_day.pop(UNDATED, 0)
    flights = latest_polls.dropna(subset="flight_date").select(*table.schema.names)
    return StagedPolls(flights, sorted(poll_counts_by_day), rejected_count)


def _select_polls_to_upsert(
    latest_polls: DataFrame, existing_flights: DataFrame
) -> DataFrame:
    """Return the polls to insert or update, skipping any whose stored row has a later departure."""
    existing_departures = existing_flights.groupBy(*FLIGHT_KEY).agg(
        F.max("dep_actual").alias("stored_actual")
    )
    existing_departures = existing_departures.withColumn(
        "is_stored", F.lit(True)
    ).alias("stored")
    join_condition = [
        F.col(f"poll.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in FLIGHT_KEY
    ]
    stored_actual = F.col("stored_actual")
    action = F.when(F.col("is_stored"), "updated").otherwise("inserted")
    return (
        latest_polls.alias("poll")
        .join(existing_departures, join_condition, "left")
        .filter(stored_actual.isNull() | (F.col("dep_actual") >= stored_actual))
        .select("poll.*", action.alias("action"))
    )


def upsert_polls(
    polls: DataFrame, silver_path: str, change_log_path: str
) -> UpsertResult:
    """Upsert raw polls into the Silver table and write the changes to ``change_log_path``.

    Only days with an inserted or updated flight are written. The upsert is idempotent: rerunning it
    with the same polls produces the same table, even after a partial failure.
    """
    spark = polls.sparkSession
    storage.validate_no_overlap(spark, silver_path, change_log_path)
    table = get_silver_table(spark, silver_path)
    staged = stage_polls(cleaning.flatten(polls, "poll_id"), table)
    candidate_days = table.may_hold(staged.days)
    needs_merge = is_in_days(DAY_COLUMN, candidate_days)
    accepted_polls = storage.checkpoint_to_shared_folder(
        _select_polls_to_upsert(
            staged.flights.filter(needs_merge), table.read(candidate_days)
        )
    )
    rewritten_days = collect_partition_days(accepted_polls)
    new_days = sorted({*staged.days} - {*candidate_days})
    new_day_inserts = staged.flights.filter(~needs_merge).withColumn(
        "action", F.lit("inserted")
    )
    upserts = accepted_polls.unionByName(new_day_inserts)

    changes = storage.stored(
        upserts.select(*FLIGHT_KEY, DAY_COLUMN, "action"), change_log_path
    )
    updated_keys = changes.filter(F.col("action") == "updated").select(*FLIGHT_KEY)
    unchanged_flights = lookup_join(
        table.read(rewritten_days),
        updated_keys,
        FLIGHT_KEY,
        "left_anti",
        nulls_match=True,
    )
    _, action_counts = run_concurrently(
        spark,
        lambda: table.replace_days(
            unchanged_flights.unionByName(upserts.drop("action")),
            rewritten_days + new_days,
        ),
        lambda: dict(changes.groupBy("action").count().collect()),
    )
    counts = (
        action_counts.get("inserted", 0),
        action_counts.get("updated", 0),
        staged.rejected,
    )
    log.info("%s: %d inserted, %d updated, %d polls rejected", silver_path, *counts)
    return UpsertResult(changes, rewritten_days, new_days, *counts)


def read_with_actions(
    spark: SparkSession, silver_path: str, upsert_result: UpsertResult
) -> DataFrame:
    """Read Silver after an upsert, labelling each flight as inserted, updated or kept.

    Only rewritten days can contain a mix of actions, so only those are joined to the change log.
    """
    table = get_silver_table(spark, silver_path)
    is_rewritten_day = is_in_days(DAY_COLUMN, upsert_result.rewritten_days)
    changes = upsert_result.changes.filter(is_rewritten_day).drop(DAY_COLUMN)
    rewritten_flights = lookup_join(
        table.read(upsert_result.rewritten_days), changes, FLIGHT_KEY, nulls_match=True
    )
    insert_action = F.when(is_in_days(DAY_COLUMN, upsert_result.new_days), "inserted")
    remaining_flights = (
        table.read().filter(~is_rewritten_day).withColumn("action", insert_action)
    )
    return (
        remaining_flights.unionByName(rewritten_flights)
        .fillna("kept", "action")
        .drop(DAY_COLUMN)
    )
