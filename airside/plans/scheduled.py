"""Scheduled incremental warehouse updates, whose cost scales with the amount of new data.

A run is complete only after its final step records the processed files in the lake's ledger. Until
then, a restart reprocesses the same files. Every step is idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions import text
from airside.functions.measures import row_count
from airside.model import (
    DIM_DATE,
    FACT_FLIGHTS,
    INT,
    LANDED_BLOBS_SCHEMA,
    SILVER_SCHEMA,
    STAR_TABLES,
    TEXT,
    columns,
    concat_schemas,
)
from airside.operators.parallel import parallel_map, run_concurrently
from airside.operators.ranking import deduplicate_by_key
from airside.plans import bronze, cleaning, landing
from airside.plans.refresh import reload_days
from airside.plans.star import get_fact_table
from airside.plans.warehouse import publish_days
from airside.sources import storage
from airside.sources.dated import (
    DatePartitionedTable,
    collect_partition_days,
    with_partition_day,
)
from airside.sources.tables import read_stored_table

log = logging.getLogger(__name__)

# Silver plus lineage columns: the raw flight key, the record's source file and position, the run
# that ingested the record, and the run that first ingested the flight.
_SILVER_LINEAGE_SCHEMA = concat_schemas(
    SILVER_SCHEMA,
    columns(
        raw_date=TEXT,
        raw_code=TEXT,
        file_name=TEXT,
        position=INT,
        run=INT,
        first_run=INT,
    ),
)
_RAW_KEY = ("raw_date", "raw_code", "dep_scheduled")


@dataclass(frozen=True)
class UpdateResult:
    """An update's run number, landing result, new file count and changed days."""

    run: int
    landing: landing.Landing
    new_files: int
    changed_days: list[str]


def update_warehouse(
    bucket: DataFrame, lake_path: str, prefix: str = ""
) -> UpdateResult:
    """Load the bucket's new files through ``bronze``, ``silver`` and ``gold`` into ``warehouse``.

    The warehouse is updated atomically, and only after Gold's row count is reconciled with Silver.
    A run with no new files changes no layer and does not consume a run number.
    """
    spark = bucket.sparkSession
    run_number = _get_next_run_number(spark, lake_path)
    landing_result = landing.land_raw_files(
        bucket, prefix, f"{lake_path}/bronze", f"{lake_path}/reports/landing"
    )
    ledger = spark.read.schema(
        concat_schemas(LANDED_BLOBS_SCHEMA, columns(run=INT))
    ).parquet(f"{lake_path}/ledger")
    processed_files = ledger.filter(F.col("run") < run_number)
    listing = bronze.list_raw_files(spark, f"{lake_path}/bronze")
    new_files = storage.checkpoint_to_shared_folder(
        listing.join(processed_files, "name", "left_anti")
    )

    file_count, days = new_files.count(), []
    if file_count:
        days = _merge_into_silver(new_files, lake_path, run_number)
        reload_days(_get_silver_table(spark, lake_path).read(days), f"{lake_path}/gold")
        _check_fact_count(spark, lake_path, "gold", days)
        publish_days(spark, f"{lake_path}/gold", f"{lake_path}/warehouse", days)
        _check_fact_count(spark, lake_path, "warehouse")
        new_files.write.mode("overwrite").parquet(
            f"{lake_path}/ledger/run={run_number}"
        )
        storage.write_text(spark, f"{lake_path}/runs/{run_number}", "\n".join(days))
    log.info(
        "run %d carried %d new files to %d days of %s",
        run_number,
        file_count,
        len(days),
        lake_path,
    )
    return UpdateResult(run_number, landing_result, file_count, days)


def count_daily_changes(
    spark: SparkSession, lake_path: str, update_result: UpdateResult
) -> DataFrame:
    """Count warehouse flights per date, and how many the latest update inserted or replaced."""
    dates = read_stored_table(
        spark, f"{lake_path}/warehouse/{DIM_DATE.name}", DIM_DATE.schema
    )
    cancelled_count = F.count_if(text.is_cancelled("flight_status")).alias(
        "cancelled_flights"
    )
    facts = get_fact_table(spark, f"{lake_path}/warehouse").read()
    daily_counts = facts.groupBy(DIM_DATE.id).agg(row_count("flights"), cancelled_count)
    daily_counts = daily_counts.join(dates, DIM_DATE.id, "left")

    is_new = F.col("first_run") == update_result.run
    changes = (
        _get_silver_table(spark, lake_path)
        .read(update_result.changed_days)
        .filter(F.col("run") == update_result.run)
        .groupBy("flight_date")
        .agg(
            F.count_if(is_new).alias("inserted"), F.count_if(~is_new).alias("replaced")
        )
    )
    joined = daily_counts.join(
        changes, F.expr("full_date <=> flight_date"), "left"
    ).fillna(0)
    return joined.select(
        "full_date", "flights", "inserted", "replaced", "cancelled_flights"
    )


def _get_silver_table(spark: SparkSession, lake_path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{lake_path}/silver", _SILVER_LINEAGE_SCHEMA)


def _get_next_run_number(spark: SparkSession, lake_path: str) -> int:
    """Return the last completed run number plus one. A new lake first gets empty tables as run 0."""
    if completed_runs := storage.list_entries(spark, f"{lake_path}/runs"):
        return max(map(int, completed_runs)) + 1
    if storage.exists(spark, f"{lake_path}/silver"):
        raise ValueError(
            f"{lake_path} was filled by another job; scheduled updates need their own lake"
        )

    def create_empty_table(target: tuple) -> None:
        folder, table = target
        if table is FACT_FLIGHTS:
            fact_table = get_fact_table(spark, folder)
            fact_table.overwrite(storage.create_empty_df(spark, fact_table.schema))
        else:
            storage.stored(
                storage.create_empty_df(spark, table.schema), f"{folder}/{table.name}"
            )

    star_paths = (f"{lake_path}/gold", f"{lake_path}/warehouse")
    parallel_map(
        spark,
        create_empty_table,
        [(path, table) for path in star_paths for table in STAR_TABLES],
    )
    storage.make_folder(spark, f"{lake_path}/ledger")
    storage.write_text(spark, f"{lake_path}/runs/0", "")
    return 1


def _merge_into_silver(
    listing: DataFrame, lake_path: str, run_number: int
) -> list[str]:
    """Merge records from the listed raw files into Silver and return the affected days."""
    spark = listing.sparkSession
    silver_table = _get_silver_table(spark, lake_path)
    lineage_columns = {
        "raw_date": F.col("flight_date"),
        "raw_code": F.col("flight_iata"),
    }
    lineage_columns |= dict.fromkeys(("run", "first_run"), F.lit(run_number))
    with storage.working_folder(spark, "records") as temp_path:
        parsed = bronze.parse_files(listing, f"{lake_path}/bronze", temp_path)
        cleaned = cleaning.standardize(
            bronze.deduplicate_raw_records(parsed).withColumns(lineage_columns)
        )
        incoming_flights = with_partition_day(cleaned, "flight_date").select(
            *silver_table.schema.names
        )
        updates, _ = run_concurrently(
            spark,
            lambda: storage.checkpoint_to_shared_folder(incoming_flights),
            lambda: bronze.quarantine_malformed(
                parsed, f"{lake_path}/reports/malformed/run={run_number}"
            ),
        )
    days = collect_partition_days(updates)
    silver_table.merge(updates, days, _deduplicate_flights)
    return days


def _deduplicate_flights(records: DataFrame) -> DataFrame:
    earliest_run = F.min("first_run").alias("earliest")
    deduplicated = deduplicate_by_key(
        records, _RAW_KEY, ["dep_actual", "file_name", "position"], earliest_run
    )
    return deduplicated.withColumn("first_run", F.col("earliest"))


def _check_fact_count(
    spark: SparkSession, lake_path: str, layer: str, days: Sequence[str] | None = None
) -> None:
    tables = (
        get_fact_table(spark, f"{lake_path}/{layer}"),
        _get_silver_table(spark, lake_path),
    )
    fact_count, flight_count = run_concurrently(
        spark, *[table.read(days).count for table in tables]
    )
    if fact_count != flight_count:
        raise RuntimeError(f"{layer} has {fact_count} facts for {flight_count} flights")
