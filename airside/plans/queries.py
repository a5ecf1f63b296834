"""Batch job entry points. Each reads from a data folder and writes any output to the shared folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.analytics import dashboard, report
from airside.model import (
    DIM_AIRCRAFT,
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    FACT_FLIGHTS,
    SILVER_SCHEMA,
    STAR_TABLES,
)
from airside.operators.parallel import parallel_map
from airside.plans import (
    bronze,
    cleaning,
    codeshares,
    dimensions,
    end_to_end,
    enrichment,
    landing,
    name_keyed,
    refresh,
    repair,
    scheduled,
    silver,
    star,
    warehouse,
)
from airside.sources import csv, storage
from airside.sources.star import read_star
from airside.sources.tables import (
    read_bucket,
    read_flights,
    read_polls,
    read_table,
    get_table_path,
)

# Object prefix of the flight feed in a data folder's bucket.
FEED_PREFIX = "feeds/flights"

# Cutoff timestamps of the scheduled updates that precede the final run.
EARLIER_RUNS = ("2026-04-01T00:00:00Z", "2026-06-25T00:00:00Z")


def _feed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.select_source_objects(
        read_bucket(spark, data_dir), landing.Scope(FEED_PREFIX)
    )


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the landing step and report the number and size of the objects to copy."""
    return landing.dry_run(_feed_objects(spark, data_dir))


def land_source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted landing run and report the outcome for each object."""
    folder = storage.make_unique_folder_path(spark, "landing")
    objects = _feed_objects(spark, data_dir)
    landed_blobs = read_table(spark, data_dir, "landed_blobs")
    result = landing.land(
        objects, f"{folder}/bronze", f"{folder}/journal", landed_before=landed_blobs
    )
    return result.outcomes.drop("cause")


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, partially written and unexpected files in Bronze."""
    objects = _feed_objects(spark, data_dir)
    return landing.audit(objects, read_table(spark, data_dir, "landed_blobs"))


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the bucket to files and return their records, flattened but not cleaned."""
    folder = storage.make_unique_folder_path(spark, "bronze")
    landing.unpack(read_bucket(spark, data_dir), f"{folder}/files")
    listing = bronze.list_raw_files(spark, f"{folder}/files")
    parsed = bronze.parse_files(listing, f"{folder}/files", f"{folder}/records")
    return bronze.flatten_records(parsed).drop("position")


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw file, count its records and quarantine malformed files."""
    return bronze.write_file_audit(
        read_bucket(spark, data_dir), storage.make_unique_folder_path(spark, "audit")
    )


def bronze_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the raw files, including those not declared in the schema."""
    return bronze.profile_fields(read_bucket(spark, data_dir))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver table and its CSV export from the bucket's files; return the table."""
    folder = storage.make_unique_folder_path(spark, "cleaning")
    bronze_path = f"{folder}/bronze"
    silver_path = f"{folder}/silver"
    landing.unpack(read_bucket(spark, data_dir), bronze_path)
    silver.build_silver(
        spark, bronze_path, silver_path, f"{folder}/quarantine", f"{folder}/silver.csv"
    )
    return silver.read_silver(spark, silver_path)


def standardize_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast every poll, distinguishing unknown delays from zero."""
    return cleaning.standardize(
        cleaning.flatten(read_polls(spark, data_dir), "poll_id")
    )


def rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine polls missing a required field; return them along with polls where it is blank."""
    polls = read_polls(spark, data_dir)
    cleaning.quarantine_dropped_polls(
        polls, storage.make_unique_folder_path(spark, "quarantine")
    )
    return cleaning.find_incomplete_polls(polls)


def dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls, keeping the most complete and latest one for each flight."""
    return cleaning.dedupe_polls(read_polls(spark, data_dir))


def dedupe_flights_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls, keeping the last one for each flight when sorted as raw text."""
    return cleaning.dedupe_polls_as_text(read_polls(spark, data_dir))


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls loaded, dropped, removed as duplicates and kept during cleaning."""
    return cleaning.count_cleaning_steps(cleaning.flatten(read_polls(spark, data_dir)))


def poll_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive polls, which deduplication discards."""
    return cleaning.count_status_transitions(read_polls(spark, data_dir))


def codeshare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per aircraft movement, with all flight codes it is marketed under."""
    codeshare_polls = read_table(spark, data_dir, "codeshare_polls")
    return codeshares.find_movements(
        read_polls(spark, data_dir), codeshare_polls
    ).flights


def silver_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Silver to CSV and read it back."""
    export_path = storage.make_unique_folder_path(spark, "export")
    csv.write_csv(read_flights(spark, data_dir), export_path)
    return csv.read_csv(spark, export_path, SILVER_SCHEMA)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the polls into a copy of Silver and return it with each row's merge action."""
    folder = storage.make_unique_folder_path(spark, "upsert")
    silver_path = f"{folder}/silver"
    silver.write_silver(read_flights(spark, data_dir), silver_path)
    result = silver.upsert_polls(
        read_polls(spark, data_dir), silver_path, f"{folder}/changes"
    )
    return silver.read_with_actions(spark, silver_path, result)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from flight dates, with ids in calendar order."""
    return dimensions.build_dimension(read_flights(spark, data_dir), DIM_DATE)


def dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension, with one row and one name per pair of airline codes."""
    return dimensions.build_dimension(read_flights(spark, data_dir), DIM_AIRLINE)


def dim_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aircraft dimension: one row per registration and type, including unknown aircraft."""
    return dimensions.build_dimension(read_flights(spark, data_dir), DIM_AIRCRAFT)


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension from departures and arrivals: one row and name per code pair."""
    return dimensions.build_dimension(read_flights(spark, data_dir), DIM_AIRPORT)


def dimension_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new members from Silver to copies of the stored dimensions; return each member's id."""
    flights = read_flights(spark, data_dir)
    existing_star = read_star(spark, data_dir)
    folder = storage.make_unique_folder_path(spark, "dimensions")
    tables = [DIM_AIRLINE, DIM_AIRCRAFT, DIM_AIRPORT]
    parallel_map(
        spark,
        lambda table: storage.stored(existing_star[table], f"{folder}/{table.name}"),
        tables,
    )
    members = dimensions.extend_dimensions(flights, folder, dict.fromkeys(tables, 0))
    return dimensions.list_id_assignments(members)


def dim_airport_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored airports with city, time zone, country and coordinates from the directory."""
    airport_directory = read_table(spark, data_dir, "airport_directory")
    return enrichment.enrich_airports(
        read_table(spark, data_dir, "gold_airports"), airport_directory
    )


def dim_aircraft_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored aircraft with types and transponder addresses from the registry."""
    aircraft_registry = read_table(spark, data_dir, "aircraft_registry")
    return enrichment.enrich_aircraft(
        read_table(spark, data_dir, "gold_aircraft"), aircraft_registry
    )


def silver_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star; return its facts with the keys that their ids lead to."""
    gold_path = storage.make_unique_folder_path(spark, "gold")
    star.build_star(spark, get_table_path(data_dir, "flights_cleaned"), gold_path)
    return star.facts_with_natural_keys(read_star(spark, gold_path))


def star_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored star schema into one wide table."""
    return star.denormalize(read_star(spark, data_dir))


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the keys in a copy of the stored star schema and return its facts."""
    return repair.repair_star(
        spark, data_dir, storage.make_unique_folder_path(spark, "gold")
    )[FACT_FLIGHTS]


def fact_flights_name_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name-keyed fact table, with a row for each spelling variant a flight matches."""
    return name_keyed.build_wide_fact(
        read_flights(spark, data_dir), storage.make_unique_folder_path(spark, "facts")
    )


def fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join keys that cause fan-out in the name-keyed fact table."""
    return name_keyed.measure_join_fanout(read_flights(spark, data_dir))


def gold_layer_with_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the name-keyed layout and its marts; return a summary of each table."""
    silver_path = get_table_path(data_dir, "flights_cleaned")
    return name_keyed.build_gold_layer(
        spark, silver_path, storage.make_unique_folder_path(spark, "gold")
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored Gold tables into a warehouse, and profile each copy."""
    return warehouse.publish(
        spark, data_dir, storage.make_unique_folder_path(spark, "warehouse"), "gold_*"
    )


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to CSV and publish it; report traffic and table sizes from that copy."""
    folder = storage.make_unique_folder_path(spark, "export")
    warehouse.export_csv(spark, data_dir, f"{folder}/csv", "gold_*")
    profiles = warehouse.publish(spark, f"{folder}/csv", f"{folder}/warehouse")
    sizes = profiles.selectExpr(
        "table_name AS label", "row_count AS rows", "null_cells AS nulls"
    )
    sizes = sizes.replace({table.name: table.aliases[0] for table in STAR_TABLES})
    traffic = report.write_traffic_report(
        spark, f"{folder}/warehouse", f"{folder}/report"
    )
    return traffic.unionByName(
        sizes.unpivot("label", ["rows", "nulls"], "section", "value")
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the star schema from Silver; summarize its flights by day and airport."""
    folder = storage.make_unique_folder_path(spark, "warehouse")
    star.write_star(read_star(spark, data_dir), folder)
    result = refresh.refresh_star(
        spark, get_table_path(data_dir, "flights_cleaned"), folder
    )
    return refresh.summarize_daily_facts(read_star(spark, folder), result.last_old_id)


def source_to_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the bucket and report monthly KPIs from the warehouse."""
    lake_path = storage.make_unique_folder_path(spark, "lake")
    result = end_to_end.run_all_layers(
        read_bucket(spark, data_dir), lake_path, FEED_PREFIX
    )
    return dashboard.compute_monthly_kpis(read_star(spark, result.warehouse))


def scheduled_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental updates of one warehouse; return each run's flight and change counts."""
    lake_path = storage.make_unique_folder_path(spark, "lake")
    bucket = read_bucket(spark, data_dir)
    run_summaries = []
    cutoff_filters = [
        F.col("updated_at") < F.to_timestamp(F.lit(cutoff)) for cutoff in EARLIER_RUNS
    ]
    for run_number, cutoff_filter in enumerate([*cutoff_filters, F.lit(True)], 1):
        result = scheduled.update_warehouse(
            bucket.filter(cutoff_filter), lake_path, FEED_PREFIX
        )
        changes = scheduled.count_daily_changes(spark, lake_path, result)
        run_summaries.append(
            storage.checkpoint_to_shared_folder(
                changes.select(F.lit(run_number).alias("run"), "*")
            )
        )
    return reduce(DataFrame.union, run_summaries)
