"""Entry points that run each incremental job over all available input in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.plans import cleaning, landing
from airside.sources import storage
from airside.sources.tables import SCHEMAS, read_bucket, get_table_path
from airside.streaming import cancellations, ingest, runner, upserts, windows


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return runner.stream_table(spark, get_table_path(data_dir, name), SCHEMAS[name])


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Bronze in two batches, older objects first, and return each record's main fields."""
    folder = storage.make_unique_folder_path(spark, "ingest")
    bucket_df = read_bucket(spark, data_dir)
    updated_micros = F.unix_micros("updated_at")
    cutoff_micros = bucket_df.agg(F.avg(updated_micros)).collect()[0][0] or 0
    for batch_filter in (
        updated_micros <= cutoff_micros,
        updated_micros > cutoff_micros,
    ):
        landing.unpack(bucket_df.filter(batch_filter), f"{folder}/landing")
        ingest.ingest_new_files(spark, f"{folder}/landing", f"{folder}/bronze")
    records_df = cleaning.flatten(
        ingest.read_records(spark, f"{folder}/bronze"), "file_name"
    )
    return records_df.select(
        "file_name",
        "flight_date",
        "flight_status",
        "flight_iata",
        "dep_iata",
        "arr_iata",
        "dep_scheduled",
        "dep_actual",
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the poll stream into a Silver table and return the result."""
    folder = storage.make_unique_folder_path(spark, "silver")
    upserts.update_silver(_read_stream(spark, data_dir, "flight_polls"), folder)
    return upserts.read_silver(spark, folder)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly KPI mart from the poll stream and return the result."""
    folder = storage.make_unique_folder_path(spark, "mart")
    upserts.update_monthly_kpis(_read_stream(spark, data_dir, "flight_polls"), folder)
    return upserts.read_monthly_kpis(spark, folder)


def stream_departure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly departures and cancellations from the stream of cleaned flights."""
    folder = storage.make_unique_folder_path(spark, "departures")
    windows.update_hourly_departures(
        _read_stream(spark, data_dir, "flights_cleaned"), folder
    )
    return windows.read_hourly_departures(spark, folder)


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flights from the poll stream in six-hour sliding windows."""
    folder = storage.make_unique_folder_path(spark, "load")
    windows.update_load(_read_stream(spark, data_dir, "flight_polls"), folder)
    return windows.read_load(spark, folder)


def stream_cancellation_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights ever reported as cancelled in the poll stream, with their latest status."""
    folder = storage.make_unique_folder_path(spark, "cancellations")
    cancellations.update_cancellations(
        _read_stream(spark, data_dir, "flight_polls"), folder
    )
    return cancellations.read_cancellations(spark, folder)
