"""Readers for the supported table formats and for the named tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside import model
from airside.sources import csv, storage
from airside.sources.dated import (
    DAY_COLUMN,
    DatePartitionedTable,
    MonthPredicate,
    is_date_partitioned,
)

SCHEMAS = {
    "bucket_objects": model.BUCKET_OBJECTS_SCHEMA,
    "landed_blobs": model.LANDED_BLOBS_SCHEMA,
    "flight_polls": model.POLLS,
    "codeshare_polls": model.CODESHARE_POLLS_SCHEMA,
    "flights_cleaned": model.SILVER_SCHEMA,
    "gold_flights": model.FACT_FLIGHTS.schema,
    "gold_dates": model.DIM_DATE.schema,
    "gold_airlines": model.DIM_AIRLINE.schema,
    "gold_aircraft": model.DIM_AIRCRAFT.schema,
    "gold_airports": model.DIM_AIRPORT.schema,
    "airport_directory": model.AIRPORT_DIRECTORY_SCHEMA,
    "aircraft_registry": model.AIRCRAFT_REGISTRY_SCHEMA,
}


def read_stored_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    months: MonthPredicate = bool,
) -> DataFrame:
    """Read CSV, plain Parquet, or the latest committed version of a date-partitioned table.

    The ``months`` predicate filters date-partitioned tables only. Incomplete tables raise an error.
    """
    if is_date_partitioned(spark, path):
        return (
            DatePartitionedTable(spark, path, schema)
            .read(months=months)
            .drop(DAY_COLUMN)
        )
    if storage.is_empty_folder(spark, path):
        raise ValueError(f"{path} holds no table; its load may be unfinished")
    if csv.is_csv(path):
        return csv.read_csv(spark, path, schema)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder, either a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(data_dir, name))
        .select(*schema.names)
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver flights table from a data folder."""
    return read_table(spark, data_dir, "flights_cleaned")


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze poll records from a data folder."""
    return read_table(spark, data_dir, "flight_polls")


def read_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source bucket objects from a data folder."""
    return read_table(spark, data_dir, "bucket_objects")
