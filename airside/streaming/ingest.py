"""Incrementally append records from raw files to a Bronze table, exactly once.

Spark's file source would track every raw file name on the driver. To avoid that, the names are
appended to an arrivals table, which has far fewer files, and the stream reads that table.
"""

from pyspark.sql import DataFrame, SparkSession

from airside.model import (
    INT,
    LANDED_BLOBS_SCHEMA,
    RAW_RECORD_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)
from airside.plans.bronze import list_raw_files, quarantine_malformed
from airside.sources import files, raw_json, storage
from airside.streaming import runner

_BRONZE_ROW_SCHEMA = concat_schemas(
    columns(file_name=TEXT, position=INT), RAW_RECORD_SCHEMA, columns(state=TEXT)
)


def ingest_new_files(spark: SparkSession, landing_dir: str, bronze_dir: str) -> None:
    """Ingest all unprocessed files under ``landing_dir``, regardless of their age.

    Spark's file sink commits records and malformed file names together, so a restart cannot lose
    or duplicate either. ``bronze_dir/quarantine`` lists all malformed files found so far.
    """
    arrivals_path = f"{bronze_dir}/arrivals"
    storage.make_folder(spark, arrivals_path)
    known_files_df = spark.read.schema(LANDED_BLOBS_SCHEMA).parquet(arrivals_path)
    new_files_df = list_raw_files(spark, landing_dir).join(
        known_files_df, "name", "left_anti"
    )
    files.repartition_files(new_files_df).write.mode("append").parquet(arrivals_path)

    stream_df = files.with_content(
        runner.stream_table(spark, arrivals_path, LANDED_BLOBS_SCHEMA), landing_dir
    )
    writer = (
        raw_json.explode_files(stream_df)
        .writeStream.format("parquet")
        .partitionBy("state")
    )
    runner.run_available_now(
        writer.option("path", f"{bronze_dir}/records"), f"{bronze_dir}/checkpoint"
    )
    quarantine_malformed(_read_rows(spark, bronze_dir), f"{bronze_dir}/quarantine")


def _read_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return spark.read.schema(_BRONZE_ROW_SCHEMA).parquet(f"{bronze_dir}/records")


def read_records(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read the ingested records with all nested fields, plus ``file_name`` and ``position``."""
    return raw_json.select_records(_read_rows(spark, bronze_dir))
