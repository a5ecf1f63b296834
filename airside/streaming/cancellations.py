"""Track when each flight was first reported cancelled and whether it is still cancelled.

Polls arrive out of order, so a flight's latest poll may arrive before the one that cancels it. The
latest poll of every flight is therefore persisted in a date-partitioned table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions import parsing, text
from airside.model import (
    BOOLEAN,
    FLIGHT_KEY,
    TIMESTAMP,
    LONG,
    TEXT,
    columns,
    concat_schemas,
)
from airside.operators.ranking import deduplicate_by_key
from airside.sources.dated import (
    DAY_COLUMN,
    DatePartitionedTable,
    collect_partition_days,
    with_partition_day,
)
from airside.sources.storage import checkpoint_to_shared_folder
from airside.streaming import runner

_CANCELLED_FLIGHT_SCHEMA = columns(
    flight_date=TEXT,
    flight_iata=TEXT,
    dep_scheduled=TIMESTAMP,
    first_cancelled_at=TIMESTAMP,
    latest_status=TEXT,
    airline_name=TEXT,
)


def _get_cancelled_flights_table(
    spark: SparkSession, folder: str
) -> DatePartitionedTable:
    schema = concat_schemas(_CANCELLED_FLIGHT_SCHEMA, columns(still_cancelled=BOOLEAN))
    return DatePartitionedTable(spark, f"{folder}/cancelled", schema)


def _merge_observations(sightings: DataFrame) -> DataFrame:
    earliest_cancellation = F.min("first_cancelled_at").alias("earliest")
    latest_df = deduplicate_by_key(
        sightings, FLIGHT_KEY, ["poll_id"], earliest_cancellation
    )
    return latest_df.withColumn("first_cancelled_at", F.col("earliest")).drop(
        "earliest"
    )


def update_cancellations(polls: DataFrame, folder: str) -> None:
    """Incrementally update ``folder/cancelled`` from new polls."""
    spark = polls.sparkSession
    flights_table = DatePartitionedTable(
        spark,
        f"{folder}/flights",
        concat_schemas(_CANCELLED_FLIGHT_SCHEMA, columns(poll_id=LONG)),
    )
    cancelled_table = _get_cancelled_flights_table(spark, folder)
    observations_df = polls.select(
        "poll_id",
        text.strip("flight_date").alias("flight_date"),
        text.strip("flight.iata").alias("flight_iata"),
        parsing.parse_instant("departure.scheduled").alias("dep_scheduled"),
        F.when(text.is_cancelled("flight_status"), F.col("polled_at")).alias(
            "first_cancelled_at"
        ),
        text.normalize_status("flight_status").alias("latest_status"),
        text.strip("airline.name").alias("airline_name"),
    ).filter((F.col("flight_date") != "") & (F.col("flight_iata") != ""))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = checkpoint_to_shared_folder(
            with_partition_day(
                _merge_observations(batch_df), parsing.parse_date("flight_date")
            )
        )
        affected_days = collect_partition_days(latest_df)
        flights_table.merge(latest_df, affected_days, _merge_observations)
        is_still_cancelled = F.col("latest_status").eqNullSafe(text.CANCELLED)
        ever_cancelled_df = flights_table.read(affected_days).dropna(
            subset="first_cancelled_at"
        )
        cancelled_table.replace_days(
            ever_cancelled_df.withColumn("still_cancelled", is_still_cancelled),
            affected_days,
        )

    runner.run_foreach_batch(observations_df, process_batch, f"{folder}/checkpoint")


def read_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Read all flights reported as cancelled by at least one poll."""
    return _get_cancelled_flights_table(spark, folder).read().drop(DAY_COLUMN)
