"""Streaming window aggregations on scheduled departure time that handle arbitrarily late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.analytics.departures import get_departures, aggregate_departures
from airside.functions import calendar, parsing, text
from airside.functions.measures import row_count
from airside.model import DOUBLE, HOME_AIRPORTS, TIMESTAMP, LONG, TEXT, columns
from airside.operators.ranking import deduplicate_by_key
from airside.sources.dated import (
    DAY_COLUMN,
    DatePartitionedTable,
    collect_partition_days,
    with_partition_day,
)
from airside.sources.storage import checkpoint_to_shared_folder
from airside.streaming import runner

LOAD_WINDOW_HOURS = 6

_HOURLY_DEPARTURES_SCHEMA = columns(
    airport=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    departures=LONG,
    cancelled=LONG,
    avg_delay=DOUBLE,
)
_SCHEDULE_SCHEMA = columns(airport=TEXT, flight_code=TEXT, scheduled=TIMESTAMP)
_HOURLY_FLIGHTS_SCHEMA = columns(airport=TEXT, hour=TIMESTAMP, flights=LONG)


def _with_window_bounds(df: DataFrame) -> DataFrame:
    bounds = {f"window_{bound}": F.col("window")[bound] for bound in ("start", "end")}
    return df.withColumns(bounds).drop("window")


def update_hourly_departures(
    flights: DataFrame, folder: str, airports: Sequence[str] = HOME_AIRPORTS
) -> None:
    """Update the hourly departure aggregates in ``folder/hours`` from new Silver rows.

    Flights that never departed reach Silver months late, so there is no watermark. The state is
    one row per airport and hour, so it grows with the time range rather than with flight volume.
    """
    spark = flights.sparkSession
    hourly_table = DatePartitionedTable(
        spark, f"{folder}/hours", _HOURLY_DEPARTURES_SCHEMA
    )
    hourly_window = F.window("dep_scheduled", "1 hour")
    counts_df = aggregate_departures(
        get_departures(flights, airports),
        "airport",
        hourly_window,
        avg_delay=F.avg("dep_delay"),
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, ["airport", "window_start"], ["departures"])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = checkpoint_to_shared_folder(
            with_partition_day(batch_df, calendar.utc_date("window_start"))
        )
        hourly_table.merge(
            updates_df, collect_partition_days(updates_df), get_latest_counts
        )

    runner.run_foreach_batch(
        _with_window_bounds(counts_df), upsert_batch, f"{folder}/checkpoint"
    )


def read_hourly_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Read departures, cancellations and average delay per airport and hour."""
    return (
        DatePartitionedTable(spark, f"{folder}/hours", _HOURLY_DEPARTURES_SCHEMA)
        .read()
        .drop(DAY_COLUMN)
    )


def update_load(
    polls: DataFrame, folder: str, airports: Sequence[str] = HOME_AIRPORTS
) -> None:
    """Merge flights from new polls into ``folder/schedule`` and recompute their hourly counts.

    The schedule is deduplicated, so a flight counts once however often it is polled or replayed.
    """
    spark = polls.sparkSession
    schedule_table = DatePartitionedTable(spark, f"{folder}/schedule", _SCHEDULE_SCHEMA)
    observations_df = polls.select(
        text.normalize_code("departure.iata").alias("airport"),
        text.normalize_code("flight.iata").alias("flight_code"),
        parsing.parse_instant("departure.scheduled").alias("scheduled"),
    ).filter(F.col("airport").isin(*airports) & (F.col("flight_code") != ""))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        flights_df = checkpoint_to_shared_folder(
            with_partition_day(
                batch_df.dropna(), calendar.utc_date("scheduled")
            ).distinct()
        )
        affected_days = collect_partition_days(flights_df)
        schedule_table.merge(flights_df, affected_days, DataFrame.distinct)
        grouped = schedule_table.read(affected_days).groupBy(
            DAY_COLUMN, "airport", F.window("scheduled", "1 hour")
        )
        counts_df = grouped.agg(row_count("flights")).withColumn(
            "hour", F.col("window.start")
        )
        _get_hourly_flights_table(spark, folder).replace_days(counts_df, affected_days)

    runner.run_foreach_batch(observations_df, process_batch, f"{folder}/checkpoint")


def _get_hourly_flights_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{folder}/hours", _HOURLY_FLIGHTS_SCHEMA)


def read_load(
    spark: SparkSession, folder: str, hours: int = LOAD_WINDOW_HOURS
) -> DataFrame:
    """Count distinct flights per airport in windows of ``hours`` hours that slide by one hour.

    Each flight is scheduled in exactly one hour, so hourly counts sum without double counting.
    """
    sliding_window = F.window("hour", f"{hours} hours", "1 hour")
    hourly_df = _get_hourly_flights_table(spark, folder).read()
    counts_df = hourly_df.groupBy("airport", sliding_window).agg(
        F.sum("flights").alias("flights")
    )
    return _with_window_bounds(counts_df).select(
        "airport", "window_start", "window_end", "flights"
    )
