"""Incrementally update the Silver table and a monthly KPI mart from the poll stream.

A higher-ranked poll may arrive weeks late and must still take precedence, so no watermark could
safely evict a flight. Flights are therefore persisted in date-partitioned tables rather than in
streaming state, and each batch processes only the partitions it affects. Selecting the best poll
is order-independent and idempotent, so batches are safe to replay.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.analytics.departures import sum_columns, aggregate_departures
from airside.functions import calendar, text
from airside.functions.measures import percent, total
from airside.model import (
    DOUBLE,
    FLIGHT_KEY,
    HOME_AIRPORTS,
    LONG,
    SILVER_SCHEMA,
    TEXT,
    columns,
    concat_schemas,
)
from airside.operators.parallel import run_concurrently
from airside.plans import cleaning
from airside.plans.silver import stage_polls
from airside.sources import storage
from airside.sources.dated import (
    DAY_COLUMN,
    DatePartitionedTable,
    is_in_days,
    month_of,
    with_partition_day,
)
from airside.streaming import runner

log = logging.getLogger(__name__)

POLLED_SILVER_SCHEMA = concat_schemas(columns(poll_id=LONG), SILVER_SCHEMA)

_REJECTIONS_SCHEMA = columns(rejected=LONG)

# Columns of each flight's best poll that must be persisted to maintain the mart.
_KPI_INPUT_COLUMNS = (
    *FLIGHT_KEY,
    "dep_actual",
    "dep_iata",
    "dep_delay",
    "flight_status",
)
_KPI_INPUT_SCHEMA = concat_schemas(
    columns(poll_id=LONG), [SILVER_SCHEMA[name] for name in _KPI_INPUT_COLUMNS]
)
_DAILY_COUNTS_SCHEMA = columns(
    airport=TEXT, departures=LONG, cancelled=LONG, minutes=LONG
)
_MART_SCHEMA = columns(
    airport=TEXT,
    year_month=TEXT,
    total_departures=LONG,
    cancelled_flights=LONG,
    cancellation_rate=DOUBLE,
    average_departure_delay=DOUBLE,
)


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    return cleaning.deduplicate_records(polls, ["poll_id"])


def update_silver(polls: DataFrame, folder: str) -> int:
    """Upsert new polls into ``folder/flights`` and return the cumulative rejected poll count."""
    spark = polls.sparkSession
    flights_table = DatePartitionedTable(
        spark, f"{folder}/flights", POLLED_SILVER_SCHEMA
    )
    rejections_path = f"{folder}/rejections"
    storage.make_folder(spark, rejections_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = stage_polls(batch_df, flights_table)
        flights_table.merge(staged.flights, staged.days, _deduplicate_polls)
        rejected_count_df = storage.create_literal_df(
            spark, [(staged.rejected,)], _REJECTIONS_SCHEMA
        )
        rejected_count_df.write.mode("overwrite").parquet(
            f"{rejections_path}/batch={batch_id}"
        )

    runner.run_foreach_batch(
        cleaning.flatten(polls, "poll_id"), upsert_batch, f"{folder}/checkpoint"
    )
    rejections_df = spark.read.schema(_REJECTIONS_SCHEMA).parquet(rejections_path)
    total_rejected = rejections_df.agg(total("rejected")).collect()[0][0]
    log.info(
        "%s is current; %d polls rejected so far", flights_table.path, total_rejected
    )
    return total_rejected


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flights written by ``update_silver``, each with its source ``poll_id``."""
    return (
        DatePartitionedTable(spark, f"{folder}/flights", POLLED_SILVER_SCHEMA)
        .read()
        .drop(DAY_COLUMN)
    )


def _get_mart_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{folder}/mart", _MART_SCHEMA)


def _aggregate_daily_counts(flights_df: DataFrame) -> DataFrame:
    departures_df = flights_df.withColumns(
        {
            "airport": F.upper("dep_iata"),
            "is_cancelled": text.is_cancelled("flight_status"),
        }
    )
    return aggregate_departures(
        departures_df, "airport", DAY_COLUMN, minutes=F.sum("dep_delay")
    )


def _aggregate_monthly_kpis(daily_df: DataFrame) -> DataFrame:
    """Roll up daily counts into monthly KPIs, partitioned by the first day of the month."""
    grouped = daily_df.groupBy("airport", F.trunc(DAY_COLUMN, "month").alias("month"))
    monthly_df = grouped.agg(*sum_columns("departures", "cancelled", "minutes"))
    return with_partition_day(monthly_df, "month").withColumns(
        {
            "year_month": calendar.year_month("month"),
            "total_departures": F.col("departures"),
            "cancelled_flights": F.col("cancelled"),
            "cancellation_rate": percent("cancelled", "departures"),
            "average_departure_delay": F.col("minutes") / F.col("departures"),
        }
    )


def update_monthly_kpis(polls: DataFrame, folder: str) -> None:
    """Incrementally update ``folder/mart`` for all airports from new polls.

    Each day affected by a batch is recomputed from its flights' best polls, which retracts the
    contribution of any superseded poll. Its month is then rolled up from the daily counts.
    """
    spark = polls.sparkSession
    flights_table = DatePartitionedTable(spark, f"{folder}/flights", _KPI_INPUT_SCHEMA)
    daily_table = DatePartitionedTable(spark, f"{folder}/days", _DAILY_COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged = stage_polls(batch_df, flights_table)
        flights_table.merge(staged.flights, staged.days, _deduplicate_polls)
        updated_daily_df = storage.checkpoint_to_shared_folder(
            _aggregate_daily_counts(flights_table.read(staged.days))
        )
        affected_months = set(map(month_of, staged.days))
        unchanged_daily_df = daily_table.read(
            months=lambda month: month in affected_months
        ).filter(~is_in_days(DAY_COLUMN, staged.days))
        kpis_df = _aggregate_monthly_kpis(
            unchanged_daily_df.unionByName(updated_daily_df)
        )
        run_concurrently(
            spark,
            lambda: daily_table.replace_days(updated_daily_df, staged.days),
            lambda: _get_mart_table(spark, folder).replace_days(
                kpis_df, [f"{month}-01" for month in affected_months]
            ),
        )

    kpi_input_df = cleaning.flatten(polls, "poll_id").select(
        *_KPI_INPUT_SCHEMA.names, "arr_iata"
    )
    runner.run_foreach_batch(kpi_input_df, process_batch, f"{folder}/checkpoint")


def read_monthly_kpis(
    spark: SparkSession, folder: str, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Read the monthly KPIs for the given airports."""
    return (
        _get_mart_table(spark, folder)
        .read()
        .filter(F.col("airport").isin(*airports))
        .drop(DAY_COLUMN)
    )
