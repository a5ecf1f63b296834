"""Incrementally refresh a star schema with incoming days, preserving other days and their ids."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions import text
from airside.model import (
    DIM_AIRPORT,
    DIM_DATE,
    DEPARTURE_FK,
    DIMENSIONS,
    FACT_FLIGHTS,
    FACT_IDS_SCHEMA,
    FOREIGN_KEYS,
)
from airside.operators.numbering import assign_ids_to_stored_rows
from airside.operators.parallel import run_concurrently
from airside.plans.dimensions import to_dimension, extend_dimensions
from airside.plans.silver import read_silver
from airside.plans.star import get_fact_table, resolve_foreign_keys
from airside.sources import storage
from airside.sources.dated import (
    DAY_COLUMN,
    DatePartitionedTable,
    is_date_partitioned,
    with_partition_day,
)
from airside.sources.star import Star, read_star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Row counts from a refresh. The newly written facts have ids greater than ``last_old_id``."""

    loaded: int
    left_out_undated: int
    last_old_id: int


def _max_ids_path(fact_table: DatePartitionedTable) -> str:
    # Stored under the fact table's path so that overwriting the table also deletes it.
    return f"{fact_table.path}/_ids/greatest"


def _get_max_ids(fact_table: DatePartitionedTable) -> dict[str, int]:
    """Return the maximum of each id column. Only the first refresh needs to scan the fact table."""
    spark = fact_table.spark
    max_ids_path = _max_ids_path(fact_table)
    has_saved_ids = bool(storage.list_entries(spark, max_ids_path))
    ids = (
        spark.read.schema(FACT_IDS_SCHEMA).parquet(max_ids_path)
        if has_saved_ids
        else fact_table.read()
    )
    max_exprs = [
        F.greatest(F.max(name), F.lit(0)).alias(name) for name in FACT_IDS_SCHEMA.names
    ]
    return ids.agg(*max_exprs).first().asDict()


def _save_max_ids(fact_table: DatePartitionedTable, max_ids: dict[str, int]) -> None:
    row = tuple(max_ids[name] for name in FACT_IDS_SCHEMA.names)
    storage.create_literal_df(fact_table.spark, [row], FACT_IDS_SCHEMA).write.mode(
        "append"
    ).parquet(_max_ids_path(fact_table))


def reload_days(incoming_flights: DataFrame, warehouse: str) -> tuple[int, int]:
    """Overwrite the facts for each day in a Silver file scan, keeping dimension ids stable.

    Returns the number of rows loaded and the previous maximum flight id. New dimension members are
    appended before any fact references them, and all days are replaced at once, so an interrupted
    load is safe to rerun.
    """
    spark = incoming_flights.sparkSession
    fact_table = get_fact_table(spark, warehouse)
    max_ids = _get_max_ids(fact_table)
    # New ids must also exceed orphaned foreign keys, so that those never match a new member.
    max_reserved_ids = {
        table: max(
            max_ids[foreign_key.column]
            for foreign_key in FOREIGN_KEYS
            if foreign_key.dimension is table
        )
        for table in DIMENSIONS
    }

    def assign_flight_ids() -> tuple:
        flights_with_ids = assign_ids_to_stored_rows(
            incoming_flights, FACT_FLIGHTS.id, max_ids[FACT_FLIGHTS.id]
        )
        aggregates = [F.count("*"), F.max(FACT_FLIGHTS.id), F.collect_set(DAY_COLUMN)]
        return (
            flights_with_ids,
            *with_partition_day(flights_with_ids, "flight_date")
            .agg(*aggregates)
            .first(),
        )

    (flights_with_ids, loaded_count, max_flight_id, days), members = run_concurrently(
        spark,
        assign_flight_ids,
        lambda: extend_dimensions(incoming_flights, warehouse, max_reserved_ids),
    )
    if loaded_count:
        _save_max_ids(fact_table, max_ids | {FACT_FLIGHTS.id: max_flight_id})
        facts = resolve_foreign_keys(
            flights_with_ids,
            {table: to_dimension(members, table) for table in DIMENSIONS},
        )
        fact_table.replace_days(with_partition_day(facts, "flight_date"), days)
    return loaded_count, max_ids[FACT_FLIGHTS.id]


def refresh_star(
    spark: SparkSession, silver: str, warehouse: str, since: datetime.date | None = None
) -> RefreshResult:
    """Reload every day in Silver, or only those on or after ``since``. Other days are unchanged."""
    if not is_date_partitioned(spark, get_fact_table(spark, warehouse).path):
        raise ValueError(
            f"{warehouse} has no {FACT_FLIGHTS.name} by day; store the star there first"
        )
    flights = read_silver(spark, silver, since)
    flight_date = F.col("flight_date")
    incoming_flights = flights.filter(
        flight_date.isNotNull() if since is None else flight_date >= since
    )
    existing_star, undated_count = run_concurrently(
        spark,
        lambda: read_star(spark, warehouse),
        flights.filter(flight_date.isNull()).count,
    )
    loaded_count, previous_max_id = reload_days(incoming_flights, existing_star.folder)
    result = RefreshResult(loaded_count, undated_count, previous_max_id)
    log.info("refreshed %s: %s", warehouse, result)
    return result


def summarize_daily_facts(star: Star, previous_max_id: int) -> DataFrame:
    """Aggregate facts by date and departure airport, including a count of newly loaded flights."""
    measures = {
        "flights": F.count("*"),
        "loaded_flights": F.count_if(F.col(FACT_FLIGHTS.id) > previous_max_id),
        "cancelled_flights": F.count_if(text.is_cancelled("flight_status")),
        "delay_minutes": F.sum("departure_delay_min"),
    }
    grouped_facts = star[FACT_FLIGHTS].groupBy(DIM_DATE.id, DEPARTURE_FK.column)
    totals_by_id = grouped_facts.agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    airports = (
        star[DIM_AIRPORT]
        .select(DIM_AIRPORT.id, "iata")
        .toDF(DEPARTURE_FK.column, "dep_iata")
    )
    return (
        totals_by_id.join(
            star[DIM_DATE].select(DIM_DATE.id, "full_date"), DIM_DATE.id, "left"
        )
        .join(airports, DEPARTURE_FK.column, "left")
        .groupBy("full_date", "dep_iata")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
