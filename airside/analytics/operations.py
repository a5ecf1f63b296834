"""Operational metrics: on-time performance, peak hours, disruptions and aircraft utilization."""

import zoneinfo
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.analytics.departures import (
    cancellation_rate,
    departures,
    first_of_month,
    sum_columns,
    aggregate_departures,
)
from airside.functions import calendar, text
from airside.functions.measures import percent
from airside.model import FLIGHT_KEY, HOME_AIRPORTS
from airside.operators.ranking import deduplicate_by_key
from airside.operators.spines import build_label_spine
from airside.plans.enrichment import enrich_from_latest_entry

# Lower bound of each delay band, in minutes. Delays below the first bound count as on time.
DELAY_BANDS = (15, 60, 180)

# Disruption thresholds: minimum ratio to expected cancellations, and minimum z-score.
DISRUPTION_RATIO = 2.5
DISRUPTION_DEVIATIONS = 3

# Maximum plausible gate-to-gate duration; anything longer indicates invalid timestamps.
MAX_FLIGHT_MINUTES = 24 * 60


def compute_on_time_performance(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Count departures on time and in each delay band, per airline, airport and month.

    The denominator of ``on_time_pct`` includes cancelled flights. It excludes ``unreported``
    flights, for which a delay of 0 only means that the delay is unknown.
    """
    is_reported = F.col("dep_actual").isNotNull() | (F.col("dep_delay") != 0)
    delay = F.when(is_reported & ~F.col("is_cancelled"), F.col("dep_delay"))
    bands = {"on_time": delay < DELAY_BANDS[0]}
    for start, end in zip(DELAY_BANDS, DELAY_BANDS[1:]):
        bands[f"late_{start}_to_{end - 1}"] = delay.between(start, end - 1)
    bands[f"late_{DELAY_BANDS[-1]}_or_more"] = delay >= DELAY_BANDS[-1]
    bands["unreported"] = delay.isNull() & ~F.col("is_cancelled")

    counts = {name: F.count_if(condition) for name, condition in bands.items()}
    monthly = aggregate_departures(
        departures(flights, airports), "airline", "airport", first_of_month(), **counts
    )
    return monthly.select(
        "airline",
        "airport",
        calendar.year_month("month").alias("year_month"),
        "departures",
        "cancelled",
        *bands,
        percent("on_time", F.col("departures") - F.col("unreported")).alias(
            "on_time_pct"
        ),
    )


def _get_time_zones(directory: DataFrame, airports: Sequence[str]) -> dict[str, str]:
    """Collect time zones for a small set of airports, defaulting to UTC if missing or invalid."""
    spine = build_label_spine(directory.sparkSession, airport=airports)
    enriched = enrich_from_latest_entry(
        spine, "airport", directory, "iata_code", {"zone": "timezone"}
    )
    valid_zones = zoneinfo.available_timezones()
    return {
        row.airport: row.zone if row.zone in valid_zones else "UTC"
        for row in enriched.collect()
    }


def _lookup_by_airport(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("airport") == code, value) for code, value in values.items()]
    )


def rank_peak_hours(
    flights: DataFrame, directory: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Rank each airport's hours of the week, in local time, by scheduled departures."""
    zones = _get_time_zones(directory, airports)
    local_time = _lookup_by_airport(
        {
            code: F.from_utc_timestamp("dep_scheduled", zone)
            for code, zone in zones.items()
        }
    )
    hourly = aggregate_departures(
        departures(flights, airports)
        .dropna(subset="dep_scheduled")
        .withColumn("clock", local_time),
        "airport",
        _lookup_by_airport({code: F.lit(zone) for code, zone in zones.items()}).alias(
            "time_zone"
        ),
        calendar.weekday_name(calendar.utc_date("clock")).alias("day_of_week"),
        calendar.utc_hour("clock").cast("int").alias("local_hour"),
        avg_delay=F.avg("dep_delay"),
    )
    rank_window = Window.partitionBy("airport").orderBy(F.desc("departures"))
    return hourly.withColumn("hour_rank", F.rank().over(rank_window))


def detect_cancellation_episodes(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Find consecutive days with abnormally high cancellations at an airport, e.g. during a storm.

    ``excess_cancellations`` is the count above that expected from the airport's overall rate.
    """
    daily = aggregate_departures(
        departures(flights, airports), "airport", "flight_date"
    )
    airport_window = Window.partitionBy("airport")
    baseline_rate = F.sum("cancelled").over(airport_window) / F.sum("departures").over(
        airport_window
    )
    cancelled = F.col("cancelled")
    expected = F.col("expected")
    # Stabilize the variance: the square root of a Poisson count has a standard deviation near 0.5.
    z_score = 2 * (F.sqrt(cancelled) - F.sqrt(expected))
    disrupted_days = daily.withColumn(
        "expected", baseline_rate * F.col("departures")
    ).filter(
        (cancelled >= DISRUPTION_RATIO * expected) & (z_score >= DISRUPTION_DEVIATIONS)
    )
    episode_id = F.unix_date("flight_date") - F.row_number().over(
        airport_window.orderBy("flight_date")
    )
    return (
        disrupted_days.withColumn("run", episode_id)
        .groupBy("airport", "run")
        .agg(
            F.min("flight_date").alias("first_day"),
            F.max("flight_date").alias("last_day"),
            *sum_columns("departures", "cancelled"),
            F.sum(cancelled - expected).alias("excess_cancellations"),
        )
        .select("*", cancellation_rate())
        .drop("run")
    )


def compute_aircraft_utilization(
    flights: DataFrame, max_flight_minutes: int = MAX_FLIGHT_MINUTES
) -> DataFrame:
    """Compute monthly flights, active days and block (gate-to-gate) hours per known aircraft.

    Silver rows are deduplicated by flight key, keeping the latest actual times. A non-cancelled
    flight counts as flown if it has an actual time, and as ``unconfirmed`` otherwise. Block hours
    cover only ``timed_flights``, which have both actual times and a plausible duration.
    """
    aircraft = text.normalize_code("aircraft_registration").alias("aircraft")
    is_cancelled = text.is_cancelled("flight_status").alias("is_cancelled")
    projected = flights.select(
        *FLIGHT_KEY, "dep_actual", "arr_actual", is_cancelled, aircraft
    )
    deduplicated = deduplicate_by_key(
        projected.dropna(subset="flight_date"), FLIGHT_KEY, projected.columns[3:]
    )

    is_flown = F.coalesce("dep_actual", "arr_actual").isNotNull()
    duration = calendar.minutes_between("dep_actual", "arr_actual")
    block_minutes = F.when(duration.between(1, max_flight_minutes), duration)
    day_bitmask = F.when(
        is_flown, F.expr("shiftleft(1L, dayofmonth(flight_date))")
    ).otherwise(0)
    return (
        deduplicated.filter((F.col("aircraft") != "") & ~F.col("is_cancelled"))
        .groupBy("aircraft", first_of_month())
        .agg(
            F.count_if(is_flown).alias("flights"),
            F.count_if(~is_flown).alias("unconfirmed"),
            F.bit_count(F.bit_or(day_bitmask)).alias("active_days"),
            F.count(block_minutes).alias("timed_flights"),
            (F.sum(block_minutes) / 60).alias("block_hours"),
        )
        .withColumn("month", calendar.year_month("month"))
        .withColumnRenamed("month", "year_month")
    )
