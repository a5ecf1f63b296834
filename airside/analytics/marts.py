"""The four Gold marts.

Silver values are used as stored: airport codes must match exactly, and statuses are not trimmed.
``quality.reconcile`` counts the flights that the marts miss as a result.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.analytics.departures import first_of_month, sum_columns
from airside.functions import calendar
from airside.functions.measures import percent
from airside.functions.text import CANCELLED
from airside.model import HOME_AIRPORTS
from airside.sources.storage import checkpoint_to_shared_folder

_KEYS = ("dep_iata", "airline_name", "flight_date")


def _get_additive_measures(flights: DataFrame, airports: Sequence[str]) -> DataFrame:
    """Select the additive measures of each departure, which can safely be pre-aggregated."""
    return flights.filter(F.col("dep_iata").isin(*airports)).select(
        *_KEYS,
        F.lit(1).alias("total_departures"),
        F.col("dep_delay").alias("minutes"),
        F.isnotnull("dep_delay").cast("int").alias("timed"),
        F.lower("flight_status")
        .eqNullSafe(CANCELLED)
        .cast("int")
        .alias("cancelled_flights"),
    )


def _roll_up(counts: DataFrame, *keys: Column | str) -> DataFrame:
    measures = sum_columns("total_departures", "minutes", "timed", "cancelled_flights")
    return counts.groupBy(*keys).agg(*measures)


def _compute_kpis(key: str, counts: DataFrame) -> DataFrame:
    return _roll_up(counts.filter(F.isnotnull(key)), key).select(
        key,
        "total_departures",
        F.try_divide("minutes", "timed").alias("average_departure_delay"),
        "cancelled_flights",
        percent("cancelled_flights", "total_departures").alias("cancellation_rate"),
    )


def _aggregate_by_month(counts: DataFrame) -> DataFrame:
    monthly = _roll_up(counts.filter(F.isnotnull("flight_date")), first_of_month())
    return monthly.select(
        calendar.year_month("month").alias("year_month"), "total_departures"
    )


def _aggregate_by_season_day(counts: DataFrame) -> DataFrame:
    season = calendar.season("flight_date").alias("season")
    weekday = calendar.weekday_name("flight_date").alias("day_of_week")
    totals = _roll_up(counts.filter(F.isnotnull("flight_date")), season, weekday)
    return totals.select("season", "day_of_week", "total_departures")


_ROLL_UPS = {
    "kpi_by_airport": partial(_compute_kpis, "dep_iata"),
    "kpi_by_airline": partial(_compute_kpis, "airline_name"),
    "flights_by_month": _aggregate_by_month,
    "flights_by_season_day": _aggregate_by_season_day,
}
MARTS = tuple(_ROLL_UPS)


def kpi_by_airport(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compute departures, mean delay, cancellations and cancellation rate per airport."""
    return _compute_kpis("dep_iata", _get_additive_measures(flights, airports))


def kpi_by_airline(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compute departure KPIs per exact airline name, excluding flights with a null name."""
    return _compute_kpis("airline_name", _get_additive_measures(flights, airports))


def flights_by_month(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Count departures per calendar month, omitting months with no departures."""
    return _aggregate_by_month(_get_additive_measures(flights, airports))


def flights_by_season_day(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Count departures by season and day of the week across all years."""
    return _aggregate_by_season_day(_get_additive_measures(flights, airports))


def build_marts(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> dict[str, DataFrame]:
    """Build all four marts, keyed by name, in a single pass over the flights."""
    daily_counts = checkpoint_to_shared_folder(
        _roll_up(_get_additive_measures(flights, airports), *_KEYS)
    )
    return {name: roll_up(daily_counts) for name, roll_up in _ROLL_UPS.items()}
