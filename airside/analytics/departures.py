"""Base datasets and shared aggregations for analytics: home airport departures and movements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions import calendar, text
from airside.functions.measures import percent, row_count
from airside.model import HOME_AIRPORTS


def get_departures(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return Silver flights from ``airports``, with ``airport``, ``airline`` and ``is_cancelled``.

    Codes and status are matched ignoring case and surrounding whitespace. A missing airline
    defaults to ``Unknown``.
    """
    labelled_flights = flights.withColumns(
        {
            "airport": text.normalize_code("dep_iata", usual=airports),
            "airline": text.airline_label("airline_name"),
            "is_cancelled": text.is_cancelled("flight_status"),
        }
    )
    return labelled_flights.filter(F.col("airport").isin(*airports))


def departures(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return the ``get_departures`` rows counted in reports: those with a non-null flight date."""
    return get_departures(flights.filter(F.col("flight_date").isNotNull()), airports)


def get_movements(flights: DataFrame) -> DataFrame:
    """Explode each flight into departure and arrival rows, dropping rows with no airport code."""
    movement_structs = [
        F.struct(
            text.normalize_code(name).alias("airport"),
            F.lit(name == "arr_iata").alias("is_arrival"),
        )
        for name in ("dep_iata", "arr_iata")
    ]
    return flights.select("*", F.inline(F.array(*movement_structs))).filter(
        F.col("airport") != ""
    )


def count_departures(df: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count departures grouped by ``group_keys``."""
    return df.groupBy(*group_keys).agg(row_count("departures"))


def aggregate_departures(
    df: DataFrame, *group_keys: Column | str, **extra_measures: Column
) -> DataFrame:
    """Aggregate departure and cancellation counts and any ``extra_measures`` by ``group_keys``."""
    return df.groupBy(*group_keys).agg(
        row_count("departures"),
        F.count_if("is_cancelled").alias("cancelled"),
        *[measure.alias(name) for name, measure in extra_measures.items()],
    )


def sum_columns(*column_names: str) -> list[Column]:
    """Return sum expressions that keep their column names, for rolling up aggregated counts."""
    return [F.sum(name).alias(name) for name in column_names]


def cancellation_rate() -> Column:
    """Return the aggregated ``cancelled`` count as a percentage of ``departures``."""
    return percent("cancelled", "departures").alias("cancellation_rate_pct")


def first_of_month() -> Column:
    """Truncate the flight date to the month, which is cheaper to group by than a string label."""
    return F.trunc("flight_date", "month").alias("month")


def analysis_view(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return one row per departure with standard labels, for tools that do their own grouping."""
    return departures(flights, airports).select(
        "flight_date",
        "flight_iata",
        "dep_scheduled",
        "airport",
        "airline",
        F.coalesce(text.normalize_status("flight_status"), F.lit("")).alias("status"),
        "is_cancelled",
        calendar.year_month("flight_date").alias("year_month"),
        calendar.weekday_name("flight_date").alias("day_of_week"),
        calendar.season("flight_date").alias("season"),
        F.col("dep_delay").alias("departure_delay_min"),
    )
