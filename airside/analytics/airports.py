"""Airport comparisons: volume, delays, arrivals and departures, routes and traffic maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.analytics.departures import (
    cancellation_rate,
    departures,
    first_of_month,
    get_movements,
    sum_columns,
    aggregate_departures,
)
from airside.analytics.selection import Selection, with_aircraft_labels
from airside.functions import calendar, text
from airside.functions.measures import percent, row_count
from airside.model import HOME_AIRPORTS
from airside.operators.ranking import with_rank
from airside.operators.spines import build_label_spine, fill_missing_counts
from airside.plans.enrichment import with_coordinates
from airside.sources.storage import checkpoint_to_shared_folder

EARTH_RADIUS_KM = 6371.0


def compare_airports(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return one row for each of ``airports``, with its traffic share, rates and ranks."""
    counts = aggregate_departures(
        departures(flights, airports), "airport", avg_delay=F.avg("dep_delay")
    )
    spine = build_label_spine(flights.sparkSession, airport=airports)
    global_window = Window.partitionBy()
    return fill_missing_counts(counts, spine, "departures", "cancelled").select(
        "airport",
        "departures",
        "cancelled",
        percent("departures", F.sum("departures").over(global_window)).alias(
            "share_pct"
        ),
        cancellation_rate(),
        "avg_delay",
        F.rank().over(global_window.orderBy(F.desc("departures"))).alias("volume_rank"),
        F.rank()
        .over(global_window.orderBy(F.desc("cancelled")))
        .alias("cancellation_rank"),
    )


def compute_observed_delay(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compute mean delay per airport, both including and excluding zero-filled unknown delays."""
    delay = F.col("dep_delay")
    observed_delay = F.when(F.col("dep_actual").isNotNull() | (delay != 0), delay)
    return (
        departures(flights, airports)
        .groupBy("airport")
        .agg(
            row_count("departures"),
            F.count(observed_delay).alias("observed"),
            F.avg(delay).alias("avg_delay_zero_filled"),
            F.avg(observed_delay).alias("avg_delay_observed"),
        )
    )


def compare_arrivals_and_departures(flights: DataFrame) -> DataFrame:
    """Count arrivals, departures and their cancellations for every airport in the data."""
    movements = get_movements(
        flights.withColumn("is_cancelled", text.is_cancelled("flight_status"))
    )
    is_arrival = F.col("is_arrival")
    is_cancelled = F.col("is_cancelled")
    counts = movements.groupBy("airport").agg(
        F.count_if(~is_arrival).alias("departures"),
        F.count_if(is_arrival).alias("arrivals"),
        F.count_if(~is_arrival & is_cancelled).alias("cancelled_departures"),
        F.count_if(is_arrival & is_cancelled).alias("cancelled_arrivals"),
    )
    return counts.withColumn("net_departures", F.col("departures") - F.col("arrivals"))


def _get_flight_legs(flights: DataFrame, airports: Sequence[str]) -> DataFrame:
    legs = departures(flights, airports).withColumn(
        "destination", text.normalize_code("arr_iata")
    )
    return legs.filter(F.col("destination") != "")


def compute_route_stats(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compute flight, airline and cancellation counts and mean delay per route.

    Routes are ranked by departures within each origin airport.
    """
    legs = _get_flight_legs(flights, airports)
    by_airline = aggregate_departures(
        legs, "airport", "destination", "airline_iata", minutes=F.sum("dep_delay")
    )
    totals = by_airline.groupBy("airport", "destination").agg(
        *sum_columns("departures", "cancelled"),
        F.count("airline_iata").alias("airlines"),
        (F.sum("minutes") / F.sum("departures")).alias("avg_delay"),
    )
    ranked = with_rank(
        checkpoint_to_shared_folder(totals), "route_rank", "departures", ["airport"]
    )
    return ranked.select(*totals.columns, "route_rank")


def build_route_map(
    flights: DataFrame,
    airport_directory: DataFrame,
    airports: Sequence[str] = HOME_AIRPORTS,
) -> DataFrame:
    """Return each route's flight counts, endpoint coordinates and great-circle distance."""
    routes = aggregate_departures(
        _get_flight_legs(flights, airports), "airport", "destination"
    )
    routes = with_coordinates(routes, "airport", airport_directory, "from_")
    routes = with_coordinates(routes, "destination", airport_directory, "to_")
    from_lat = F.radians("from_latitude")
    to_lat = F.radians("to_latitude")
    delta_lon = F.radians(F.col("to_longitude") - F.col("from_longitude"))
    haversine = (
        F.sin((to_lat - from_lat) / 2) ** 2
        + F.cos(from_lat) * F.cos(to_lat) * F.sin(delta_lon / 2) ** 2
    )
    central_angle = 2 * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    return routes.withColumn("distance_km", central_angle * EARTH_RADIUS_KM)


def activity_cube(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Build a cube of flight and cancellation counts over airline, airport and aircraft.

    ``level`` is the grouping ID, with a bit set for each rolled-up dimension, so 7 is the grand
    total. The input is pre-aggregated to the finest grain because the cube expands it eightfold.
    """
    dimensions = ["airline", "airport", "aircraft"]
    counts = aggregate_departures(
        with_aircraft_labels(departures(flights, airports)), *dimensions
    )
    return (
        counts.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sum_columns("departures", "cancelled"),
        )
        .select("level", *dimensions, F.col("departures").alias("flights"), "cancelled")
    )


def build_concentration_map(
    flights: DataFrame, airport_directory: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Count movements by airport, month, airline and aircraft type, and add airport coordinates.

    ``share_pct`` is the airport's share of the selected movements for that month, airline and type.
    """
    dated_flights = flights.dropna(subset="flight_date")
    labelled_flights = with_aircraft_labels(
        dated_flights.withColumn("airline", text.airline_label("airline_name"))
    )
    counts = (
        get_movements(labelled_flights)
        .filter(selection.condition())
        .groupBy(first_of_month(), "airline", "aircraft_type", "airport")
        .agg(row_count("movements"))
    )
    # Each window partition holds only one row per airport.
    group_total = F.sum("movements").over(
        Window.partitionBy("month", "airline", "aircraft_type")
    )
    shares = counts.select(
        calendar.year_month("month").alias("year_month"),
        calendar.season("month").alias("season"),
        "airline",
        "aircraft_type",
        "airport",
        "movements",
        percent("movements", group_total).alias("share_pct"),
    )
    return with_coordinates(shares, "airport", airport_directory)
