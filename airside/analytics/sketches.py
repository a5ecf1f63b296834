"""Approximate aggregations using mergeable sketches, with bounded memory for any group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.analytics.departures import departures, first_of_month, sum_columns
from airside.functions import calendar
from airside.functions.measures import row_count
from airside.model import HOME_AIRPORTS

PERCENTILES = (50, 90, 99)

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

DISTINCT_COUNT_COLUMNS = {
    "aircraft": "aircraft_registration",
    "flight_codes": "flight_iata",
    "destinations": "arr_iata",
}


def estimate_delay_percentiles(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Estimate median and tail delay percentiles of departed flights per airline and airport."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    delay_percentiles = F.percentile_approx("dep_delay", quantiles, PERCENTILE_ACCURACY)
    delay_stats = (
        departures(flights, airports)
        .dropna(subset="dep_actual")
        .groupBy("airport", "airline")
        .agg(row_count("flights"), delay_percentiles.alias("delays"))
    )
    estimates = {f"p{p}": F.col("delays")[index] for index, p in enumerate(PERCENTILES)}
    return delay_stats.withColumns(estimates).drop("delays")


def estimate_distinct_activity(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Estimate distinct aircraft, flight codes and destinations per airport, monthly and overall.

    The overall (``all``) estimate merges the monthly sketches, so the flights are scanned once.
    """
    # HLL sketches ignore empty strings, which are valid values here, so hash them to be counted.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(source), F.xxhash64(source)), HLL_LG_CONFIG_K
        ).alias(name)
        for name, source in DISTINCT_COUNT_COLUMNS.items()
    ]
    monthly = (
        departures(flights, airports)
        .groupBy("airport", first_of_month())
        .agg(row_count("departures"), *sketches)
    )
    periods = F.explode(F.array(calendar.year_month("month"), F.lit("all")))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return (
        monthly.withColumn("year_month", periods)
        .groupBy("airport", "year_month")
        .agg(*sum_columns("departures"), *estimates)
    )
