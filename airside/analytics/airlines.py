"""Airline comparisons: traffic volume, cancellations and market share changes by airport."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.analytics.departures import (
    cancellation_rate,
    departures,
    first_of_month,
    sum_columns,
    aggregate_departures,
    count_departures,
)
from airside.functions import calendar
from airside.functions.measures import percent, total
from airside.model import HOME_AIRPORTS
from airside.operators.ranking import top_n_per_group, with_rank, with_group_total
from airside.sources.storage import checkpoint_to_shared_folder

DEFAULT_TOP_N = 10

# Below this many departures a cancellation rate is too noisy to rank.
MIN_FLIGHTS = 2000


def get_top_airlines_per_airport(
    flights: DataFrame,
    airports: Sequence[str] = HOME_AIRPORTS,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each airport's busiest airlines, with their share of its total departures."""
    counts = checkpoint_to_shared_folder(
        count_departures(departures(flights, airports), "airport", "airline")
    )
    top_airlines = top_n_per_group(
        counts, limit, [F.desc("departures"), "airline"], ["airport"]
    )
    totals = counts.groupBy("airport").agg(F.sum("departures").alias("everyone"))
    return top_airlines.join(totals, "airport").select(
        "airport",
        "position",
        "airline",
        "departures",
        percent("departures", "everyone").alias("share_pct"),
    )


def rank_by_cancellations(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Rank airlines by cancellation count, excluding those with no cancellations."""
    counts = aggregate_departures(departures(flights, airports), "airline").filter(
        F.col("cancelled") > 0
    )
    counts = with_group_total(
        checkpoint_to_shared_folder(counts), "everyone", "cancelled"
    )
    return with_rank(counts, "cancelled_rank", "cancelled").select(
        "airline",
        "cancelled",
        "departures",
        "cancelled_rank",
        percent("cancelled", "everyone").alias("share_pct"),
    )


def get_extreme_cancellation_rates(
    flights: DataFrame,
    airports: Sequence[str] = HOME_AIRPORTS,
    min_flights: int = MIN_FLIGHTS,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the airlines with the highest and lowest cancellation rates.

    Only airlines with at least ``min_flights`` departures are ranked.
    """
    counts = aggregate_departures(departures(flights, airports), "airline")
    rates = counts.filter(F.col("departures") >= min_flights).select(
        F.explode(F.lit(["highest", "lowest"])).alias("side"), "*", cancellation_rate()
    )
    rate = F.col("cancellation_rate_pct")
    sort_key = F.when(F.col("side") == "highest", -rate).otherwise(rate)
    ranked = top_n_per_group(rates, limit, [sort_key, "airline"], ["side"])
    return ranked.select("side", "position", *counts.columns, rate)


def compare_rates_to_overall(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Rank airlines by volume and compare their cancellation rates to the overall rate."""
    counts = checkpoint_to_shared_folder(
        aggregate_departures(departures(flights, airports), "airline")
    )
    overall_rate = counts.agg(percent(F.sum("cancelled"), F.sum("departures"))).scalar()
    rates = with_rank(counts, "volume_rank", "departures").select(
        "airline",
        "departures",
        "volume_rank",
        cancellation_rate(),
        overall_rate.alias("overall_rate_pct"),
    )
    difference = F.col("cancellation_rate_pct") - F.col("overall_rate_pct")
    return rates.withColumn("difference_points", difference)


def build_airport_matrix(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Pivot flight count, cancellation rate and mean delay by airport, with one row per airline."""
    measures = []
    for airport in airports:
        is_at_airport = F.col("airport") == airport
        prefix = airport.lower()
        flight_count = F.count_if(is_at_airport)
        cancelled_count = F.count_if(is_at_airport & F.col("is_cancelled"))
        measures += [
            flight_count.alias(f"{prefix}_flights"),
            percent(cancelled_count, flight_count).alias(f"{prefix}_cancel_pct"),
            F.avg(F.when(is_at_airport, F.col("dep_delay"))).alias(
                f"{prefix}_avg_delay"
            ),
        ]
    return departures(flights, airports).groupBy("airline").agg(*measures)


def compute_cancellation_trend(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compute monthly and year-to-date cancellations per airline and airport."""
    monthly = aggregate_departures(
        departures(flights, airports), "airline", "airport", first_of_month()
    )
    ytd_window = Window.partitionBy("airline", "airport", F.year("month")).orderBy(
        "month"
    )
    cancelled_ytd = F.sum("cancelled").over(ytd_window)
    return monthly.select(
        "airline",
        "airport",
        calendar.year_month("month").alias("year_month"),
        "departures",
        "cancelled",
        cancellation_rate(),
        cancelled_ytd.alias("cancelled_ytd"),
        percent(cancelled_ytd, F.sum("departures").over(ytd_window)).alias(
            "rate_ytd_pct"
        ),
    )


def compute_mix_shift(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compare airline shares per airport quarter over quarter, labelled entered, left or stayed."""
    quarter_start = F.trunc("flight_date", "quarter").alias("start")
    quarterly = checkpoint_to_shared_folder(
        count_departures(
            departures(flights, airports), "airport", "airline", quarter_start
        )
    )
    # Shift counts forward one quarter so that airlines that left still get a row.
    shifted = quarterly.select(
        "airport",
        "airline",
        F.add_months("start", 3).alias("start"),
        F.col("departures").alias("previous_departures"),
    )
    first_quarter, last_quarter = (
        quarterly.agg(agg_fn("start")).scalar() for agg_fn in (F.min, F.max)
    )
    count_columns = ["departures", "previous_departures"]
    quarter_pairs = (
        quarterly.unionByName(shifted, allowMissingColumns=True)
        .filter((F.col("start") > first_quarter) & (F.col("start") <= last_quarter))
        .groupBy("airport", "airline", "start")
        .agg(*[total(name).alias(name) for name in count_columns])
    )
    totals = quarter_pairs.groupBy("airport", "start").agg(*sum_columns(*count_columns))
    totals = totals.toDF("airport", "start", "now", "before")
    change_type = (
        F.when(F.col("previous_departures") == 0, "entered")
        .when(F.col("departures") == 0, "left")
        .otherwise("stayed")
    )
    return quarter_pairs.join(totals, ["airport", "start"]).select(
        "airport",
        "airline",
        calendar.year_quarter("start").alias("quarter"),
        *count_columns,
        percent("departures", "now").alias("share_pct"),
        percent("previous_departures", "before").alias("previous_share_pct"),
        change_type.alias("movement"),
    )
