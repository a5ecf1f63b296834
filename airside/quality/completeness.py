"""Uniqueness and completeness checks for Silver: duplicate flights, missing values and date gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from airside.analytics.departures import (
    departures,
    first_of_month,
    sum_columns,
    count_departures,
)
from airside.functions import calendar, parsing, text
from airside.functions.measures import percent, row_count
from airside.model import FLIGHT_KEY, HOME_AIRPORTS, TEXT
from airside.operators.lookup import lookup_join
from airside.operators.spines import build_date_spine, fill_missing_counts
from airside.plans.cleaning import flatten, prepare_for_deduplication
from airside.sources.storage import checkpoint_to_shared_folder


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Find flight keys with multiple rows; ``versions`` is 1 if the rows are exact duplicates.

    Duplicate keys are detected from the key columns alone, and only their rows are compared in full.
    """
    key_cols = ["flight_date", "flight_code", "dep_scheduled"]
    keyed_flights = flights.withColumn(
        "flight_code", text.normalize_code("flight_iata")
    )
    duplicate_keys = (
        keyed_flights.groupBy(*key_cols)
        .agg(row_count("row_count"))
        .filter(F.col("row_count") > 1)
    )
    duplicates = lookup_join(
        keyed_flights,
        checkpoint_to_shared_folder(duplicate_keys),
        key_cols,
        "inner",
        nulls_match=True,
    )
    return (
        duplicates.distinct()
        .groupBy(*key_cols, "row_count")
        .agg(row_count("versions"))
        .toDF(*FLIGHT_KEY, "row_count", "versions")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count, blank string count and missing percentage for each column."""

    def profile_column(field: StructField) -> Column:
        quoted_name = f"`{field.name}`"
        blank_count = (
            F.count_if(text.is_blank(quoted_name))
            if field.dataType == TEXT
            else F.lit(0)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            row_count("row_count"),
            F.count_if(F.isnull(quoted_name)).alias("null_count"),
            blank_count.cast("long").alias("blank_count"),
        )

    missing_count = F.col("null_count") + F.col("blank_count")
    return (
        df.agg(F.array(*map(profile_column, df.schema)).alias("profiles"))
        .select(F.inline("profiles"))
        .withColumn("missing_pct", percent(missing_count, "row_count"))
    )


def compute_month_coverage(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return the number of days with departures and the longest gap, per airport and month."""
    daily = count_departures(departures(flights, airports), "airport", "flight_date")
    days = daily.select("*", first_of_month(), F.dayofmonth("flight_date").alias("day"))
    previous_day = F.lag("day", 1, 0).over(
        Window.partitionBy("airport", "month").orderBy("day")
    )
    monthly = checkpoint_to_shared_folder(
        days.withColumn("gap_before", F.col("day") - previous_day - 1)
        .groupBy("airport", "month")
        .agg(
            F.count("*").cast("int").alias("days_present"),
            F.max("gap_before").alias("inner_gap"),
            F.max("day").alias("last_day"),
            *sum_columns("departures"),
        )
    )
    spine = build_date_spine(monthly, "month", "month", "airport", airports)
    days_in_month = F.dayofmonth(F.last_day("month"))
    return fill_missing_counts(monthly, spine, *monthly.columns[2:]).select(
        "airport",
        calendar.year_month("month").alias("year_month"),
        days_in_month.alias("days_in_month"),
        "days_present",
        F.greatest("inner_gap", days_in_month - F.col("last_day")).alias(
            "longest_gap_days"
        ),
        "departures",
        (F.col("days_present") == days_in_month).alias("is_complete"),
    )


def compute_last_poll_lag(polls: DataFrame) -> DataFrame:
    """Count flights by days from flight date to last poll, to size the refresh lookback window.

    ``settled_pct`` is the cumulative percentage of flights last polled within that many days.
    """
    records = prepare_for_deduplication(flatten(polls, "polled_at"))
    flights = records.groupBy(*FLIGHT_KEY).agg(F.max("polled_at").alias("last_poll"))
    lag_days = F.datediff(
        calendar.utc_date("last_poll"), parsing.parse_date("flight_date")
    )
    counts = (
        flights.groupBy(lag_days.alias("days_after_flight"))
        .agg(row_count("flights"))
        .dropna()
    )
    # Both unpartitioned windows stay small because there is only one row per day of lag.
    global_window = Window.partitionBy()
    cumulative_flights = F.sum("flights").over(
        global_window.orderBy("days_after_flight")
    )
    return counts.withColumn(
        "settled_pct", percent(cumulative_flights, F.sum("flights").over(global_window))
    )
