"""Time series analysis of traffic: patterns, peaks, growth and anomalies.

Flights are pre-aggregated by day or month, so window partition sizes are bounded by the date range.
"""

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
    count_departures,
)
from airside.functions import calendar
from airside.functions.measures import percent, row_count
from airside.model import HOME_AIRPORTS
from airside.operators.spines import (
    build_date_spine,
    build_label_spine,
    fill_missing_counts,
)
from airside.sources.storage import checkpoint_to_shared_folder

ALL_AIRPORTS = "ALL"


def _explode_by_grain(daily: DataFrame) -> DataFrame:
    """Expand each daily row to one row per ``grain`` (day, month, season) with its ``period``."""
    periods = {
        "day": F.col("flight_date").cast("string"),
        "month": calendar.year_month("flight_date"),
        "season": calendar.season("flight_date"),
    }
    return daily.withColumns(periods).unpivot(
        daily.columns, list(periods), "grain", "period"
    )


def _with_departures_per_day(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "departures_per_day", F.col("departures") / F.col("active_days")
    )


def aggregate_by_day_month_season(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compute departures, cancellations and departures per active day by day, month and season."""
    exploded = _explode_by_grain(
        aggregate_departures(departures(flights, airports), "flight_date")
    )
    measures = [*sum_columns("departures", "cancelled"), row_count("active_days")]
    return _with_departures_per_day(exploded.groupBy("grain", "period").agg(*measures))


def get_peak_periods(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return each airport's busiest day, month and season, including ties."""
    exploded = _explode_by_grain(
        count_departures(departures(flights, airports), "airport", "flight_date")
    )
    period_totals = exploded.groupBy("airport", "grain", "period").agg(
        *sum_columns("departures")
    )
    grain_window = Window.partitionBy("airport", "grain")
    period_stats = period_totals.withColumns(
        {
            "share_pct": percent("departures", F.sum("departures").over(grain_window)),
            "most": F.max("departures").over(grain_window),
        }
    )
    return period_stats.filter(F.col("departures") == F.col("most")).drop("most")


def rank_weekdays(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Rank all seven days of the week by departures, per airport and overall (``ALL``)."""
    weekday = calendar.weekday_name("flight_date").alias("day_of_week")
    counts = (
        count_departures(departures(flights, airports), "airport", weekday)
        .withColumn("airport", F.explode(F.array("airport", F.lit(ALL_AIRPORTS))))
        .groupBy("airport", "day_of_week")
        .agg(*sum_columns("departures"))
    )
    spine = build_label_spine(
        flights.sparkSession,
        airport=[*airports, ALL_AIRPORTS],
        day_of_week=calendar.WEEKDAYS,
    )
    airport_window = Window.partitionBy("airport")
    return fill_missing_counts(counts, spine, "departures").withColumns(
        {
            "day_rank": F.rank().over(airport_window.orderBy(F.desc("departures"))),
            "share_pct": percent(
                "departures", F.sum("departures").over(airport_window)
            ),
        }
    )


def compare_weekday_and_weekend(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compare weekday and weekend traffic per active day, to adjust for unequal day counts."""
    counts = (
        aggregate_departures(departures(flights, airports), "airport", "flight_date")
        .groupBy("airport", calendar.is_weekend("flight_date").alias("is_weekend"))
        .agg(*sum_columns("departures", "cancelled"), row_count("active_days"))
    )
    return (
        _with_departures_per_day(counts)
        .select("*", cancellation_rate())
        .drop("cancelled")
    )


def _fill_date_gaps(
    counts: DataFrame, date_col: str, step: str, airports: Sequence[str]
) -> DataFrame:
    """Zero-fill counts for missing airport and date pairs between the first and last date."""
    counts = checkpoint_to_shared_folder(counts)
    spine = build_date_spine(counts, date_col, step, "airport", airports)
    return fill_missing_counts(counts, spine, *counts.drop("airport", date_col).columns)


def compute_monthly_growth(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Compute month-over-month and year-over-year growth in departures per airport."""
    monthly = count_departures(
        departures(flights, airports), "airport", first_of_month()
    )
    airport_window = Window.partitionBy("airport").orderBy("month")
    with_lags = _fill_date_gaps(monthly, "month", "month", airports).select(
        "airport",
        calendar.year_month("month").alias("year_month"),
        "departures",
        F.lag("departures", 1).over(airport_window).alias("previous_month"),
        F.lag("departures", 12).over(airport_window).alias("previous_year"),
    )
    baselines = {period: F.col(f"previous_{period}") for period in ("month", "year")}
    current = F.col("departures")
    return with_lags.withColumns(
        {
            f"{period}_growth_pct": percent(current - prior, prior)
            for period, prior in baselines.items()
        }
    )


def compute_activity_trend(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Count monthly departures and arrivals per airport, with three-month moving averages."""
    is_arrival = F.col("is_arrival")
    monthly = (
        get_movements(flights.dropna(subset="flight_date"))
        .filter(F.col("airport").isin(*airports))
        .groupBy("airport", first_of_month())
        .agg(
            F.count_if(~is_arrival).alias("departures"),
            F.count_if(is_arrival).alias("arrivals"),
        )
    )
    rolling_window = Window.partitionBy("airport").orderBy("month").rowsBetween(-2, 0)
    return _fill_date_gaps(monthly, "month", "month", airports).select(
        "airport",
        calendar.year_month("month").alias("year_month"),
        "departures",
        "arrivals",
        F.avg("departures").over(rolling_window).alias("departures_avg3"),
        F.avg("arrivals").over(rolling_window).alias("arrivals_avg3"),
    )


def flag_anomalous_days(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS, tolerance: float = 0.5
) -> DataFrame:
    """Flag days whose departures deviate from the same weekday's median over the prior four weeks.

    ``tolerance`` is the maximum allowed deviation, as a fraction of that median.
    """
    daily = count_departures(departures(flights, airports), "airport", "flight_date")
    airport_window = Window.partitionBy("airport").orderBy("flight_date")
    weekly_lags = F.array(
        *[F.lag("departures", days).over(airport_window) for days in (7, 14, 21, 28)]
    )
    with_lags = _fill_date_gaps(daily, "flight_date", "day", airports).withColumn(
        "weeks", weekly_lags
    )
    sorted_lags = F.array_sort("weeks")
    median = (sorted_lags[1] + sorted_lags[2]) / 2
    return with_lags.filter(F.col("weeks")[3].isNotNull()).select(
        "airport",
        "flight_date",
        "departures",
        median.alias("usual"),
        (F.abs(F.col("departures") - median) > median * tolerance).alias("is_unusual"),
    )


def roll_up_cancellations(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Aggregate cancellations by day, with monthly and yearly subtotals and a grand total."""
    date = F.col("flight_date")
    daily = aggregate_departures(departures(flights, airports), date).withColumns(
        {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}
    )
    level = F.get(
        F.lit(["day", "month", "year", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        daily.rollup("year", "month", "day")
        .agg(level.alias("level"), *sum_columns("departures", "cancelled"))
        .select(
            "level",
            "year",
            "month",
            "day",
            "departures",
            "cancelled",
            cancellation_rate(),
        )
    )
