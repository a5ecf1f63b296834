"""Analytics queries that run on a data directory. Any output is written to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import (
    airlines,
    airports,
    dashboard,
    departures,
    marts,
    operations,
    periods,
    report,
    sketches,
)
from airside.analytics.selection import Selection
from airside.functions.text import UNKNOWN
from airside.sources import csv, storage
from airside.sources.star import read_star
from airside.sources.tables import read_flights, read_table

SAVED_SELECTIONS = {
    "all": Selection(),
    "jfk_2022": Selection(airports=["JFK"], years=[2022]),
    "lga_isp_winter": Selection(airports=["LGA", "ISP"], seasons=["Winter"]),
    "unknown_airline_march": Selection(airlines=[UNKNOWN], months=[3]),
    "type_q_r": Selection(aircraft_types=["Q", "R"]),
}

# The KPI tiles must also handle a selection that matches no flights.
KPI_SELECTIONS = SAVED_SELECTIONS | {"year_1990": Selection(years=[1990])}


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all departures from the home airports with the standard analysis columns."""
    return departures.analysis_view(read_flights(spark, data_dir))


def kpi_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, mean delay and cancellations per home airport."""
    return marts.kpi_by_airport(read_flights(spark, data_dir))


def kpi_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, mean delay and cancellations per airline at the home airports."""
    return marts.kpi_by_airline(read_flights(spark, data_dir))


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per calendar month."""
    return marts.flights_by_month(read_flights(spark, data_dir))


def flights_by_season_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by season and day of the week."""
    return marts.flights_by_season_day(read_flights(spark, data_dir))


def airport_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the home airports by volume and cancellations."""
    return airports.compare_airports(read_flights(spark, data_dir))


def observed_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much imputing unknown delays as zero lowers each airport's mean delay."""
    return airports.compute_observed_delay(read_flights(spark, data_dir))


def arrivals_vs_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures at every airport."""
    return airports.compare_arrivals_and_departures(read_flights(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic by destination for each home airport."""
    return airports.compute_route_stats(read_flights(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by airline, airport and aircraft, with all subtotals."""
    return airports.activity_cube(read_flights(spark, data_dir))


def top_airlines_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airlines at each home airport."""
    return airlines.get_top_airlines_per_airport(read_flights(spark, data_dir))


def most_cancelled_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by cancellation count."""
    return airlines.rank_by_cancellations(read_flights(spark, data_dir))


def highest_lowest_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest and ten lowest cancellation rates among large airlines."""
    return airlines.get_extreme_cancellation_rates(read_flights(spark, data_dir))


def airline_rate_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cancellation rates of large airlines with the overall rate."""
    return airlines.compare_rates_to_overall(read_flights(spark, data_dir))


def airline_airport_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each airline's performance by home airport."""
    return airlines.build_airport_matrix(read_flights(spark, data_dir))


def airline_cancellation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date cancellations per airline and airport."""
    return airlines.compute_cancellation_trend(read_flights(spark, data_dir))


def traffic_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airline entries, exits and quarter-over-quarter changes in traffic share."""
    return airlines.compute_mix_shift(read_flights(spark, data_dir))


def traffic_by_day_month_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and cancellations by day, month and season."""
    return periods.aggregate_by_day_month_season(read_flights(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's busiest day, month and season."""
    return periods.get_peak_periods(read_flights(spark, data_dir))


def busiest_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by departures."""
    return periods.rank_weekdays(read_flights(spark, data_dir))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's average daily traffic on weekdays and weekends."""
    return periods.compare_weekday_and_weekend(read_flights(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per airport."""
    return periods.compute_monthly_growth(read_flights(spark, data_dir))


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly arrivals and departures, with moving averages."""
    return periods.compute_activity_trend(read_flights(spark, data_dir))


def unusual_traffic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that deviate from their weekday's baseline traffic, such as outages or surges."""
    return periods.flag_anomalous_days(read_flights(spark, data_dir))


def cancellations_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cancellations by day, month and year."""
    return periods.roll_up_cancellations(read_flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delay percentiles per airline and airport."""
    return sketches.estimate_delay_percentiles(read_flights(spark, data_dir))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of aircraft, flight codes and destinations."""
    return sketches.estimate_distinct_activity(read_flights(spark, data_dir))


def flight_concentration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source table for the traffic map."""
    directory = read_table(spark, data_dir, "airport_directory")
    return airports.build_concentration_map(read_flights(spark, data_dir), directory)


def route_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map lines and distances for routes from the home airports."""
    directory = read_table(spark, data_dir, "airport_directory")
    return airports.build_route_map(read_flights(spark, data_dir), directory)


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly on-time performance per airline and home airport."""
    return operations.compute_on_time_performance(read_flights(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each home airport's hours of the week, in local time, by departures."""
    directory = read_table(spark, data_dir, "airport_directory")
    return operations.rank_peak_hours(read_flights(spark, data_dir), directory)


def cancellation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days with abnormally high cancellations at a home airport."""
    return operations.detect_cancellation_episodes(read_flights(spark, data_dir))


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly flights, active days and block hours per known aircraft."""
    return operations.compute_aircraft_utilization(read_flights(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs as a single row and write them to CSV."""
    kpis = report.compute_kpi_summary(read_flights(spark, data_dir))
    return report.write_kpi_summary(
        kpis, storage.make_unique_folder_path(spark, "report")
    )


def traffic_report_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Silver to CSV and build the traffic report from the export."""
    folder = storage.make_unique_folder_path(spark, "report")
    csv.write_csv(read_flights(spark, data_dir), f"{folder}/silver.csv")
    return report.write_traffic_report(
        spark, f"{folder}/silver.csv", f"{folder}/tables"
    )


def traffic_report_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic report from the stored star schema."""
    return report.write_traffic_report(
        spark, data_dir, storage.make_unique_folder_path(spark, "report")
    )


def dashboard_filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for each saved selection."""
    return dashboard.compute_filtered_kpis(read_star(spark, data_dir), KPI_SELECTIONS)


def dashboard_filtered_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all dashboard charts for each saved selection."""
    return dashboard.build_filtered_charts(read_star(spark, data_dir), SAVED_SELECTIONS)


def flights_by_airline_airport_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in the stored star schema by airline, by airport and by month."""
    return dashboard.build_basic_charts(read_star(spark, data_dir))


def airline_month_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's flights in the stored star schema by month and quarter."""
    return dashboard.count_by_airline_month_quarter(read_star(spark, data_dir))
