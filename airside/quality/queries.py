"""Entry points for running the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airside.quality import (
    clipping,
    codes,
    completeness,
    constraints,
    delays,
    reconcile,
)
from airside.sources.star import read_star
from airside.sources.tables import read_flights, read_polls


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored star schema's primary and natural keys are unique."""
    return constraints.unique_keys(read_star(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table's foreign keys are non-null and reference existing dimension rows."""
    return constraints.foreign_keys(read_star(spark, data_dir))


def model_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored star schema against the model's NOT NULL and maximum length constraints."""
    return constraints.column_rules(read_star(spark, data_dir))


def code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each IATA code is well formed and maps to at most one ICAO code and one name."""
    return codes.check_code_consistency(read_flights(spark, data_dir))


def airline_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airline code pairs that are linked by shared IATA or ICAO codes."""
    return codes.group_airline_codes(read_flights(spark, data_dir))


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys in Silver, whether exact duplicates or conflicting records."""
    return completeness.find_duplicate_flights(read_flights(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and blank values in each Silver column."""
    return completeness.null_profile(read_flights(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with data for each airport and month."""
    return completeness.compute_month_coverage(read_flights(spark, data_dir))


def delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose arrival delay is outside the IQR fences."""
    return delays.find_outliers(read_flights(spark, data_dir))


def arrival_delay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate arrival delays against the timestamps and replace those outside the tolerance."""
    return delays.repair_delays(read_flights(spark, data_dir))


def arrival_delay_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's mean arrival delay after removing outliers by sigma clipping."""
    return clipping.clipped_arrival_delays(read_flights(spark, data_dir))


def kpi_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's total with Silver and count the rows it excludes."""
    return reconcile.reconcile_marts(read_flights(spark, data_dir))


def star_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored star schema with Silver for each flight date."""
    return reconcile.reconcile_star(
        read_flights(spark, data_dir), read_star(spark, data_dir)
    )


def poll_settling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a flight's date and its last poll."""
    return completeness.compute_last_poll_lag(read_polls(spark, data_dir))
