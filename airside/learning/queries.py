"""Predefined model queries over a data folder. Predictive models use a time-based holdout split."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from airside.learning import aircraft_types, change_points, departure_models, forecast
from airside.sources.tables import read_flights

HELD_OUT_FROM = datetime.date(2024, 7, 1)
FORECAST_FROM = datetime.date(2024, 12, 4)


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each held-out departure."""
    return departure_models.cancellation_risk(
        read_flights(spark, data_dir), HELD_OUT_FROM
    )


def departure_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delay of each held-out departure."""
    return departure_models.expected_delay(read_flights(spark, data_dir), HELD_OUT_FROM)


def aircraft_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the aircraft type of each held-out flight."""
    return aircraft_types.impute_types(read_flights(spark, data_dir), HELD_OUT_FROM)


def daily_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily departures per airport, alongside actual counts."""
    return forecast.forecast_daily_departures(
        read_flights(spark, data_dir), FORECAST_FROM
    )


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when an airline entered or left an airport, or its traffic shifted persistently."""
    return change_points.detect_change_points(read_flights(spark, data_dir))
