"""Detect and repair bad arrival delays; values in the source feed can be off by days or a year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions import calendar
from airside.model import FLIGHT_KEY
from airside.operators.quantiles import exact_quantiles

IQR_MULTIPLIER = 1.5
TOLERANCE_MINUTES = 60


def find_outliers(
    flights: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Find arrived flights whose delay is more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    The fences are computed first and passed to the second scan as literals.
    """
    arrived = flights.dropna(subset="arr_actual")
    q1, q3 = exact_quantiles(arrived, "arr_delay", [0.25, 0.75]) or (0.0, 0.0)
    lower = q1 - iqr_multiplier * (q3 - q1)
    upper = q3 + iqr_multiplier * (q3 - q1)
    delay = F.col("arr_delay")
    return arrived.filter((delay < lower) | (delay > upper)).select(
        *FLIGHT_KEY,
        delay,
        F.when(delay < lower, "low").otherwise("high").alias("side"),
        F.lit(lower).alias("lower_fence"),
        F.lit(upper).alias("upper_fence"),
    )


def repair_delays(flights: DataFrame, tolerance: int = TOLERANCE_MINUTES) -> DataFrame:
    """Recompute delays from timestamps, replacing those off by more than ``tolerance`` minutes."""
    reported = F.col("arr_delay")
    computed = calendar.minutes_between("arr_scheduled", "arr_actual")
    is_repaired = F.coalesce(F.abs(computed - reported) > tolerance, F.lit(False))
    return flights.select(
        *FLIGHT_KEY,
        reported,
        computed.alias("computed_delay"),
        F.when(is_repaired, computed).otherwise(reported).alias("repaired_delay"),
        is_repaired.alias("is_repaired"),
    )
