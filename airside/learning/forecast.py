"""Forecast daily departures from each airport's trend and weekly and yearly seasonality."""

import datetime
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.analytics.departures import departures, count_departures
from airside.model import HOME_AIRPORTS
from airside.operators.spines import build_label_spine, fill_missing_counts

HORIZON_DAYS = 28

# Sample weights decay exponentially with age, halving every year.
HALF_LIFE_DAYS = 365

# Longer gaps between flights are treated as missing data, regardless of airport size.
MAX_GAP_DAYS = 21

# A daily count above or below the expected count by this factor is treated as a feed error.
OUTLIER_RATIO = 2.0

# Window of the centered rolling median used to detect outliers before the first fit.
BASELINE_WINDOW_DAYS = 57

# The fit is rescaled to recent traffic, with a prior that damps the adjustment at low volumes.
RECENT_DAYS = 42
PRIOR_FLIGHTS = 200

# Log-scale standard deviation of the prior shrinking trend, weekday and month effects toward zero.
PRIOR_SPREAD = 0.15
NEWTON_STEPS = 25


def _build_design_matrix(dates: np.ndarray, years: np.ndarray) -> np.ndarray:
    weekdays = np.eye(7)[dates.astype(int) % 7]
    months = np.eye(12)[dates.astype("datetime64[M]").astype(int) % 12]
    return np.column_stack([np.ones(len(dates)), years, weekdays, months])


def _fit_poisson(
    design: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    penalty = np.diag([1e-9] + [PRIOR_SPREAD**-2] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(np.average(counts, weights=weights) + 1e-9)
    for _ in range(NEWTON_STEPS):
        expected = np.exp(design @ coefficients)
        gradient = design.T @ (weights * (counts - expected)) - penalty @ coefficients
        neg_hessian = design.T @ (design * (weights * expected)[:, None]) + penalty
        coefficients += np.clip(np.linalg.solve(neg_hessian, gradient), -1, 1)
    return coefficients


def _get_covered_days(observed_offsets: np.ndarray, max_gap_days: int) -> np.ndarray:
    """Return the day offsets covered by the feed: observed days and short gaps between them."""
    gaps = np.diff(observed_offsets, append=0)
    lengths = np.where(gaps <= max_gap_days, gaps, 1)
    return np.repeat(
        observed_offsets - np.cumsum(lengths) + lengths, lengths
    ) + np.arange(lengths.sum())


def _is_outlier(counts: np.ndarray, expected: np.ndarray, ratio: float) -> np.ndarray:
    """Flag days beyond normal traffic variation and noise, such as outages and duplicate loads."""
    exceeds_ratio = (counts < expected / ratio) | (counts > expected * ratio)
    # The square root of a Poisson count has a standard deviation of about 0.5 regardless of volume.
    return exceeds_ratio & (np.abs(np.sqrt(counts) - np.sqrt(expected)) > 2)


def _forecast_series(
    history: pd.Series, start: datetime.date, days: int, outlier_ratio: float
) -> np.ndarray:
    """Forecast ``days`` days from ``start``, given counts for covered days indexed by offset."""
    if history.empty:
        return np.zeros(days)
    counts = history.to_numpy(float)
    offsets = np.append(history.index, range(days))
    # Gaps carry no information, so cap each at one year for the trend and weight decay.
    elapsed = np.cumsum(
        np.minimum(np.diff(offsets, prepend=offsets[0]), HALF_LIFE_DAYS)
    )
    elapsed -= elapsed[len(counts)]
    train_design, forecast_design = np.split(
        _build_design_matrix(np.datetime64(start) + offsets, elapsed / 365),
        [len(counts)],
    )
    decay_weights = 0.5 ** (-elapsed[: len(counts)] / HALF_LIFE_DAYS)

    expected = (
        history.rolling(BASELINE_WINDOW_DAYS, min_periods=1, center=True)
        .median()
        .to_numpy()
    )
    for _ in range(2):
        is_inlier = ~_is_outlier(counts, expected, outlier_ratio)
        if not counts[is_inlier].any():
            is_inlier[:] = True
        coefficients = _fit_poisson(
            train_design[is_inlier], counts[is_inlier], decay_weights[is_inlier]
        )
        expected = np.exp(train_design @ coefficients)
    recent = np.flatnonzero(is_inlier)[-RECENT_DAYS:]
    scale = (counts[recent].sum() + PRIOR_FLIGHTS) / (
        expected[recent].sum() + PRIOR_FLIGHTS
    )
    return scale * np.exp(forecast_design @ coefficients)


def _forecast_airport(
    daily_counts: pd.DataFrame,
    start: datetime.date,
    days: int,
    max_gap_days: int,
    outlier_ratio: float,
) -> pd.DataFrame:
    """Return one airport's forecast and actuals, given departures by ``offset`` from ``start``."""
    counts_by_offset = daily_counts.set_index("offset")["departures"]
    observed_offsets = np.sort(counts_by_offset.index[counts_by_offset.index < 0])
    history = counts_by_offset.reindex(
        _get_covered_days(observed_offsets, max_gap_days), fill_value=0
    )
    return pd.DataFrame(
        {
            "airport": daily_counts["airport"].iloc[0],
            "offset": range(days),
            "departures": counts_by_offset.reindex(
                range(days), fill_value=0
            ).to_numpy(),
            "forecast": _forecast_series(history, start, days, outlier_ratio),
        }
    )


def forecast_daily_departures(
    flights: DataFrame,
    start: datetime.date,
    days: int = HORIZON_DAYS,
    airports: Sequence[str] = HOME_AIRPORTS,
    max_gap_days: int = MAX_GAP_DAYS,
    outlier_ratio: float = OUTLIER_RATIO,
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier flights, alongside actual counts.

    Spark aggregates flights by day, so each airport's task receives only its full history of daily
    counts. Gaps longer than ``max_gap_days`` are treated as missing data rather than zeros. Days
    that deviate from the expected count by a factor of ``outlier_ratio``, and by more than random
    noise, are excluded as outliers.
    """
    offset = F.datediff("flight_date", F.lit(start)).alias("offset")
    departures_in_range = departures(flights, airports).where(
        F.col("flight_date") < start + datetime.timedelta(days)
    )

    def forecast_group(daily_counts: pd.DataFrame) -> pd.DataFrame:
        return _forecast_airport(daily_counts, start, days, max_gap_days, outlier_ratio)

    by_airport = count_departures(departures_in_range, "airport", offset).groupBy(
        "airport"
    )
    forecasts = by_airport.applyInPandas(
        forecast_group, "airport string, offset int, departures long, forecast double"
    )
    spine = build_label_spine(
        flights.sparkSession, airport=airports, offset=range(days)
    )
    return fill_missing_counts(forecasts, spine, "departures", "forecast").select(
        "airport",
        F.date_add(F.lit(start), "offset").alias("flight_date"),
        "departures",
        "forecast",
    )
