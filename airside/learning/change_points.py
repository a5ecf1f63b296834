"""Detect persistent level shifts in an airline's traffic at an airport.

An airline's daily departures are modeled as Poisson with mean

    segment level  x  airline-specific month factor  x  daily exposure.

The month factors capture seasonality, including summer-only service, so a shift must be visible
against the same months of another year. Exposure is the airport's daily traffic relative to the
surrounding weeks; it accounts for weekday effects and outages. Days without any data are excluded.
Change points are added while they significantly improve the fit; those that revert within a year
are not reported.

With about a year of history or less, a level shift is indistinguishable from seasonality. Such
series are fitted without month factors, and their change points are reported as unconfirmed.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.analytics.departures import departures, count_departures
from airside.functions.measures import percent
from airside.model import FLIGHT_KEY, HOME_AIRPORTS
from airside.operators.sizing import repartition_if_small
from airside.sources.storage import checkpoint_to_shared_folder

# Minimum segment length in days with data, and calendar days within which a change must not revert.
MIN_SEGMENT_DAYS = 56
PERSISTENCE_DAYS = 365

# Minimum likelihood-ratio statistic (twice the log-likelihood gain) for a change point. Fewer than
# one in a thousand stationary two-year series reach it by chance.
MIN_EVIDENCE = 24.0

# Minimum coefficient of variation of daily counts, regardless of volume. Without it, small model
# errors would be detected as change points for large airlines.
MIN_DISPERSION = 0.25

# Minimum ratio of the higher to the lower level at a change point.
MIN_RATIO = 1.25

# A level below this fraction of the other level is treated as no service.
NEGLIGIBLE_RATIO = 0.05

# Exposure is a day's traffic divided by the centered rolling median over this many days.
BASELINE_WINDOW_DAYS = 29

# Change point pairs are searched on a grid of this many evenly spaced days, then refined.
PAIR_GRID_SIZE = 60

FIT_ITERATIONS = 15

_CHANGE_POINT_SCHEMA = (
    "airport string, airline string, day int, daily_before double, daily_after double,"
    " evidence double, is_confirmed boolean"
)


def _fit(
    counts: np.ndarray, exposure: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit arrays shaped (..., segment, month); return levels, month factors and log-likelihood."""
    month_factors = np.ones_like(counts[..., :1, :])
    for _ in range(FIT_ITERATIONS):
        levels = _safe_divide(
            counts.sum(-1, keepdims=True),
            (exposure * month_factors).sum(-1, keepdims=True),
        )
        month_factors = _safe_divide(
            counts.sum(-2, keepdims=True), (exposure * levels).sum(-2, keepdims=True)
        )
    log_likelihood = (counts * np.log(np.maximum(levels * month_factors, 1e-300))).sum(
        (-2, -1)
    )
    return levels[..., 0], month_factors[..., 0, :], log_likelihood


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1e-300)


class _DepartureSeries:
    """Daily departures for one airline at one airport. ``edges`` are the segment boundaries."""

    def __init__(
        self, counts: np.ndarray, exposure: np.ndarray, month: np.ndarray
    ) -> None:
        self.counts = counts
        self.exposure = exposure
        self.month = month - 1
        by_month = [
            daily[:, None] * np.eye(12)[self.month] for daily in (counts, exposure)
        ]
        self.running = [
            np.vstack([np.zeros(12), matrix.cumsum(0)]) for matrix in by_month
        ]

    def fit(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _fit(
            *[np.diff(prefix_sums[edges], axis=-2) for prefix_sums in self.running]
        )

    def daily_levels(self, edges: np.ndarray) -> np.ndarray:
        """Return the seasonally adjusted daily departures for each segment."""
        levels, month_factors, _ = self.fit(edges)
        return levels * np.average(month_factors[self.month], weights=self.exposure)

    def evidence(self, edges: np.ndarray, baseline_edges: np.ndarray) -> float:
        """Return the scaled likelihood-ratio statistic of ``edges`` against ``baseline_edges``."""
        levels, month_factors, log_likelihood = self.fit(baseline_edges)
        expected = (
            np.repeat(levels, np.diff(baseline_edges))
            * month_factors[self.month]
            * self.exposure
        )
        # Scale the statistic down when daily counts are overdispersed.
        observed_variance = (np.diff(self.counts - expected) ** 2).sum() / 2
        min_variance = ((MIN_DISPERSION * expected) ** 2).sum()
        dispersion = max(
            1.0, _safe_divide(max(observed_variance, min_variance), expected.sum())
        )
        return 2 * (self.fit(edges)[2] - log_likelihood) / dispersion

    def with_best(self, edges: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return ``edges`` extended with the best-fitting row of ``candidates``.

        The edges are unchanged if no candidate satisfies the minimum segment length.
        """
        segmentations = np.sort(
            np.column_stack([np.tile(edges, (len(candidates), 1)), candidates])
        )
        segmentations = segmentations[np.diff(segmentations).min(1) >= MIN_SEGMENT_DAYS]
        return (
            segmentations[self.fit(segmentations)[2].argmax()]
            if len(segmentations)
            else edges
        )

    def find_edges(self) -> np.ndarray:
        """Greedily add change points while they significantly improve the fit.

        Pairs are also tested, since a single change point would misread a service pause as growth
        a year later.
        """
        days = np.arange(len(self.counts))
        edges = np.array([0, len(self.counts)])
        grid = days[:: len(days) // PAIR_GRID_SIZE + 1]
        while (
            self.evidence(best_single := self.with_best(edges, days), edges)
            >= MIN_EVIDENCE
        ):
            best_pair = self.with_best(edges, np.array(list(combinations(grid, 2))))
            edges = (
                best_pair
                if self.evidence(best_pair, best_single) >= MIN_EVIDENCE
                else best_single
            )
            for edge in edges[1:-1]:
                edges = self.with_best(edges[edges != edge], days)
        return edges


def _detect_persistent_changes(
    calendars: dict[str, pd.DataFrame], daily_counts: pd.DataFrame
) -> pd.DataFrame:
    airport, airline = daily_counts[["airport", "airline"]].iloc[0]
    calendar = calendars[airport]
    counts = daily_counts.set_index("day")["departures"].reindex(
        calendar["day"], fill_value=0
    )
    use_seasonality = calendar["day_of_year"].duplicated().sum() >= MIN_SEGMENT_DAYS
    month = (
        calendar["month"].to_numpy() if use_seasonality else np.ones(len(calendar), int)
    )
    series = _DepartureSeries(
        counts.to_numpy(float), calendar["exposure"].to_numpy(), month
    )
    edges = series.find_edges()
    levels = series.daily_levels(edges)
    starts = calendar["day"].to_numpy()[edges[:-1]]
    ends = calendar["day"].to_numpy()[edges[1:] - 1]
    changes = []
    for index in range(1, len(levels)):
        before, after = levels[index - 1], levels[index]
        in_window = (starts < starts[index] + PERSISTENCE_DAYS) & (
            ends > starts[index] - PERSISTENCE_DAYS
        )
        is_closer_to_new_level = np.abs(levels - after) < np.abs(levels - before)
        is_persistent = (is_closer_to_new_level == (starts >= starts[index]))[
            in_window
        ].all()
        meets_min_ratio = max(before, after) >= MIN_RATIO * min(before, after)
        evidence = series.evidence(edges, np.delete(edges, index))
        if is_persistent and meets_min_ratio and evidence >= MIN_EVIDENCE:
            changes.append(
                (
                    airport,
                    airline,
                    starts[index],
                    before,
                    after,
                    evidence,
                    use_seasonality,
                )
            )
    return pd.DataFrame(changes, columns=range(7))


def _build_airport_calendars(daily_counts: DataFrame) -> dict[str, pd.DataFrame]:
    """Map each airport to its sorted observed days, with their month and exposure."""
    totals = daily_counts.groupBy("airport", "day").agg(
        F.sum("departures").alias("everyone")
    )
    date = F.date_from_unix_date("day")
    with_date_parts = totals.withColumns(
        {"month": F.month(date), "day_of_year": F.dayofyear(date)}
    )
    calendars = {}
    for airport, calendar in (
        with_date_parts.toPandas().sort_values("day").groupby("airport")
    ):
        baseline = (
            calendar["everyone"]
            .rolling(BASELINE_WINDOW_DAYS, min_periods=1, center=True)
            .median()
        )
        calendars[airport] = calendar.assign(exposure=calendar["everyone"] / baseline)
    return calendars


def detect_change_points(
    flights: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return one row per persistent change, with seasonally adjusted daily rates before and after.

    ``change`` is entered, left, grew or shrank. Flights are deduplicated by key, so repeated loads
    count once. Each group holds one airline's daily counts at one airport. The airport calendars
    (one row per day) are sent to the tasks in the UDF closure.
    """
    day = F.unix_date("flight_date").alias("day")
    deduplicated = (
        departures(flights, airports)
        .select("airport", "airline", *FLIGHT_KEY)
        .distinct()
    )
    daily_counts = checkpoint_to_shared_folder(
        count_departures(deduplicated, "airport", "airline", day)
    )
    calendars = _build_airport_calendars(daily_counts)

    def detect_group_changes(group: pd.DataFrame) -> pd.DataFrame:
        return _detect_persistent_changes(calendars, group)

    group_keys = ["airport", "airline"]
    changes = (
        repartition_if_small(daily_counts, *group_keys)
        .groupBy(*group_keys)
        .applyInPandas(detect_group_changes, _CHANGE_POINT_SCHEMA)
    )
    before = F.col("daily_before")
    after = F.col("daily_after")
    change_type = (
        F.when(before < after * NEGLIGIBLE_RATIO, "entered")
        .when(after < before * NEGLIGIBLE_RATIO, "left")
        .when(after > before, "grew")
        .otherwise("shrank")
    )
    return changes.select(
        "airport",
        "airline",
        F.date_from_unix_date("day").alias("change_date"),
        change_type.alias("change"),
        before,
        after,
        F.when(change_type != "entered", percent(after - before, before)).alias(
            "change_pct"
        ),
        "evidence",
        "is_confirmed",
    )
