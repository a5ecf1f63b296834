"""Sigma clipping of arrival delays: iteratively remove outliers until convergence.

Flights are first aggregated into a delay histogram per airline. The retained delays always form a
range, so clipping only has to find each airline's bounds. All comparisons use integer arithmetic,
so a value exactly on a bound is retained.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions import text
from airside.functions.measures import row_count
from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder, materialize_temp_table

SIGMAS = 3

# Histograms with up to this many distinct delays are clipped to convergence in a single task.
BINS_PER_TASK = 200_000


def sigma_bounds(count: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the inclusive integer bounds within ``SIGMAS`` standard deviations of the mean."""
    scaled_margin = math.isqrt(SIGMAS**2 * (count * sum_squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_histogram(delays: np.ndarray, flights: np.ndarray) -> tuple[int, int, int]:
    """Clip one histogram; return its final bounds and how many iterations removed values."""
    # Use arbitrary-precision Python integers to avoid overflow.
    delays = delays.astype(object)
    flights = flights.astype(object)
    iterations = 0
    while True:
        low, high = sigma_bounds(
            flights.sum(), flights.dot(delays), flights.dot(delays**2)
        )
        in_bounds = (delays >= low) & (delays <= high)
        if in_bounds.all():
            return low, high, iterations
        delays = delays[in_bounds]
        flights = flights[in_bounds]
        iterations = iterations + 1


def _clip_until_converged(
    small_histograms: DataFrame, prior_iterations: int
) -> DataFrame:
    """Compute the final bounds for airlines whose histograms are known to fit in a single task."""

    @F.pandas_udf("low long, high long, removals int")
    def clip_histograms(delays: pd.Series, flights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_clip_histogram, delays, flights), columns=["low", "high", "removals"]
        )

    bins = F.collect_list(F.struct("delay", "flights")).alias("bins")
    return (
        small_histograms.groupBy("airline")
        .agg(bins)
        .select(
            "airline", clip_histograms("bins.delay", "bins.flights").alias("bounds")
        )
        .select("airline", "bounds.*")
        .withColumn("removals", F.col("removals") + prior_iterations)
    )


def _compute_moments(histogram: DataFrame) -> DataFrame:
    delay = F.col("delay")
    flights = F.col("flights").cast("decimal(16, 0)")
    return histogram.groupBy("airline").agg(
        row_count("bins"),
        F.sum(flights).alias("count"),
        F.sum(flights * delay).alias("total"),
        F.sum(flights * delay * delay).alias("squares"),
        F.min(delay).alias("least"),
        F.max(delay).alias("greatest"),
    )


def _clip_once(moments: DataFrame) -> DataFrame:
    """Compute each airline's next bounds, flagging them as final if they exclude no values."""

    @F.pandas_udf("low long, high long")
    def compute_bounds(
        count: pd.Series, total: pd.Series, sum_squares: pd.Series
    ) -> pd.DataFrame:
        bounds = [
            sigma_bounds(*map(int, row)) for row in zip(count, total, sum_squares)
        ]
        return pd.DataFrame(bounds, columns=["low", "high"])

    with_bounds = moments.withColumn(
        "bounds", compute_bounds("count", "total", "squares")
    )
    is_final = (F.col("least") >= F.col("bounds.low")) & (
        F.col("greatest") <= F.col("bounds.high")
    )
    return with_bounds.select("airline", "bounds.*", is_final.alias("is_final"))


def _is_within_bounds() -> Column:
    return F.col("delay").between(F.col("low"), F.col("high"))


def _compute_final_bounds(histogram: DataFrame, bins_per_task: int) -> DataFrame:
    """Clip large histograms in distributed iterations until each converges or fits in one task."""
    pending = histogram
    final_bounds = []
    iterations = 0
    while True:
        oversized = checkpoint_to_shared_folder(
            _compute_moments(pending).where(F.col("bins") > bins_per_task)
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.unionByName,
                final_bounds,
                _clip_until_converged(pending, iterations),
            )

        small_histograms = lookup_join(
            pending, oversized.select("airline"), ["airline"], "left_anti"
        )
        bounds = checkpoint_to_shared_folder(_clip_once(oversized))
        converged = (
            bounds.where("is_final")
            .drop("is_final")
            .withColumn("removals", F.lit(iterations))
        )
        final_bounds += [_clip_until_converged(small_histograms, iterations), converged]

        unconverged = lookup_join(
            pending, bounds.where("NOT is_final"), ["airline"], "inner"
        )
        pending = materialize_temp_table(
            unconverged.where(_is_within_bounds()).select(*histogram.columns), "delays"
        )
        iterations += 1


def clipped_arrival_delays(
    flights: DataFrame, bins_per_task: int = BINS_PER_TASK
) -> DataFrame:
    """Return each airline's flight count and mean arrival delay, before and after clipping."""
    airline = text.airline_label("airline_name").alias("airline")
    histogram = checkpoint_to_shared_folder(
        flights.dropna(subset=["arr_actual", "arr_delay"])
        .groupBy(airline, F.col("arr_delay").alias("delay"))
        .agg(row_count("flights"))
    )
    bounds = checkpoint_to_shared_folder(
        _compute_final_bounds(histogram, bins_per_task)
    )
    delay, weight = F.col("delay"), F.col("flights")
    inlier_delay = F.when(_is_within_bounds(), delay)
    inlier_weight = F.when(_is_within_bounds(), weight)
    return (
        lookup_join(histogram, bounds, ["airline"])
        .groupBy("airline")
        .agg(
            F.sum(weight).alias("flights"),
            (F.sum(weight * delay.cast("double")) / F.sum(weight)).alias("raw_mean"),
            F.sum(inlier_weight).alias("kept"),
            (F.sum(inlier_weight * delay.cast("double")) / F.sum(inlier_weight)).alias(
                "clipped_mean"
            ),
            F.min(inlier_delay).alias("min_kept"),
            F.max(inlier_delay).alias("max_kept"),
            F.max("removals").alias("rounds"),
        )
    )
