"""Exact quantiles of integer columns, computed from a distributed histogram."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import row_count, total
from airside.operators.numbering import with_running_total
from airside.sources.storage import checkpoint_to_shared_folder


def exact_quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return linearly interpolated quantiles of an int column, or None if it is empty or all null.

    Values are assigned to blocks by their upper 16 bits, so there are at most 65,536 blocks with
    at most 65,536 histogram rows each.
    """
    values_df = df.select(F.col(value_col).alias("value")).dropna()
    histogram_df = checkpoint_to_shared_folder(
        values_df.groupBy("value").agg(row_count("copies"))
    )
    num_values = histogram_df.agg(total("copies")).collect()[0][0]
    if num_values == 0:
        return None
    positions = [probability * (num_values - 1) for probability in probabilities]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    cumulative_df = with_running_total(
        histogram_df, "through", F.col("copies"), F.shiftright("value", 16), ["value"]
    )
    rank_values_df = cumulative_df.agg(
        *[F.min(F.when(F.col("through") > r, F.col("value"))) for r in ranks]
    )
    value_by_rank = dict(zip(ranks, rank_values_df.collect()[0]))

    def interpolate(position: float) -> float:
        lower = value_by_rank[math.floor(position)]
        upper = value_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return [interpolate(position) for position in positions]
