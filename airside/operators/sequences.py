"""Skew-safe pairing of consecutive rows within each key."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder

# Each group holds at most 2^16 rows, or 2^16 runs of consecutive rows.
GROUP_BITS = 16


def _pairs_by_window(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy("place")
    is_new_position = F.lag("place").over(window) != F.col("place")
    return (
        df.withColumns(
            {"earlier": F.lag("value").over(window), "is_step": is_new_position}
        )
        .filter("is_step")
        .select(*key_cols, "earlier", F.col("value").alias("later"))
    )


def _pairs_by_runs(
    df: DataFrame, key_cols: Sequence[str], group_bits: int, num_levels: int
) -> DataFrame:
    """Find consecutive pairs by bucketing rows into sorted runs and merging them hierarchically.

    Pairs are emitted at run boundaries; only a run's first and last values pass to the next level.
    """
    sorted_runs = F.sort_array(F.collect_set(F.struct("place", "first", "last"))).alias(
        "parts"
    )
    first_values = F.col("parts.first")
    last_values = F.col("parts.last")
    num_pairs = F.size("parts") - 1
    boundary_pairs = F.inline(
        F.arrays_zip(
            F.slice(last_values, 1, num_pairs), F.slice(first_values, 2, num_pairs)
        )
    )

    runs_df = df.withColumns({"first": F.col("value"), "last": F.col("value")})
    level_dfs = []
    for _ in range(num_levels - 1):
        by_bucket = runs_df.groupBy(
            F.shiftright("place", group_bits).alias("wider"), *key_cols
        )
        level_dfs.append(checkpoint_to_shared_folder(by_bucket.agg(sorted_runs)))
        run_bounds = {
            "place": F.col("wider"),
            "first": first_values[0],
            "last": F.element_at(last_values, -1),
        }
        runs_df = level_dfs[-1].withColumns(run_bounds)
    level_dfs.append(runs_df.groupBy(*key_cols).agg(sorted_runs))
    pair_dfs = [
        level_df.select(*key_cols, boundary_pairs.alias("earlier", "later"))
        for level_df in level_dfs
    ]
    return reduce(DataFrame.unionByName, pair_dfs)


def get_consecutive_pairs(
    df: DataFrame,
    key_cols: Sequence[str],
    position_col: str,
    value_col: str,
    group_bits: int = GROUP_BITS,
) -> DataFrame:
    """Return the key and the ``earlier`` and ``later`` values of each pair of consecutive rows.

    ``position_col`` is an integer column that orders each key's rows; duplicate rows count once.
    A key with up to 2^``group_bits`` rows is sorted in a single task. Larger keys are split by
    position range.
    """
    sequence_df = df.select(
        *key_cols, F.col(position_col).cast("long"), value_col
    ).toDF(*key_cols, "place", "value")
    key_stats_df = sequence_df.groupBy(*key_cols).agg(
        F.count("*").alias("rows"),
        F.min("place").bitwiseXOR(F.max("place")).alias("varying_bits"),
    )
    hot_keys_df = checkpoint_to_shared_folder(
        key_stats_df.filter(F.col("rows") > 2**group_bits)
    )
    varying_bits = hot_keys_df.agg(F.bit_or("varying_bits")).first()[0]
    if varying_bits is None:
        return _pairs_by_window(sequence_df, key_cols)

    num_levels = math.ceil((varying_bits % 2**64).bit_length() / group_bits)
    unskewed_df = lookup_join(
        sequence_df,
        hot_keys_df.select(*key_cols),
        key_cols,
        "left_anti",
        nulls_match=True,
    )
    skewed_df = lookup_join(
        sequence_df, hot_keys_df.select(*key_cols), key_cols, "inner", nulls_match=True
    )
    return _pairs_by_window(unskewed_df, key_cols).unionByName(
        _pairs_by_runs(skewed_df, key_cols, group_bits, num_levels)
    )
