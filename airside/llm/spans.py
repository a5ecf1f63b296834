"""Utilities for text spans, represented as half-open intervals ``[start, stop)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per text with its sorted ``spans``."""
    window = Window.partitionBy(*key_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
    )
    merged_start = F.max("opened").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans_df.select(*key_cols, "start", "stop", new_span_start.alias("opened"))
        .select(*key_cols, merged_start.alias("start"), "stop")
        .groupBy(*key_cols, "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + (span["stop"] - span["start"])
    )
