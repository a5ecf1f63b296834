"""Deduplication, top-N, ranks and totals that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.measures import zero_if_null, row_count


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each key.

    Null keys compare equal, and nulls sort lowest. Partial aggregation means each task shuffles
    at most one row per key, regardless of skew. Any ``aggregates`` are computed per key and
    appended as extra columns.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_best")
    # Spark uses a sort-based aggregate here; a leading hash short-circuits most key comparisons.
    grouped_df = df.groupBy(F.xxhash64(*key_cols).alias("_hash"), *key_cols).agg(
        max_row, *aggregates
    )
    return grouped_df.select(
        *key_cols, "_best.*", *grouped_df.columns[len(key_cols) + 2 :]
    )


def top_n_per_group(
    df: DataFrame,
    limit: int,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit within each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_rank(
    df: DataFrame, output_col: str, count_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank rows within each group by descending ``count_col``, handling ties like SQL ``RANK``.

    Only distinct counts are sorted, and counts that sum to n have at most sqrt(2n) distinct values.
    The input is scanned twice.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zero_if_null(F.sum("_rows").over(preceding_window)) + 1).cast("int")
    histogram_df = df.groupBy(*group_cols, count_col).agg(row_count("_rows"))
    return df.join(
        histogram_df.select(*group_cols, count_col, rank.alias(output_col)),
        [*group_cols, count_col],
    )


def with_group_total(
    df: DataFrame, output_col: str, measure_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``measure_col`` over each row's group.

    Group keys must be non-null. The input is scanned twice.
    """
    if not group_cols:
        return df.withColumn(output_col, df.agg(F.sum(measure_col)).scalar())
    return df.join(
        df.groupBy(*group_cols).agg(F.sum(measure_col).alias(output_col)),
        list(group_cols),
    )
