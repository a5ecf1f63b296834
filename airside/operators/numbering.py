"""Running totals and gapless IDs without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.measures import zero_if_null
from airside.operators.lookup import lookup_join
from airside.sources import storage

# Fixed rather than derived from the cluster, so that the same keys get the same IDs everywhere.
KEY_BLOCKS = 4096


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    block_id: Column,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight``, ordered by ``block_id`` and ``order_by``.

    The sum resets for each ``group_cols`` group. Blocks are summed in parallel; only their totals
    are combined in a single task and broadcast. ``block_id`` and ``group_cols`` must therefore be
    non-null and have low, bounded cardinality. The input is scanned twice.
    """
    blocks_df = df.withColumn("_block", block_id)
    block_cols = [*group_cols, "_block"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding_total = F.sum("_weight").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = blocks_df.groupBy(*block_cols).agg(F.sum(weight).alias("_weight"))
    offsets_df = totals_df.select(
        *block_cols, zero_if_null(preceding_total).alias("_offset")
    )
    running_window = (
        Window.partitionBy(*block_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks_df.join(F.broadcast(offsets_df), block_cols)
        .withColumn(output_col, F.col("_offset") + F.sum(weight).over(running_window))
        .drop("_block", "_offset")
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number, sorting range partitions in parallel."""
    partitioned_df = storage.checkpoint_to_shared_folder(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    return with_running_total(
        partitioned_df, output_col, F.lit(1), F.col("_range"), order_by
    ).drop("_range")


def assign_ids_to_stored_rows(
    parquet_df: DataFrame, id_col: str, after: int = 0
) -> DataFrame:
    """Assign IDs starting at ``after + 1`` to all rows of a Parquet table, including duplicates.

    Each ID is the row's position in its file plus the row count of the preceding files. This
    avoids shuffling the rows and is deterministic across task retries. IDs are gapless unless
    ``parquet_df`` is filtered.
    """
    indexed_df = parquet_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        (F.col("_metadata.row_index") + 1).alias("_position"),
    )
    counts_df = storage.checkpoint_to_shared_folder(
        indexed_df.groupBy("_file").agg(F.max("_position").alias("_rows"))
    )
    block_id = F.pmod(F.xxhash64("_file"), F.lit(KEY_BLOCKS))
    cumulative_df = with_running_total(
        counts_df, "_end", F.col("_rows"), block_id, ["_file"]
    )
    offsets_df = cumulative_df.select(
        "_file", (F.col("_end") - F.col("_rows") + after).alias("_start")
    )
    return (
        lookup_join(
            indexed_df, storage.checkpoint_to_shared_folder(offsets_df), ["_file"]
        )
        .withColumn(id_col, F.col("_start") + F.col("_position"))
        .drop("_file", "_position", "_start")
    )


def assign_sequential_ids(
    df: DataFrame, id_col: str, staging_path: str, after: int = 0
) -> DataFrame:
    """Assign gapless IDs, first writing to ``staging_path`` so that row positions are stable."""
    return assign_ids_to_stored_rows(storage.stored(df, staging_path), id_col, after)
