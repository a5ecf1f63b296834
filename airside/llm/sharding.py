"""Shuffle rows uniformly into exactly sized shards using a hypergeometric communication matrix.

The matrix holds the number of rows each input partition sends to each shard. It is sampled from
the distribution induced by a uniform permutation (Gustedt, "Randomized Permutations in a Coarse
Grained Parallel Environment", 2003). Each partition permutes its rows' destinations, the rows are
exchanged once, and each receiver permutes them again. Shards are split into cells (contiguous slot
ranges) so that no task has to hold a whole shard.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.sources.storage import checkpoint_to_shared_folder

MAX_CELLS = 2**17
MIN_CELL_ROWS = 64

# ``monotonically_increasing_id`` stores the partition id above this many bits of row index.
ROW_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (position in the shard), both consecutive from 0.

    Shard sizes differ by at most one row, and every permutation is equally likely. Assignment
    ignores column values, so nulls, duplicates and hot keys need no special handling. The result
    is deterministic for a given seed and input partitions; a checkpoint keeps the partitions
    stable if an executor is lost.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    checkpointed_df = checkpoint_to_shared_folder(df.select(F.struct("*").alias("row")))
    row_counts = dict(checkpointed_df.groupBy(F.spark_partition_id()).count().collect())
    partition_sizes = np.array(
        [row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)]
    )
    n_rows = int(partition_sizes.sum())
    cells_per_shard = max(min(MAX_CELLS, n_rows // MIN_CELL_ROWS) // n_shards, 1)

    @F.arrow_udf("int")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cell_sizes = _split_evenly(
            _split_evenly(np.array(n_rows), n_shards), cells_per_shard
        ).ravel()

        @lru_cache(1)
        def sample_cell_ids(partition_id: int) -> np.ndarray:
            counts = sample_matrix_row(partition_id, partition_sizes, cell_sizes, seed)
            sorted_cell_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            return np.random.default_rng(
                [seed, partition_id, partition_id + 1]
            ).permutation(sorted_cell_ids)

        for batch in batches:
            partition_ids, row_indices = np.divmod(batch.to_numpy(), 2**ROW_BITS)
            cell_ids = np.empty(len(batch), np.int32)
            for pid in np.unique(partition_ids):
                cell_ids[partition_ids == pid] = sample_cell_ids(pid)[
                    row_indices[partition_ids == pid]
                ]
            yield pa.array(cell_ids)

    indexed_df = checkpointed_df.withColumn("place", F.monotonically_increasing_id())
    cell_window = Window.partitionBy("cell").orderBy(
        F.xxhash64(F.lit(seed), "place"), "place"
    )
    shard = F.expr(f"int(cell DIV {cells_per_shard})")
    cell_index = F.col("cell") % cells_per_shard
    shard_size = F.expr(
        f"({n_rows + n_shards - 1}L - cell DIV {cells_per_shard}) DIV {n_shards}"
    )
    first_slot = F.floor(shard_size / cells_per_shard) * cell_index + F.least(
        cell_index, shard_size % cells_per_shard
    )
    slot = first_slot + F.row_number().over(cell_window) - 1
    row = F.col("row").withField("shard", shard).withField("slot", F.col("slot"))
    shuffled_df = indexed_df.withColumn("cell", assign_cells("place")).withColumn(
        "slot", slot
    )
    return shuffled_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` as a new Parquet table partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_matrix_row(
    row_index: int, row_sums: np.ndarray, column_sums: np.ndarray, seed: int
) -> np.ndarray:
    """Sample one row of a random matrix with the given row and column sums.

    The range of rows is bisected repeatedly, randomly splitting the column sums between the
    halves. All rows in a range use the same seed for that split, so tasks get consistent results
    without communicating and the full matrix is never materialized.
    """
    low, high = 0, len(row_sums)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_sums = sample_hypergeometric(rng, column_sums, row_sums[low:middle].sum())
        if row_index < middle:
            column_sums, high = lower_sums, middle
        else:
            column_sums = column_sums - lower_sums
            low = middle
    return column_sums


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one adds or removes items independently
    until the sample has the requested size. All items are treated symmetrically, so the
    distribution is exactly multivariate hypergeometric.
    """
    sampled = np.zeros_like(counts)
    while delta := n_draws - sampled.sum():
        pool = counts - sampled if delta > 0 else sampled
        sampled = sampled + np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sampled


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    """Split each total along a new axis into parts that differ by at most one, largest first."""
    return (totals[..., None] + np.arange(n_parts)[::-1]) // n_parts
