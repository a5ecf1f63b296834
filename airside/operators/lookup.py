"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import row_count
from airside.operators.sizing import fits_broadcast
from airside.sources.storage import checkpoint_to_shared_folder

# In a shuffle join, salting limits each key to 1 / SALT_BUCKETS of all rows per task.
SALT_BUCKETS = 4096


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on shared key columns: ``left``, ``inner`` or ``left_anti``.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with
    hot keys (including null) salted. The size check may trigger an extra scan of the lookup
    table, so it should be materialized or checkpointed.
    """
    # Prefix temporary columns with more underscores than any input column to avoid collisions.
    input_cols = [*df.columns, *lookup_df.columns]
    prefix = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in input_cols))
    key_aliases = {name: f"{prefix}key_{name}" for name in on}
    col_types = {field.name: field.dataType for field in df.schema.toNullable()}
    lookup_df = lookup_df.withColumns(
        {name: F.col(name).try_cast(col_types[name]) for name in on}
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    key_conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(name) == F.col(alias)
        )
        for name, alias in key_aliases.items()
    ]
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), reduce(and_, key_conditions), how).drop(
            *key_aliases.values()
        )

    hash_col = f"{prefix}hash"
    num_salts_col = f"{prefix}salts"
    row_salt_col = f"{prefix}row_salt"
    lookup_salt_col = f"{prefix}table_salt"
    salts_df = F.broadcast(_compute_hot_key_salts(df, on).toDF(hash_col, num_salts_col))

    def add_salt(
        side_df: DataFrame, key_cols: Iterable[str], salt_col: str, salt: Column
    ) -> DataFrame:
        with_counts_df = side_df.withColumn(hash_col, F.xxhash64(*key_cols)).join(
            salts_df, hash_col, "left"
        )
        return (
            with_counts_df.fillna(1, num_salts_col)
            .withColumn(salt_col, salt)
            .drop(hash_col, num_salts_col)
        )

    # Salt by input partition ID, which, unlike a random number, is stable across task retries. It
    # also distributes exact duplicates and does not require reading any columns.
    salted_df = add_salt(
        df, on, row_salt_col, F.spark_partition_id() % F.col(num_salts_col)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))
    salted_lookup_df = add_salt(
        lookup_df, key_aliases.values(), lookup_salt_col, all_salts
    )
    join_condition = reduce(
        and_, key_conditions, F.col(row_salt_col) == F.col(lookup_salt_col)
    )
    joined_df = salted_df.join(salted_lookup_df.hint("merge"), join_condition, how)
    return joined_df.drop(row_salt_col, lookup_salt_col, *key_aliases.values())


def _compute_hot_key_salts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a salt count for each hot key, proportional to its share of the rows.

    Fewer than ``SALT_BUCKETS`` keys can need salting.
    """
    counts_df = checkpoint_to_shared_folder(
        df.groupBy(F.xxhash64(*key_cols).alias("hash")).agg(row_count("rows"))
    )
    num_salts = F.ceil(
        F.col("rows") * SALT_BUCKETS / counts_df.agg(F.sum("rows")).scalar()
    ).cast("int")
    return checkpoint_to_shared_folder(
        counts_df.select("hash", num_salts.alias("salts")).filter(F.col("salts") > 1)
    )
