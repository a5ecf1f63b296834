"""Publish Gold tables to the warehouse or export them as CSV."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.measures import total
from airside.model import DIMENSIONS, INT, LONG, STAR_TABLES, TEXT, StarTable, columns
from airside.operators.parallel import parallel_map
from airside.plans.star import get_fact_table
from airside.sources import csv, storage
from airside.sources.dated import DAY_COLUMN, DatePartitionedTable, is_date_partitioned
from airside.sources.star import table_name
from airside.sources.tables import read_stored_table

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = columns(
    table_name=TEXT,
    row_count=LONG,
    column_count=INT,
    distinct_ids=LONG,
    null_cells=LONG,
)
_TABLE_NAMES_BY_ALIAS = {
    alias: table.name for table in STAR_TABLES for alias in table.aliases
}


def _list_gold_entries(spark: SparkSession, gold: str, pattern: str) -> list[str]:
    if not storage.is_folder(spark, gold):
        raise FileNotFoundError(f"there is no Gold folder at {gold}")
    return storage.list_entries(spark, gold, pattern)


def _copy_table(spark: SparkSession, source: str, target: str) -> tuple[int, DataFrame]:
    """Copy a table, preserving its format. Return the source row count and the copy read back."""
    storage.validate_no_overlap(spark, source, target)
    source_df = read_stored_table(spark, source)
    if csv.is_csv(source):
        csv.write_csv(source_df, target)
        return source_df.count(), csv.read_csv(spark, target, source_df.schema)
    if is_date_partitioned(spark, source):
        target_table = DatePartitionedTable(spark, target, source_df.schema)
        target_table.overwrite(DatePartitionedTable(spark, source).read())
        return source_df.count(), target_table.read().drop(DAY_COLUMN)
    return source_df.count(), storage.stored(source_df, target)


def publish(
    spark: SparkSession, gold: str, warehouse: str, pattern: str = "*"
) -> DataFrame:
    """Copy the Gold tables matching a glob pattern to the warehouse, overwriting existing copies.

    Copies contain only current rows, as plain Parquet or CSV that any tool can read. Returns a
    profile of each published table. Raises ``RuntimeError`` if source and target row counts differ.
    """
    entries = _list_gold_entries(spark, gold, pattern)
    storage.make_folder(spark, warehouse)

    def publish_table(entry: str) -> tuple:
        name = table_name(entry)
        target = f"{warehouse}/{entry if csv.is_csv(entry) else name}"
        source_count, target_df = _copy_table(spark, f"{gold}/{entry}", target)
        cols = [target_df[f"`{column}`"] for column in target_df.columns]
        nulls_per_row = reduce(add, (col.isNull().cast("long") for col in cols))
        target_count, distinct_ids, null_cells = target_df.agg(
            F.count("*"), F.count_distinct(cols[0]), total(nulls_per_row)
        ).collect()[0]
        if target_count != source_count:
            raise RuntimeError(
                f"{name} arrived with {target_count} of its {source_count} rows"
            )
        return name, target_count, len(cols), distinct_ids, null_cells

    profiles = parallel_map(spark, publish_table, entries)
    log.info("published %d tables to %s, all complete", len(profiles), warehouse)
    return storage.create_literal_df(spark, profiles.values(), _PROFILE_SCHEMA)


def publish_days(
    spark: SparkSession, gold: str, warehouse: str, days: Sequence[str]
) -> None:
    """Incrementally update a published star schema with the fact partitions for ``days``.

    New dimension members are appended first, which is safe for readers. The fact partitions are
    then replaced atomically, so an interrupted run leaves the previously published data intact.
    """

    def append_new_members(dimension: StarTable) -> None:
        source, target = (f"{folder}/{dimension.name}" for folder in (gold, warehouse))
        source_df, target_df = (
            read_stored_table(spark, path, dimension.schema)
            for path in (source, target)
        )
        new_members = storage.checkpoint_to_shared_folder(
            source_df.join(target_df, dimension.id, "left_anti")
        )
        if not new_members.isEmpty():
            new_members.write.mode("append").parquet(target)

    parallel_map(spark, append_new_members, DIMENSIONS)
    get_fact_table(spark, warehouse).replace_days(
        get_fact_table(spark, gold).read(days), days
    )


def export_csv(spark: SparkSession, gold: str, output: str, pattern: str = "*") -> None:
    """Export the Gold tables matching a glob pattern as CSV, overwriting existing exports.

    Star schema tables are exported under their canonical names from the model.
    """

    def export_table(entry: str) -> None:
        source = f"{gold}/{entry}"
        name = table_name(entry)
        target = f"{output}/{_TABLE_NAMES_BY_ALIAS.get(name, name)}.csv"
        storage.validate_no_overlap(spark, source, target)
        csv.write_csv(read_stored_table(spark, source), target)

    exported = parallel_map(
        spark, export_table, _list_gold_entries(spark, gold, pattern)
    )
    log.info("exported %d tables to %s", len(exported), output)
