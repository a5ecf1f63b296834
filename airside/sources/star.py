"""Discover and read the tables of a stored star schema."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from airside.functions.text import normalize_name
from airside.model import DIM_AIRPORT, FACT_FLIGHTS, STAR_TABLES, StarTable
from airside.operators.parallel import parallel_map
from airside.sources import storage
from airside.sources.dated import (
    DatePartitionedTable,
    MonthPredicate,
    is_date_partitioned,
)
from airside.sources.tables import read_stored_table

# Only the airport dimension of the name-keyed layout has both of these columns.
_NAME_KEYED_COLUMNS = {"iata_code", "icao_code"}


def table_name(entry: str) -> str:
    """Return the table name for a file or folder, stripping any Parquet or CSV extension."""
    stem, _, suffix = entry.rpartition(".")
    return stem if suffix.lower() in ("parquet", "csv") else entry


def find_star_tables(spark: SparkSession, folder: str) -> dict[StarTable, str]:
    """Map each star schema table to its folder entry by case-insensitive name or alias.

    Dimension tables are optional, but the fact table is required.
    """
    entries = {
        normalize_name(table_name(e)): e for e in storage.list_entries(spark, folder)
    }
    entry_by_table = {}
    for table in STAR_TABLES:
        matches = [name for name in (table.name, *table.aliases) if name in entries]
        if matches:
            entry_by_table[table] = entries[matches[0]]
    if FACT_FLIGHTS not in entry_by_table:
        raise FileNotFoundError(
            f"no {FACT_FLIGHTS.name} table in {folder}; it holds {sorted(entries)}"
        )
    return entry_by_table


def reject_name_keyed_layout(folder: str, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if a table's columns indicate the folder uses the name-keyed layout."""
    if _NAME_KEYED_COLUMNS <= set(columns):
        raise ValueError(
            f"{folder} is in the name-keyed layout, which repeats flights; use a star or Silver"
        )


@dataclass(frozen=True)
class Star:
    """The five star schema tables and their storage locations (``entries`` within ``folder``)."""

    tables: dict[StarTable, DataFrame]
    folder: str
    entries: dict[StarTable, str]

    def __getitem__(self, table: StarTable) -> DataFrame:
        return self.tables[table]

    @property
    def names(self) -> dict[StarTable, str]:
        return {table: table_name(entry) for table, entry in self.entries.items()}

    def pruned(self, months: MonthPredicate) -> "Star":
        """Return a copy with the fact table pruned to matching months, if it is partitioned."""
        path = f"{self.folder}/{self.entries[FACT_FLIGHTS]}"
        facts = read_stored_table(
            self[FACT_FLIGHTS].sparkSession, path, FACT_FLIGHTS.schema, months
        )
        return replace(self, tables=self.tables | {FACT_FLIGHTS: facts})


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read a star schema from Parquet or CSV, requiring every table and column in the model."""
    entries = find_star_tables(spark, folder)
    missing_tables = [table.name for table in STAR_TABLES if table not in entries]
    if missing_tables:
        raise FileNotFoundError(
            f"the star in {folder} lacks {', '.join(missing_tables)}"
        )
    paths = {table: f"{folder}/{entry}" for table, entry in entries.items()}
    if not _has_star_manifest(spark, paths[FACT_FLIGHTS]):
        stored_columns = parallel_map(
            spark, lambda table: read_stored_table(spark, paths[table]).columns, paths
        )
        reject_name_keyed_layout(folder, stored_columns[DIM_AIRPORT])
        missing_columns = [
            f"{t.name}.{c}"
            for t in paths
            for c in t.schema.names
            if c not in stored_columns[t]
        ]
        if missing_columns:
            raise ValueError(
                f"the star in {folder} lacks the columns {', '.join(missing_columns)}"
            )
    tables = {
        table: read_stored_table(spark, path, table.schema)
        for table, path in paths.items()
    }
    return Star(tables, folder, entries)


def _has_star_manifest(spark: SparkSession, fact_path: str) -> bool:
    """Return whether the fact manifest matches the model, so per-table checks can be skipped."""
    return (
        is_date_partitioned(spark, fact_path)
        and DatePartitionedTable(spark, fact_path).columns == FACT_FLIGHTS.schema
    )
