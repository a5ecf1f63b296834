"""Date-partitioned Parquet tables with atomic loads that write only the changed days, once each.

A full write produces plain Parquet, partitioned by month and sorted by day. An incremental load
writes its days to a new folder under ``_updates``, then commits a small manifest that maps each
replaced day to its version. Files are never modified in place, so readers always see the latest
committed version and a failed load needs no rollback.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.model import INT, TEXT, columns, concat_schemas
from airside.sources import storage

DAY_COLUMN = "partition_day"
MONTH_COLUMN = "partition_month"
VERSION_COLUMN = "partition_version"
UNDATED = "undated"

_MONTH_LENGTH = len("yyyy-MM")
_MANIFESTS, _UPDATES = "_manifests", "_updates"

MonthPredicate = Callable[[str], bool]


class _Manifest(NamedTuple):
    """Tracks the version of each ``replaced`` day and the active ``folders`` as (version, month).

    Version 0 is the last full write and contains all days that have not been replaced.
    """

    version: int
    schema: dict
    replaced: dict[str, int]
    folders: list[tuple[int, str]]

    def folder_of(self, day: str) -> tuple[int, str]:
        return self.replaced.get(day, 0), month_of(day)


class DatePartitionedTable:
    """A single-writer table whose input and output rows include ``DAY_COLUMN``.

    If ``schema`` is omitted, the stored table's schema is used.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = schema or StructType.fromJson(self._manifest().schema)
        self.schema = concat_schemas(self.columns, columns(**{DAY_COLUMN: TEXT}))

    def may_hold(self, days: Iterable[str]) -> list[str]:
        """Return the days that map to an existing partition folder and so may have rows."""
        manifest = self._manifest()
        folders = set(manifest.folders)
        return [day for day in days if manifest.folder_of(day) in folders]

    def read(
        self, days: Sequence[str] | None = None, months: MonthPredicate = bool
    ) -> DataFrame:
        """Read rows, optionally filtered by ``days`` and ``months``. A missing table is empty."""
        manifest = self._manifest()
        if not manifest.folders:
            return storage.create_empty_df(self.spark, self.schema)
        requested = set(
            manifest.folders if days is None else map(manifest.folder_of, days)
        )
        selected = [
            folder
            for folder in manifest.folders
            if folder in requested and months(folder[1])
        ]
        paths = [
            f"{self._root(v)}/{MONTH_COLUMN}={month}"
            for v, month in selected or manifest.folders[:1]
        ]
        reader = self.spark.read.schema(
            concat_schemas(self.schema, columns(**{VERSION_COLUMN: INT}))
        )
        df = reader.parquet(*paths).filter(F.lit(bool(selected)))
        if days is not None:
            df = df.filter(is_in_days(DAY_COLUMN, days))
        if manifest.replaced:
            latest_keys = [
                f"{version}/{day}" for day, version in manifest.replaced.items()
            ]
            is_unreplaced = F.isnull(VERSION_COLUMN) & ~is_in_days(
                DAY_COLUMN, manifest.replaced
            )
            df = df.filter(
                is_unreplaced
                | is_in_days(f"{VERSION_COLUMN} || '/' || {DAY_COLUMN}", latest_keys)
            )
        return df.select(*self.schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table and all its versions. Reads fail until the write is committed."""
        folders = self._write(df, 0)
        if not folders:
            # An empty table still needs a file so that other tools can infer its schema.
            storage.create_empty_df(self.spark, self.schema).write.parquet(
                f"{self.path}/{MONTH_COLUMN}={UNDATED}"
            )
        self._commit(0, {}, folders or [(0, UNDATED)])

    def replace_days(self, df: DataFrame, days: Sequence[str]) -> None:
        """Replace all rows for ``days`` with ``df``, which may itself be read from this table."""
        if not days:
            return
        manifest = self._manifest()
        version = manifest.version + 1
        replaced = manifest.replaced | dict.fromkeys(days, version)
        referenced = {
            (day_version, month_of(day)) for day, day_version in replaced.items()
        }
        retained = [
            folder
            for folder in manifest.folders
            if folder[0] == 0 or folder in referenced
        ]
        self._commit(version, replaced, retained + self._write(df, version))

    def merge(
        self,
        updates: DataFrame,
        days: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates``, which must have one row per key and fall within ``days``.

        ``combine`` reduces the union of existing rows and updates to one row per key. The merge is
        idempotent if duplicate rows do not affect the result of ``combine``.
        """
        candidate_days = self.may_hold(days)
        self.replace_days(
            (
                combine(self.read(candidate_days).unionByName(updates))
                if candidate_days
                else updates
            ),
            days,
        )

    def _root(self, version: int) -> str:
        return f"{self.path}/{_UPDATES}/{version}" if version else self.path

    def _manifest(self) -> _Manifest:
        names = storage.list_entries(self.spark, f"{self.path}/{_MANIFESTS}")
        if not names:
            if storage.list_entries(self.spark, self.path):
                raise ValueError(f"{self.path} is unfinished, or not stored by day")
            return _Manifest(0, {}, {}, [])
        fields = json.loads(
            storage.read_text(self.spark, f"{self.path}/{_MANIFESTS}/{names[-1]}")
        )
        return _Manifest(**fields | {"folders": list(map(tuple, fields["folders"]))})

    def _commit(
        self, version: int, replaced: dict, folders: list[tuple[int, str]]
    ) -> None:
        manifest = _Manifest(version, self.columns.jsonValue(), replaced, folders)
        path = f"{self.path}/{_MANIFESTS}/{version:010}.json"
        storage.write_text(self.spark, path, json.dumps(manifest._asdict()))

    def _write(self, df: DataFrame, version: int) -> list[tuple[int, str]]:
        """Write a version, rebalancing by month to avoid small files and split large partitions."""
        extra_columns = {MONTH_COLUMN: F.left(DAY_COLUMN, F.lit(_MONTH_LENGTH))}
        if version:
            extra_columns[VERSION_COLUMN] = F.lit(version)
        rebalanced = (
            df.select(*self.schema.names)
            .withColumns(extra_columns)
            .hint("rebalance", MONTH_COLUMN)
        )
        writer = rebalanced.sortWithinPartitions(
            MONTH_COLUMN, DAY_COLUMN
        ).write.partitionBy(MONTH_COLUMN)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._root(version), "overwrite"
        )
        month_folders = storage.list_entries(
            self.spark, self._root(version), f"{MONTH_COLUMN}=*"
        )
        return [(version, folder.partition("=")[2]) for folder in month_folders]


def is_date_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains a ``DatePartitionedTable``, even a partially written one."""
    if not storage.is_folder(spark, path):
        return False
    is_versioned = any(
        storage.exists(spark, f"{path}/{name}") for name in (_MANIFESTS, _UPDATES)
    )
    return is_versioned or bool(storage.list_entries(spark, path, f"{MONTH_COLUMN}=*"))


def with_partition_day(df: DataFrame, date: Column | str) -> DataFrame:
    """Add the ``DAY_COLUMN`` required for writing, using ``UNDATED`` for null dates."""
    return df.withColumn(
        DAY_COLUMN, F.coalesce(F.to_date(date).cast("string"), F.lit(UNDATED))
    )


def month_of(day: str) -> str:
    """Return a day's month partition as yyyy-MM; undated rows have their own partition."""
    return day[:_MONTH_LENGTH]


def collect_partition_days(df: DataFrame) -> list[str]:
    """Collect the sorted distinct partition days; low cardinality makes this safe on the driver."""
    return sorted(row[DAY_COLUMN] for row in df.select(DAY_COLUMN).distinct().collect())


def is_in_days(expression: str, days: Iterable[str]) -> Column:
    """Build an ``isin``-style predicate with a single JVM call instead of one per day."""
    literals = ", ".join(f"'{day}'" for day in days)
    return F.expr(f"({expression}) IN ({literals})" if literals else "false")
