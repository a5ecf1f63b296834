"""Read report input from Silver (CSV or Parquet) or a star schema, and resolve column aliases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.analytics.selection import Selection
from airside.functions import calendar, parsing, text
from airside.model import AIRCRAFT_FK, AIRLINE_FK, DATE_FK, DEPARTURE_FK, FACT_FLIGHTS
from airside.operators.lookup import lookup_join
from airside.sources import storage
from airside.sources.dated import MonthPredicate, is_date_partitioned
from airside.sources.star import find_star_tables, reject_name_keyed_layout
from airside.sources.tables import read_stored_table

# Accepted aliases for each input column, in order of preference.
AIRPORT_COLUMN_ALIASES = (
    "dep_iata",
    "departure_iata",
    "departure_airport_iata",
    "dep_airport_iata",
    "iata",
)
AIRLINE_COLUMN_ALIASES = ("airline_name", "name", "airline")
STATUS_COLUMN_ALIASES = ("flight_status", "status")
DATE_COLUMN_ALIASES = (
    "full_date",
    "flight_date",
    "scheduled_departure",
    "dep_scheduled",
)
DELAY_COLUMN_ALIASES = ("departure_delay_min", "dep_delay", "departure_delay")
REGISTRATION_COLUMN_ALIASES = ("aircraft_registration", "registration")
AIRCRAFT_TYPE_COLUMN_ALIASES = ("aircraft_iata", "iata_type")


def _read_table(
    spark: SparkSession, path: str, month_filter: MonthPredicate = bool
) -> DataFrame:
    """Read a table and normalize its column names, suffixing any duplicates after the first."""
    df = read_stored_table(spark, path, months=month_filter)
    names = [text.normalize_name(name) for name in df.columns]
    unique_names = [
        name if names.index(name) == i else f"{name}_{i}"
        for i, name in enumerate(names)
    ]
    return df.toDF(*unique_names)


def _read_star(spark: SparkSession, folder: str, selection: Selection) -> DataFrame:
    """Join the fact table to any available airport, airline, date and aircraft dimensions."""
    table_paths = find_star_tables(spark, folder)
    fact_df = _read_table(
        spark, f"{folder}/{table_paths[FACT_FLIGHTS]}", selection.takes_month
    )
    aliases_by_fk = {
        DEPARTURE_FK: AIRPORT_COLUMN_ALIASES,
        AIRLINE_FK: AIRLINE_COLUMN_ALIASES,
        DATE_FK: DATE_COLUMN_ALIASES,
    }
    if selection.needs_aircraft:
        aliases_by_fk[AIRCRAFT_FK] = (
            REGISTRATION_COLUMN_ALIASES + AIRCRAFT_TYPE_COLUMN_ALIASES
        )
    for fk, aliases in aliases_by_fk.items():
        if fk.dimension not in table_paths or fk.column not in fact_df.columns:
            continue
        dim_df = _read_table(spark, f"{folder}/{table_paths[fk.dimension]}")
        reject_name_keyed_layout(folder, dim_df.columns)
        if fk.dimension.id not in dim_df.columns:
            continue
        prefix = "dep_" if fk is DEPARTURE_FK else ""
        attributes = [
            F.col(name).alias(prefix + name)
            for name in dim_df.columns
            if prefix + name in aliases and prefix + name not in fact_df.columns
        ]
        dim_df = dim_df.select(F.col(fk.dimension.id).alias(fk.column), *attributes)
        fact_df = lookup_join(fact_df, dim_df, [fk.column])
    return fact_df


def read_input(
    spark: SparkSession, path: str, selection: Selection = Selection()
) -> DataFrame:
    """Read ``.csv`` or ``.parquet`` flights, a stored Silver table, or a star schema folder.

    Month partitions that don't match the selection are pruned.
    """
    path = path.rstrip("/")
    if path.lower().endswith((".csv", ".parquet")) or is_date_partitioned(spark, path):
        return _read_table(spark, path, selection.takes_month)
    if storage.is_folder(spark, path):
        return _read_star(spark, path, selection)
    raise ValueError(
        f"{path} is neither a CSV or Parquet table nor the folder of a star"
    )


def _find_column(df: DataFrame, aliases: Sequence[str]) -> str | None:
    return next((name for name in aliases if name in df.columns), None)


def _resolve_required_column(df: DataFrame, aliases: Sequence[str]) -> str:
    name = _find_column(df, aliases)
    if name is None:
        raise ValueError(
            f"the input needs one of the columns {aliases}; it has {df.columns}"
        )
    return name


def _resolve_optional_column(df: DataFrame, aliases: Sequence[str]) -> Column:
    name = _find_column(df, aliases)
    return (F.col(name) if name else F.lit(None)).cast("string")


def _as_date(name: str, dtype: str) -> Column:
    if dtype == "string":
        return F.coalesce(
            parsing.parse_date(name), calendar.utc_date(parsing.parse_instant(name))
        )
    return calendar.utc_date(name) if dtype == "timestamp" else F.col(name).cast("date")


def to_flight_schema(df: DataFrame) -> DataFrame:
    """Select the columns the report needs and rename them to their Silver names.

    Airport, status and date are required, under any accepted alias; the rest are optional.
    """
    dtypes = dict(df.dtypes)
    date_col = _resolve_required_column(df, DATE_COLUMN_ALIASES)
    delay_col = _find_column(df, DELAY_COLUMN_ALIASES)
    delay_minutes = F.col(delay_col) if delay_col else F.lit(None)
    if dtypes.get(delay_col) == "string":
        delay_minutes = parsing.parse_number(delay_col)
    return df.select(
        F.col(_resolve_required_column(df, AIRPORT_COLUMN_ALIASES))
        .cast("string")
        .alias("dep_iata"),
        F.col(_resolve_required_column(df, STATUS_COLUMN_ALIASES))
        .cast("string")
        .alias("flight_status"),
        _as_date(date_col, dtypes[date_col]).alias("flight_date"),
        _resolve_optional_column(df, AIRLINE_COLUMN_ALIASES).alias("airline_name"),
        _resolve_optional_column(df, REGISTRATION_COLUMN_ALIASES).alias(
            "aircraft_registration"
        ),
        _resolve_optional_column(df, AIRCRAFT_TYPE_COLUMN_ALIASES).alias(
            "aircraft_iata"
        ),
        delay_minutes.cast("double").alias("dep_delay"),
    )
