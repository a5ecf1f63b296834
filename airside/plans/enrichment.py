"""Enrich the airport and aircraft dimensions with external reference data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions import text
from airside.operators.lookup import lookup_join
from airside.operators.ranking import deduplicate_by_key
from airside.sources.storage import checkpoint_to_shared_folder


def enrich_from_latest_entry(
    df: DataFrame,
    join_key: str,
    reference_df: DataFrame,
    reference_key: str,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Fill columns from the latest reference entry for each row's key, and add ``is_matched``.

    ``column_mapping`` maps target columns to reference columns. Existing non-null values are kept,
    and nulls in the latest entry never fall back to older entries. The join ignores case and
    surrounding whitespace; empty keys never match.
    """
    entries = reference_df.select(
        text.normalize_code(reference_key).alias("_code"),
        "entry_id",
        *[
            F.col(source).alias(f"_listed_{name}")
            for name, source in column_mapping.items()
        ],
    )
    latest_entries = deduplicate_by_key(
        entries.filter(F.col("_code") != ""), ["_code"], ["entry_id"]
    )
    joined = lookup_join(
        df.withColumn("_code", text.normalize_code(join_key)),
        checkpoint_to_shared_folder(latest_entries),
        ["_code"],
    )
    enriched_cols = {
        name: F.coalesce(*([name] if name in df.columns else []), f"_listed_{name}")
        for name in column_mapping
    }
    is_matched = F.col("entry_id").isNotNull()
    return joined.withColumns({**enriched_cols, "is_matched": is_matched}).drop(
        *entries.columns
    )


def enrich_airports(airports: DataFrame, directory: DataFrame) -> DataFrame:
    """Enrich the airport dimension with city, time zone, country and coordinates."""
    column_mapping = {
        "city": "city",
        "timezone_airport": "timezone",
        "country": "country",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    return enrich_from_latest_entry(
        airports, "iata", directory, "iata_code", column_mapping
    )


def enrich_aircraft(aircraft: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich the aircraft dimension with IATA and ICAO type codes and the transponder address."""
    column_mapping = {name: name for name in ("iata_type", "icao_type", "icao24")}
    return enrich_from_latest_entry(
        aircraft, "registration", registry, "registration", column_mapping
    )


def with_coordinates(
    df: DataFrame, airport_col: str, directory: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` for the IATA code in ``airport_col``."""
    column_mapping = {f"{prefix}{name}": name for name in ("latitude", "longitude")}
    return enrich_from_latest_entry(
        df, airport_col, directory, "iata_code", column_mapping
    ).drop("is_matched")
