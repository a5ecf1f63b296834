"""Impute missing aircraft types using the most frequent type per flight code or airline."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions import text
from airside.functions.measures import row_count
from airside.model import FLIGHT_KEY
from airside.operators.lookup import lookup_join
from airside.operators.ranking import deduplicate_by_key
from airside.sources.storage import checkpoint_to_shared_folder


def _count_types_by_key(counts: DataFrame, key: str) -> DataFrame:
    valid_counts = counts.filter(F.col(key) != "")
    return valid_counts.groupBy(key, "type").agg(
        F.sum("flights").alias(f"{key}_flights")
    )


def _get_most_frequent_types(
    candidates: DataFrame, key: str, *order_by: str
) -> DataFrame:
    top_types = deduplicate_by_key(candidates, [key], [*order_by, "type"])
    return checkpoint_to_shared_folder(
        top_types.select(key, F.col("type").alias(f"{key}_type"))
    )


def impute_types(flights: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on flights before ``cutoff``, then predict and impute aircraft types for the rest.

    The prediction is the most frequent type for the flight code. Codes with no observed type fall
    back to the airline's most frequent type, then to the most frequent overall. Ties within a code
    are broken by how often its airline flies each type.
    """
    normalized = flights.withColumns(
        {
            "code": text.normalize_code("flight_iata"),
            "carrier": text.normalize_code("airline_iata"),
        }
    )
    is_train = F.col("flight_date") < cutoff
    counts = checkpoint_to_shared_folder(
        normalized.filter(is_train & F.isnotnull("aircraft_iata"))
        .groupBy("code", "carrier", F.col("aircraft_iata").alias("type"))
        .agg(row_count("flights"))
    )
    carrier_counts = checkpoint_to_shared_folder(_count_types_by_key(counts, "carrier"))
    code_counts = (
        lookup_join(
            counts.filter(F.col("code") != ""), carrier_counts, ["carrier", "type"]
        )
        .groupBy("code", "type")
        .agg(
            F.sum("flights").alias("flights"),
            F.max("carrier_flights").alias("in_fleet"),
        )
    )
    overall_counts = counts.groupBy("type").agg(F.sum("flights").alias("flights"))
    most_frequent = overall_counts.agg(
        F.max_by("type", F.struct("flights", "type"))
    ).first()[0]

    holdout = normalized.filter(~is_train)
    holdout = lookup_join(
        holdout,
        _get_most_frequent_types(code_counts, "code", "flights", "in_fleet"),
        ["code"],
    )
    holdout = lookup_join(
        holdout,
        _get_most_frequent_types(carrier_counts, "carrier", "carrier_flights"),
        ["carrier"],
    )
    predicted = F.coalesce("code_type", "carrier_type", F.lit(most_frequent))
    return holdout.select(
        *FLIGHT_KEY,
        F.col("aircraft_iata").alias("reported_type"),
        predicted.alias("predicted_type"),
        F.coalesce("aircraft_iata", predicted).alias("filled_type"),
    )
