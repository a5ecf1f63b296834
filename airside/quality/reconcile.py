"""Reconcile the marts and the star schema against Silver."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.analytics.marts import build_marts
from airside.functions import text
from airside.functions.measures import row_count, total
from airside.model import DATE_FK, FACT_SOURCE_COLUMNS, HOME_AIRPORTS, FOREIGN_KEYS
from airside.plans.star import facts_with_natural_keys
from airside.sources.star import Star
from airside.sources.storage import checkpoint_to_shared_folder

log = logging.getLogger(__name__)

# Each mart excludes flights where this column is null.
REQUIRED_COLUMN_BY_MART = {
    "kpi_by_airport": "dep_iata",
    "kpi_by_airline": "airline_name",
    "flights_by_month": "flight_date",
    "flights_by_season_day": "flight_date",
}


def reconcile_marts(
    flights: DataFrame,
    marts: Mapping[str, DataFrame] | None = None,
    airports: Sequence[str] = HOME_AIRPORTS,
) -> DataFrame:
    """Compare each mart's total with the expected Silver row count and log any mismatch.

    Pass ``marts``, keyed by name, to check stored marts; otherwise they are built from ``flights``.
    ``variant_rows`` counts flights that all marts miss due to a padded or lowercase airport code.
    """
    if marts is None:
        marts = build_marts(flights, airports)
    is_source = F.col("dep_iata").isin(*airports)
    is_variant = ~is_source & text.normalize_code("dep_iata").isin(*airports)
    count_structs = [
        F.struct(
            F.lit(name).alias("mart"),
            F.count_if(is_source).alias("source_rows"),
            F.count_if(is_source & F.isnull(REQUIRED_COLUMN_BY_MART[name])).alias(
                "excluded_rows"
            ),
            F.count_if(is_variant).alias("variant_rows"),
        )
        for name in marts
    ]
    expected = flights.agg(F.array(*count_structs).alias("marts")).select(
        F.inline("marts")
    )
    mart_totals = [
        mart.agg(
            F.lit(name).alias("mart"), total("total_departures").alias("mart_total")
        )
        for name, mart in marts.items()
    ]
    is_match = F.col("mart_total") == F.col("source_rows") - F.col("excluded_rows")
    report = checkpoint_to_shared_folder(
        expected.join(reduce(DataFrame.unionByName, mart_totals), "mart").select(
            "mart",
            "source_rows",
            "excluded_rows",
            "mart_total",
            "variant_rows",
            is_match.alias("is_match"),
        )
    )
    for mismatch in report.filter(~F.col("is_match")).collect():
        log.warning("a mart disagrees with Silver: %s", mismatch.asDict())
    return report


def _compute_daily_checksums(
    flights: DataFrame, count_column: str, sign: int
) -> DataFrame:
    """Return each day's flight count and order-independent checksum (signed sum of row hashes)."""
    key_columns = [
        name for fk in FOREIGN_KEYS if fk is not DATE_FK for name in fk.silver_key
    ]
    hash_columns = [*key_columns, *FACT_SOURCE_COLUMNS.values()]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*hash_columns, *map(F.isnull, hash_columns)).cast(
        "decimal(28, 0)"
    )
    checksum = (F.sum(row_hash) * sign).alias("digest")
    return flights.groupBy("flight_date").agg(row_count(count_column), checksum)


def reconcile_star(flights: DataFrame, star: Star) -> DataFrame:
    """Compare the star schema with Silver by day to identify the days that need a refresh.

    ``state`` is matches, differs, not_loaded or not_in_silver. Days are compared using a checksum
    of every value the fact table stores or references, which avoids a row-level join of flights.
    """
    facts = facts_with_natural_keys(star).withColumnsRenamed(
        {"full_date": "flight_date"} | FACT_SOURCE_COLUMNS
    )
    checksums = _compute_daily_checksums(flights, "silver_flights", 1).unionByName(
        _compute_daily_checksums(facts, "star_flights", -1), allowMissingColumns=True
    )
    silver_count = total("silver_flights")
    star_count = total("star_flights")
    state = (
        F.when(star_count == 0, "not_loaded")
        .when(silver_count == 0, "not_in_silver")
        .when((silver_count == star_count) & (F.sum("digest") == 0), "matches")
        .otherwise("differs")
    )
    return checksums.groupBy("flight_date").agg(
        silver_count.alias("silver_flights"),
        star_count.alias("star_flights"),
        state.alias("state"),
    )
