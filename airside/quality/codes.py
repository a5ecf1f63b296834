"""Consistency checks for airline and airport codes, and entity resolution for airlines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions import text
from airside.functions.measures import row_count
from airside.operators.components import connected_components
from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder

IATA_PATTERN = r"^[A-Z0-9]{2,3}\z"

# (entity type, IATA column, ICAO column, name column) for each entity a flight references.
CODE_COLUMN_GROUPS = (
    ("airline", "airline_iata", "airline_icao", "airline_name"),
    ("airport", "dep_iata", "dep_icao", "dep_airport"),
    ("airport", "arr_iata", "arr_icao", "arr_airport"),
)


def check_code_consistency(flights: DataFrame) -> DataFrame:
    """Validate each IATA code's format and count its distinct spellings, ICAO codes and names."""
    entity_structs = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.col(iata).alias("spelling"),
            F.col(icao).alias("icao"),
            F.col(name).alias("name"),
        )
        for entity, iata, icao, name in CODE_COLUMN_GROUPS
    ]
    variants = (
        flights.select(F.inline(F.array(*entity_structs)))
        .dropna(subset="spelling")
        .groupBy("entity", "spelling", "icao", "name")
        .agg(row_count("mentions"))
    )
    code_stats = variants.groupBy(
        "entity", text.normalize_code("spelling").alias("iata")
    ).agg(
        F.sum("mentions").alias("mentions"),
        F.count_distinct("spelling").alias("spellings"),
        F.count_distinct("icao").alias("icao_codes"),
        F.count_distinct("name").alias("names"),
    )
    well_formed = F.col("iata").rlike(IATA_PATTERN)
    is_unambiguous = F.greatest("spellings", "icao_codes", "names") == 1
    return code_stats.withColumns(
        {"well_formed": well_formed, "is_consistent": well_formed & is_unambiguous}
    )


def _node_id(code_type: str) -> Column:
    """Build a graph node id for a code, prefixed so that IATA and ICAO codes cannot collide."""
    return F.concat(F.lit(f"{code_type}:"), F.col(code_type))


def group_airline_codes(flights: DataFrame) -> DataFrame:
    """Group airline code pairs into connected components linked by shared IATA or ICAO codes.

    Using codes as nodes and pairs as edges avoids quadratic growth when many pairs share a code.
    """
    raw_pairs = flights.groupBy("airline_iata", "airline_icao").agg(
        row_count("flights")
    )
    code_cols = [
        text.null_if_empty(text.normalize_code(f"airline_{k}")).alias(k)
        for k in ("iata", "icao")
    ]
    pairs = raw_pairs.groupBy(*code_cols).agg(F.sum("flights").alias("flights"))
    pairs = checkpoint_to_shared_folder(
        pairs.dropna(how="all", subset=["iata", "icao"])
    )

    components = connected_components(
        pairs.select(_node_id("iata").alias("a"), _node_id("icao").alias("b"))
    )
    pairs_with_node = pairs.withColumn(
        "node", F.coalesce(_node_id("iata"), _node_id("icao"))
    )
    members = lookup_join(pairs_with_node, components, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = members.groupBy("root").agg(
        F.min("iata").alias("group_iata"),
        F.min("icao").alias("group_icao"),
        row_count("group_size"),
        F.sum("flights").alias("group_flights"),
    )
    return lookup_join(members, checkpoint_to_shared_folder(groups), ["root"]).select(
        "iata",
        "icao",
        "group_iata",
        "group_icao",
        "group_size",
        "flights",
        "group_flights",
    )
