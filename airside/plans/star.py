"""Gold layer: build the star schema from Silver, write it, and denormalize it for analysis."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside import model
from airside.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_FLIGHTS,
    FACT_SOURCE_COLUMNS,
    FOREIGN_KEYS,
    STAR_TABLES,
    StarTable,
)
from airside.operators.lookup import lookup_join
from airside.operators.numbering import assign_ids_to_stored_rows
from airside.operators.parallel import parallel_map, run_concurrently
from airside.plans import dimensions
from airside.plans.silver import read_silver
from airside.sources import csv, storage
from airside.sources.dated import DatePartitionedTable, with_partition_day
from airside.sources.star import Star

log = logging.getLogger(__name__)


def get_fact_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the fact table stored under ``folder``, partitioned by flight date."""
    return DatePartitionedTable(
        spark, f"{folder}/{FACT_FLIGHTS.name}", FACT_FLIGHTS.schema
    )


def resolve_foreign_keys(
    flights_with_ids: DataFrame, ids: Mapping[StarTable, DataFrame]
) -> DataFrame:
    """Convert Silver rows with a ``flight_id`` to fact rows, retaining ``flight_date``.

    ``ids`` holds one row per natural key of each dimension. Lookups use null-safe joins.
    """
    facts = flights_with_ids
    for fk in FOREIGN_KEYS:
        key_lookup = ids[fk.dimension].select(fk.dimension.id, *fk.dimension.key)
        key_lookup = key_lookup.toDF(fk.column, *fk.silver_key)
        facts = lookup_join(facts, key_lookup, fk.silver_key, nulls_match=True)
    fact_cols = [
        F.col(FACT_SOURCE_COLUMNS.get(name, name)).alias(name)
        for name in FACT_FLIGHTS.schema.names
    ]
    return facts.select(*fact_cols, "flight_date")


def build_star(spark: SparkSession, silver: str, gold: str) -> dict[str, int]:
    """Build and overwrite the four dimensions and the fact table, and return their row counts."""
    flights = read_silver(spark, silver)

    def assign_member_ids() -> DataFrame:
        members = storage.checkpoint_to_shared_folder(
            dimensions.extract_members(flights)
        )
        return storage.materialize_temp_table(
            dimensions.assign_ids_by_key(members), "members"
        )

    flights_with_ids, members, n_flights = run_concurrently(
        spark,
        lambda: assign_ids_to_stored_rows(flights, FACT_FLIGHTS.id),
        assign_member_ids,
        flights.count,
    )
    return _write_tables(flights_with_ids, n_flights, members, gold)


def build_star_in_file_order(
    spark: SparkSession, file: str, gold: str
) -> dict[str, int]:
    """Like ``build_star``, but read one CSV file whose row order determines all ids and names.

    A flight's id is its position in the file. Dimension members get ids in order of first
    occurrence and take their name from that row.
    """
    with storage.working_folder(spark, "records") as folder:
        flights = storage.stored(
            csv.read_large_csv(spark, file, model.SILVER_SCHEMA, FACT_FLIGHTS.id),
            folder,
        )
        members = storage.checkpoint_to_shared_folder(
            dimensions.extract_members(flights, order=FACT_FLIGHTS.id)
        )
        n_flights = flights.count()
        members_with_ids = dimensions.assign_ids_by_first_seen(members, n_flights)
        return _write_tables(
            flights,
            n_flights,
            storage.materialize_temp_table(members_with_ids, "members"),
            gold,
        )


def _write_tables(
    flights: DataFrame, n_flights: int, members: DataFrame, gold: str
) -> dict[str, int]:
    """Write the five tables and return their row counts.

    Surrogate keys are consistent across tables because all come from the materialized ``members``.
    """
    spark = flights.sparkSession
    dimension_dfs = {
        table: dimensions.to_dimension(members, table) for table in DIMENSIONS
    }

    def write_table(table: StarTable) -> int:
        if table is not FACT_FLIGHTS:
            return storage.stored(dimension_dfs[table], f"{gold}/{table.name}").count()
        fact_table = get_fact_table(spark, gold)
        fact_table.overwrite(
            with_partition_day(
                resolve_foreign_keys(flights, dimension_dfs), "flight_date"
            )
        )
        return fact_table.read().count()

    counts = {
        table.name: count
        for table, count in parallel_map(spark, write_table, STAR_TABLES).items()
    }
    log.info("built the star in %s: %s", gold, counts)
    if counts[FACT_FLIGHTS.name] != n_flights:
        log.warning(
            "%d facts were made of %d Silver rows", counts[FACT_FLIGHTS.name], n_flights
        )
    return {"silver": n_flights, **counts}


def write_facts(facts: DataFrame, dates: DataFrame, folder: str) -> None:
    """Overwrite the fact table under ``folder``, partitioned by the date looked up in ``dates``."""
    facts_with_dates = lookup_join(
        facts, dates.select(DIM_DATE.id, "full_date"), [DIM_DATE.id]
    )
    get_fact_table(facts.sparkSession, folder).overwrite(
        with_partition_day(facts_with_dates, "full_date")
    )


def write_star(star: Star, folder: str) -> None:
    """Write an externally built star schema, unchanged, in the layout that a refresh can update."""

    def write_table(table: StarTable) -> None:
        if table is FACT_FLIGHTS:
            write_facts(star[FACT_FLIGHTS], star[DIM_DATE], folder)
        else:
            storage.stored(star[table], f"{folder}/{table.name}")

    parallel_map(star[FACT_FLIGHTS].sparkSession, write_table, STAR_TABLES)


def _with_dimension_attributes(
    facts: DataFrame, star: Star, fk: model.ForeignKey, **names: str
) -> DataFrame:
    """Join columns from the dimension that ``fk`` references; ``names`` maps alias to column."""
    dimension_df = star[fk.dimension].select(fk.dimension.id, *names.values())
    return lookup_join(facts, dimension_df.toDF(fk.column, *names), [fk.column])


def facts_with_natural_keys(star: Star) -> DataFrame:
    """Return the fact rows with the natural key for each of their five foreign keys."""
    facts, key_cols = star[FACT_FLIGHTS], []
    for fk in FOREIGN_KEYS:
        names = fk.dimension.key if fk.dimension is DIM_DATE else fk.silver_key
        facts = _with_dimension_attributes(
            facts, star, fk, **dict(zip(names, fk.dimension.key))
        )
        key_cols += names
    return facts.select(
        FACT_FLIGHTS.id,
        *[fk.column for fk in FOREIGN_KEYS],
        *key_cols,
        *FACT_SOURCE_COLUMNS,
    )


def facts_with_names(star: Star) -> DataFrame:
    """Return the fact rows with their date, airline name, registration and airport names."""
    labels = {
        model.DATE_FK: {"full_date": "full_date"},
        model.AIRLINE_FK: {"airline_name": "airline_name"},
        model.AIRCRAFT_FK: {"registration": "registration"},
        model.DEPARTURE_FK: {"dep_airport_name": "airport_name"},
        model.ARRIVAL_FK: {"arr_airport_name": "airport_name"},
    }
    facts = star[FACT_FLIGHTS]
    for fk, names in labels.items():
        facts = _with_dimension_attributes(facts, star, fk, **names)
    label_cols = [name for names in labels.values() for name in names]
    return facts.select(*model.FACT_IDS_SCHEMA.names, *label_cols, *FACT_SOURCE_COLUMNS)


def denormalize(star: Star) -> DataFrame:
    """Join each fact row to its airports, airline and date. Dangling foreign keys yield nulls."""
    airport_cols = ("iata", "icao", "airport_name")
    attributes = {
        model.DEPARTURE_FK: {f"dep_{name}": name for name in airport_cols},
        model.ARRIVAL_FK: {f"arr_{name}": name for name in airport_cols},
        model.AIRLINE_FK: {
            "airline_name": "airline_name",
            "airline_iata": "iata",
            "airline_icao": "icao",
        },
        model.DATE_FK: {name: name for name in DIM_DATE.schema.names[1:]},
    }
    denormalized = star[FACT_FLIGHTS]
    for fk, names in attributes.items():
        denormalized = _with_dimension_attributes(denormalized, star, fk, **names).drop(
            fk.column
        )
    return denormalized
