"""Name-keyed Gold layout, in which dimensions retain every spelling variant.

Flights join to airlines by name, to aircraft by registration and to airports by IATA code alone,
so a flight fans out to one row per variant of a join key. The layout exists for consumers that
already rely on it. Its marts are built from Silver and are not affected by the fan-out.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.analytics.marts import MARTS, build_marts
from airside.functions import calendar
from airside.functions.measures import row_count, total
from airside.model import DIM_DATE, DELAY_COLUMNS, FACT_FLIGHTS, TIME_COLUMNS
from airside.operators.lookup import lookup_join
from airside.operators.numbering import (
    KEY_BLOCKS,
    assign_sequential_ids,
    with_running_total,
)
from airside.operators.parallel import parallel_map, run_concurrently
from airside.operators.sizing import repartition_if_small
from airside.plans.dimensions import unpivot_airports, to_dimension
from airside.plans.silver import read_silver
from airside.sources import storage
from airside.sources.dated import DatePartitionedTable, with_partition_day

log = logging.getLogger(__name__)

MEASURES = ("flight_number", "flight_status", *DELAY_COLUMNS, *TIME_COLUMNS)

# Columns that identify an entry in any dimension: its lookup key and one or two attributes.
_ENTRY_KEY = ("dimension", "lookup_key", "detail", "further_detail")
_ENTRY_COLUMNS = {
    "airline": (
        "lookup_key airline_name",
        "detail airline_iata",
        "further_detail airline_icao",
    ),
    "aircraft": ("lookup_key aircraft_registration", "detail aircraft_iata"),
    "airport": (
        "detail airport_name",
        "lookup_key iata_code",
        "further_detail icao_code",
    ),
}
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class DimensionLookup:
    """A fact-to-dimension join. ``columns`` lists the dimension's columns by their Silver names."""

    name: str
    dimension: str
    key: str
    columns: tuple[str, ...]


LOOKUPS = (
    DimensionLookup(
        "airline",
        "airline",
        "airline_name",
        ("airline_name", "airline_iata", "airline_icao"),
    ),
    DimensionLookup(
        "aircraft",
        "aircraft",
        "aircraft_registration",
        ("aircraft_registration", "aircraft_iata"),
    ),
    DimensionLookup(
        "departure_airport",
        "airport",
        "dep_iata",
        ("dep_airport", "dep_iata", "dep_icao"),
    ),
    DimensionLookup(
        "arrival_airport",
        "airport",
        "arr_iata",
        ("arr_airport", "arr_iata", "arr_icao"),
    ),
)


def entries(flights: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct airlines, aircraft and airports with a non-null lookup key."""
    airports = unpivot_airports(flights).select(
        "airport_name",
        F.col("iata").alias("iata_code"),
        F.col("icao").alias("icao_code"),
    )
    dimensions = {"airport": airports.dropna(subset="iata_code").distinct()}
    for source in LOOKUPS:
        if source.dimension not in dimensions:
            references = flights.select(*source.columns).dropna(subset=source.key)
            dimensions[source.dimension] = references.distinct()
    return dimensions


def build_wide_fact(flights: DataFrame, folder: str) -> DataFrame:
    """Build the denormalized name-keyed fact table, using ``folder`` to stage id assignment."""
    distinct_entries = entries(flights)
    dimensions = parallel_map(
        flights.sparkSession,
        lambda name: storage.checkpoint_to_shared_folder(distinct_entries[name]),
        distinct_entries,
    )
    fact = repartition_if_small(
        flights.select("flight_date", *[source.key for source in LOOKUPS], *MEASURES)
    )
    for source in LOOKUPS:
        fact = lookup_join(
            fact, dimensions[source.dimension].toDF(*source.columns), [source.key]
        )
    dimension_columns = [name for source in LOOKUPS for name in source.columns]
    return assign_sequential_ids(fact, FACT_FLIGHTS.id, folder).select(
        FACT_FLIGHTS.id, "flight_date", *dimension_columns, *MEASURES
    )


def _assign_entry_ids(flights: DataFrame) -> DataFrame:
    """Assign ids for all four dimensions in one scan. Each key's id range ends at ``last``."""
    date_lookup = DimensionLookup(
        "date", "date", "string(flight_date)", ("string(NULL)",)
    )
    references = flights.select(
        F.inline(F.array(*map(_lookup_reference, (date_lookup, *LOOKUPS))))
    )
    distinct_entries = (
        references.dropna(subset="lookup_key").select(*_ENTRY_KEY).distinct()
    )
    attributes = F.sort_array(
        F.collect_list(F.struct("detail", "further_detail"))
    ).alias("entries")
    keys = storage.checkpoint_to_shared_folder(
        distinct_entries.groupBy("dimension", "lookup_key").agg(attributes)
    )
    hash_bucket = F.pmod(F.xxhash64("lookup_key"), F.lit(KEY_BLOCKS))
    block = F.when(
        F.col("dimension") == date_lookup.dimension, F.year("lookup_key")
    ).otherwise(hash_bucket)
    keys = with_running_total(
        keys, "last", F.size("entries"), block, ["lookup_key"], ["dimension"]
    )
    return storage.materialize_temp_table(keys, "keys")


def _build_dimensions(keys: DataFrame) -> dict[str, DataFrame]:
    def explode_entries(name: str) -> DataFrame:
        exploded = keys.filter(F.col("dimension") == name).select(
            "*", F.posexplode("entries")
        )
        return exploded.selectExpr("last - pos AS member_id", "lookup_key", "col.*")

    date_columns = {
        "dimension": F.lit(DIM_DATE.name),
        "full_date": F.to_date("lookup_key"),
    }
    dates = to_dimension(
        explode_entries("date").withColumns(date_columns), DIM_DATE
    ).select(
        DIM_DATE.id,
        F.col("full_date").alias("flight_date"),
        "year",
        "month",
        "month_name",
        "day",
        calendar.weekday_name("full_date").alias("day_of_week"),
        "is_weekend",
    )
    return {DIM_DATE.name: dates} | {
        f"dim_{name}": explode_entries(name).selectExpr(
            f"member_id {name}_id", *columns
        )
        for name, columns in _ENTRY_COLUMNS.items()
    }


def _build_fact(flights: DataFrame, keys: DataFrame, dates: DataFrame) -> DataFrame:
    """Build facts from a Silver file scan, with gapless ids from a running total of join matches."""
    position_exprs = [
        "xxhash64(_metadata.file_path, _metadata.row_index) AS draw",
        "_metadata.row_index",
    ]
    input_columns = ["flight_date", *(source.key for source in LOOKUPS), *MEASURES]
    fact = flights.selectExpr(*position_exprs, *input_columns)

    # Enumerate each row's match combinations in mixed radix, with one digit per lookup.
    fanout_expr, foreign_key_exprs = "1L", []
    for source in LOOKUPS:
        last_id_column = f"{source.name}_last"
        count_column = f"{source.name}_count"
        dimension_keys = keys.filter(F.col("dimension") == source.dimension)
        dimension_keys = dimension_keys.selectExpr(
            f"lookup_key {source.key}",
            f"last {last_id_column}",
            f"size(entries) {count_column}",
        )
        fact = lookup_join(fact, dimension_keys, [source.key])
        foreign_key_exprs.append(
            f"{last_id_column} - (copy DIV ({fanout_expr})) % {count_column} AS {source.name}_id"
        )
        fanout_expr += f" * nvl({count_column}, 1)"

    num_blocks = BLOCKS_PER_TASK * int(
        flights.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block = F.pmod("draw", F.lit(num_blocks))
    fact = with_running_total(
        fact, "last_id", F.expr(fanout_expr), block, ["draw", "row_index"]
    )
    return (
        lookup_join(fact, dates.select(DIM_DATE.id, "flight_date"), ["flight_date"])
        .selectExpr("*", f"explode(sequence(0L, {fanout_expr} - 1)) AS copy")
        .selectExpr(
            f"last_id - copy AS {FACT_FLIGHTS.id}",
            DIM_DATE.id,
            *foreign_key_exprs,
            *MEASURES,
            "flight_date",
        )
    )


def build_gold_layer(
    spark: SparkSession, silver_path: str, gold_path: str
) -> DataFrame:
    """Write four dimensions, the fact table and four marts; return a summary of each written table."""
    flights = read_silver(spark, silver_path)

    def write_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return parallel_map(
            spark,
            lambda name: storage.stored(tables[name], f"{gold_path}/{name}"),
            tables,
        )

    def write_fact() -> dict[str, DataFrame]:
        fact = _build_fact(flights, keys, dimensions[DIM_DATE.name])
        table = DatePartitionedTable(
            spark, f"{gold_path}/{FACT_FLIGHTS.name}", fact.drop("flight_date").schema
        )
        table.overwrite(with_partition_day(fact, "flight_date"))
        return {FACT_FLIGHTS.name: table.read()}

    keys = _assign_entry_ids(flights)
    dimensions = _build_dimensions(keys)
    jobs = (
        write_fact,
        lambda: write_tables(dimensions),
        lambda: write_tables(build_marts(flights)),
    )
    tables = {
        name: df
        for result in run_concurrently(spark, *jobs)
        for name, df in result.items()
    }
    log.info("wrote %d tables to %s", len(tables), gold_path)

    def summarize_table(name: str) -> DataFrame:
        departures = (
            total("total_departures") if name in MARTS else F.lit(None).cast("long")
        )
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            row_count("row_count"),
            departures.alias("total_departures"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables))


def _lookup_reference(source: DimensionLookup) -> Column:
    """Build a struct of a flight's join key and one or two dimension attributes for a lookup."""
    attributes = [name for name in source.columns if name != source.key]
    return F.struct(
        F.lit(source.name).alias("lookup"),
        F.lit(source.dimension).alias("dimension"),
        F.expr(source.key).alias("lookup_key"),
        F.expr(attributes[0]).alias("detail"),
        F.expr(attributes[-1]).alias("further_detail"),
    )


def measure_join_fanout(flights: DataFrame) -> DataFrame:
    """Return the lookup keys that match multiple entries and the number of fact rows each adds."""
    reference_counts = storage.checkpoint_to_shared_folder(
        flights.select(F.inline(F.array(*map(_lookup_reference, LOOKUPS))))
        .dropna(subset="lookup_key")
        .groupBy("lookup", *_ENTRY_KEY)
        .agg(row_count("flights"))
    )
    ambiguous_keys = (
        reference_counts.select(*_ENTRY_KEY)
        .distinct()
        .groupBy("dimension", "lookup_key")
        .agg(row_count("entries"))
        .filter(F.col("entries") > 1)
    )
    return (
        reference_counts.groupBy("lookup", "dimension", "lookup_key")
        .agg(F.sum("flights").alias("flights"))
        .join(ambiguous_keys, ["dimension", "lookup_key"])
        .select("lookup", "lookup_key", "entries", "flights")
        .withColumn("extra_rows", F.col("flights") * (F.col("entries") - 1))
    )
