"""Build the star schema's dimensions from Silver, with surrogate keys that are stable across loads.

Members of all dimensions share one DataFrame, so Silver is scanned once and ids are assigned once.
A member is identified by its ``dimension`` plus either ``full_date`` or ``key_1`` and ``key_2``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside import model
from airside.functions import calendar
from airside.model import DIM_DATE, DIMENSIONS, FOREIGN_KEYS, StarTable
from airside.operators.numbering import KEY_BLOCKS, with_running_total
from airside.operators.parallel import parallel_map, run_concurrently
from airside.sources import storage
from airside.sources.tables import read_stored_table

# Airport role -> the prefix of its Silver columns.
ROLES = {"departure": "dep", "arrival": "arr"}

_MEMBER_KEY = ("dimension", "full_date", "key_1", "key_2")

# Foreign key -> the Silver column that holds the referenced member's name.
_NAME_COLUMNS = {
    model.AIRLINE_FK: "airline_name",
    model.DEPARTURE_FK: "dep_airport",
    model.ARRIVAL_FK: "arr_airport",
}


def unpivot_airports(flights: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each flight into two airport rows with ``is_arrival``, codes and ``airport_name``."""
    airport_structs = [
        F.struct(
            F.lit(role == "arrival").alias("is_arrival"),
            F.col(f"{prefix}_iata").alias("iata"),
            F.col(f"{prefix}_icao").alias("icao"),
            F.col(f"{prefix}_airport").alias("airport_name"),
        )
        for role, prefix in ROLES.items()
    ]
    return flights.select(F.inline(F.array(*airport_structs)), *extra_cols)


def _member_key_columns(dimension: StarTable, key_cols: Sequence[str]) -> list[Column]:
    exprs = (
        [*key_cols, "string(NULL)", "string(NULL)"]
        if dimension is DIM_DATE
        else ["date(NULL)", *key_cols]
    )
    exprs = [f"'{dimension.name}'", *exprs]
    return [F.expr(f"{expr} AS {name}") for expr, name in zip(exprs, _MEMBER_KEY)]


def extract_members(
    flights: DataFrame,
    dimensions: Sequence[StarTable] = DIMENSIONS,
    order: str = "dep_actual",
) -> DataFrame:
    """Return one row per natural key in Silver, nulls included, with the ``name`` first ``seen``.

    Occurrences are ranked departures before arrivals, then by the ``order`` column, nulls last.
    """
    member_structs = [
        F.struct(
            *_member_key_columns(fk.dimension, fk.silver_key),
            F.expr(_NAME_COLUMNS.get(fk, "string(NULL)")).alias("name"),
            F.lit(fk is model.ARRIVAL_FK).alias("is_arrival"),
        )
        for fk in FOREIGN_KEYS
        if fk.dimension in dimensions
    ]
    # Pre-aggregate the flights to a few name variants before the slower ordered aggregation.
    name_variants = (
        flights.select(F.inline(F.array(*member_structs)), order)
        .groupBy(*_MEMBER_KEY, "name", "is_arrival")
        .agg(F.min(order).alias("seen"))
    )
    first_seen = F.min(
        F.struct("is_arrival", F.isnull("seen"), "seen", F.isnull("name"), "name")
    )
    members = name_variants.groupBy(*_MEMBER_KEY).agg(first_seen.alias("first"))
    return members.select(*_MEMBER_KEY, "first.name", "first.is_arrival", "first.seen")


def _assign_member_ids(
    members: DataFrame, block: Column, order: Sequence[Column | str]
) -> DataFrame:
    return with_running_total(
        members, "member_id", F.lit(1), block, order, ["dimension"]
    )


def assign_ids_by_key(members: DataFrame) -> DataFrame:
    """Assign materialized members a ``member_id``, starting at 1 in each dimension.

    Ids depend only on the natural keys. Dates are in calendar order, with the unknown date last.
    """
    hash_bucket = F.pmod(F.xxhash64("key_1", "key_2"), F.lit(KEY_BLOCKS))
    block = F.coalesce(F.year("full_date"), hash_bucket + 2**31)
    return _assign_member_ids(
        members, block, [F.asc_nulls_last(name) for name in _MEMBER_KEY[1:]]
    )


def assign_ids_by_first_seen(members: DataFrame, max_seen: int) -> DataFrame:
    """Assign ids like ``assign_ids_by_key``, but ordered by ``seen`` (from 1 to ``max_seen``)."""
    range_bucket = F.floor(F.col("seen") * KEY_BLOCKS / (max_seen + 1))
    return _assign_member_ids(
        members, F.col("is_arrival").cast("int") * KEY_BLOCKS + range_bucket, ["seen"]
    )


def to_dimension(members_with_ids: DataFrame, dimension: StarTable) -> DataFrame:
    """Project one dimension's members onto its schema; attributes without a source are null."""
    date = F.col("full_date")
    column_exprs = {
        **dict(
            zip(
                dimension.key,
                [date] if dimension is DIM_DATE else map(F.col, _MEMBER_KEY[2:]),
            )
        ),
        dimension.id: F.col("member_id"),
        "airline_name": F.col("name"),
        "airport_name": F.col("name"),
        "year": F.year(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "day_of_week": F.weekday(date),
        "day": F.dayofmonth(date),
        "is_weekend": calendar.is_weekend(date),
    }
    null_string = F.lit(None).cast("string")
    members = members_with_ids.filter(F.col("dimension") == dimension.name)
    return members.select(
        *[
            column_exprs.get(name, null_string).alias(name)
            for name in dimension.schema.names
        ]
    )


def build_dimension(flights: DataFrame, dimension: StarTable) -> DataFrame:
    """Build a dimension from scratch, with deterministic ids starting at 1."""
    members = storage.checkpoint_to_shared_folder(extract_members(flights, [dimension]))
    return to_dimension(assign_ids_by_key(members), dimension)


def extend_dimensions(
    flights: DataFrame, folder: str, reserved_ids: Mapping[StarTable, int]
) -> DataFrame:
    """Append new members to the stored dimensions; existing rows are never updated.

    Returns the ``member_id`` of every member the flights reference, and its ``stored_id`` if it
    already existed. Duplicate stored keys resolve to their smallest id. New ids start after the
    maximum stored id or the dimension's entry in ``reserved_ids``, whichever is greater.
    """
    spark = flights.sparkSession
    paths = {table: f"{folder}/{table.name}" for table in reserved_ids}

    def read_stored_keys(table: StarTable) -> DataFrame:
        df = read_stored_table(spark, paths[table], table.schema)
        return df.select(
            *_member_key_columns(table, table.key), F.col(table.id).alias("stored_id")
        )

    stored_keys = reduce(DataFrame.union, map(read_stored_keys, reserved_ids))
    deduplicated_keys = (
        stored_keys.groupBy(*_MEMBER_KEY)
        .agg(F.min("stored_id").alias("stored_id"))
        .alias("stored")
    )
    join_condition = [F.expr(f"found.{name} <=> stored.{name}") for name in _MEMBER_KEY]
    joined = (
        extract_members(flights, list(reserved_ids))
        .alias("found")
        .join(deduplicated_keys, join_condition, "left")
    )
    incoming_members, max_stored_ids = run_concurrently(
        spark,
        lambda: storage.checkpoint_to_shared_folder(
            joined.select("found.*", "stored_id")
        ),
        lambda: dict(stored_keys.groupBy("dimension").max("stored_id").collect()),
    )

    id_offsets = [
        F.when(
            F.col("dimension") == table.name,
            max(max_stored_ids.get(table.name, 0), reserved_id),
        )
        for table, reserved_id in reserved_ids.items()
    ]
    new_members = assign_ids_by_key(incoming_members.filter(F.isnull("stored_id")))
    new_members = new_members.withColumn(
        "member_id", F.col("member_id") + F.coalesce(*id_offsets)
    )
    existing_members = incoming_members.dropna(subset="stored_id").withColumn(
        "member_id", F.col("stored_id")
    )
    members = storage.materialize_temp_table(
        existing_members.unionByName(new_members), "members"
    )

    def append_new_members(table: StarTable) -> None:
        new_rows = to_dimension(members.filter(F.isnull("stored_id")), table)
        if not new_rows.isEmpty():
            new_rows.write.mode("append").parquet(paths[table])

    parallel_map(spark, append_new_members, reserved_ids)
    return members


def list_id_assignments(members: DataFrame) -> DataFrame:
    """List the id ``extend_dimensions`` assigned to each composite key, and whether it is new."""
    dimension = F.replace("dimension", F.lit("dim_")).alias("dimension")
    is_new = F.isnull("stored_id").alias("is_new")
    return members.select(dimension, "key_1", "key_2", "stored_id", is_new, "member_id")
