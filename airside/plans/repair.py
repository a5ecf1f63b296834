"""Repair key violations left in a star schema by earlier loads, so it passes both key checks."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.measures import zero_if_null
from airside.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_FLIGHTS,
    FOREIGN_KEYS,
    ForeignKey,
    StarTable,
)
from airside.operators.lookup import lookup_join
from airside.operators.numbering import assign_sequential_ids
from airside.operators.parallel import parallel_map
from airside.operators.ranking import deduplicate_by_key
from airside.plans.star import write_facts
from airside.sources import storage
from airside.sources.star import Star, read_star

log = logging.getLogger(__name__)

BLANKED_MEMBERS = "_blanked_members"


@dataclass(frozen=True)
class _MergedDimension:
    """A deduplicated dimension, its mapping of old ids to ``successor``, and its unknown member id."""

    members: DataFrame
    successors: DataFrame
    blank_id: int


def _merge_members(
    existing_members: DataFrame, dimension: StarTable, folder: str
) -> _MergedDimension:
    """Deduplicate a dimension by natural key.

    Keyless members are merged into the unknown member, which orphaned foreign keys also map to.
    """
    is_unknown = reduce(and_, map(F.isnull, dimension.schema.names[1:]))
    is_keyless = reduce(and_, map(F.isnull, dimension.key))
    fallback_member = existing_members.agg(
        (zero_if_null(F.max(dimension.id)) + 1).alias(dimension.id)
    )
    candidates = existing_members.unionByName(fallback_member, allowMissingColumns=True)
    deduplicated = deduplicate_by_key(
        candidates, dimension.key, [is_unknown, -F.col(dimension.id)]
    )
    members = storage.stored(
        deduplicated.select(*dimension.schema.names), f"{folder}/{dimension.name}"
    )

    report_path = f"{folder}/{BLANKED_MEMBERS}/{dimension.name}"
    if keyless_count := storage.stored(
        existing_members.filter(is_keyless & ~is_unknown), report_path
    ).count():
        log.warning(
            "%d members without a key became the blank; see %s",
            keyless_count,
            report_path,
        )

    surviving_ids = members.select(
        *dimension.key, F.col(dimension.id).alias("successor")
    )
    id_mapping = lookup_join(
        existing_members, surviving_ids, dimension.key, nulls_match=True
    )
    id_mapping = storage.checkpoint_to_shared_folder(
        id_mapping.select(dimension.id, "successor")
    )
    return _MergedDimension(
        members, id_mapping, members.filter(is_unknown).first()[dimension.id]
    )


def _remap_foreign_key(
    facts: DataFrame, foreign_key: ForeignKey, merged_dimension: _MergedDimension
) -> DataFrame:
    joined = lookup_join(
        facts,
        merged_dimension.successors.toDF(foreign_key.column, "successor"),
        [foreign_key.column],
    )
    new_id = F.coalesce("successor", F.lit(merged_dimension.blank_id))
    return joined.withColumn(foreign_key.column, new_id).drop("successor")


def _reassign_duplicate_ids(facts: DataFrame, folder: str) -> DataFrame:
    """Assign new ids to all flights with a duplicate id, since none takes precedence."""
    duplicate_ids = (
        facts.groupBy(FACT_FLIGHTS.id)
        .count()
        .filter(F.col("count") > 1)
        .select(FACT_FLIGHTS.id)
    )
    duplicate_ids = storage.checkpoint_to_shared_folder(duplicate_ids)
    max_id = facts.agg(zero_if_null(F.max(FACT_FLIGHTS.id))).first()[0]
    conflicting_facts = lookup_join(
        facts, duplicate_ids, [FACT_FLIGHTS.id], "inner"
    ).drop(FACT_FLIGHTS.id)
    renumbered_facts = assign_sequential_ids(
        conflicting_facts, FACT_FLIGHTS.id, folder, after=max_id
    )
    return lookup_join(
        facts, duplicate_ids, [FACT_FLIGHTS.id], "left_anti"
    ).unionByName(renumbered_facts)


def repair_star(spark: SparkSession, gold_path: str, output_path: str) -> Star:
    """Write a repaired copy of the star schema at ``gold_path`` to ``output_path`` and return it.

    Identical fact rows come from repeated loads and are deduplicated; no other flights are dropped.
    Dimension members with the same natural key are merged into the one with the smallest id. Null
    and orphaned foreign keys map to an unknown (blank) member, which has no key or name. Members
    with a name but no key are also merged into it and reported under ``BLANKED_MEMBERS``.
    """
    storage.validate_no_overlap(spark, gold_path, output_path)
    star = read_star(spark, gold_path)

    def merge_dimension(dimension: StarTable) -> _MergedDimension:
        return _merge_members(star[dimension], dimension, output_path)

    merged_dimensions = parallel_map(spark, merge_dimension, DIMENSIONS)
    with storage.working_folder(spark, "repair") as temp_path:
        distinct_facts = storage.stored(
            star[FACT_FLIGHTS].distinct(), f"{temp_path}/facts"
        )
        facts = _reassign_duplicate_ids(distinct_facts, f"{temp_path}/rivals")
        for foreign_key in FOREIGN_KEYS:
            facts = _remap_foreign_key(
                facts, foreign_key, merged_dimensions[foreign_key.dimension]
            )
        write_facts(facts, merged_dimensions[DIM_DATE].members, output_path)
    log.info("wrote the mended star to %s", output_path)
    return read_star(spark, output_path)
