"""Group codeshare flight codes by physical flight so that each flight is counted once.

A marketing code references its operating flight, but not always directly: it may reference another
marketing code, or two codes may reference each other. A movement is therefore a connected component
of these references within one slot (flight date, departure airport and scheduled time).
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions import parsing, text
from airside.functions.measures import row_count, total
from airside.operators.components import connected_components
from airside.sources.storage import checkpoint_to_shared_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Movements:
    """One row per aircraft movement, and the number of polls dropped for missing key fields."""

    flights: DataFrame
    dropped_polls: int


def find_movements(flight_polls: DataFrame, codeshare_polls: DataFrame) -> Movements:
    """Return each movement's slot, ``flight_codes`` and ``operating_flight``.

    Each code has an edge to the operator in its latest poll that references a different code. The
    operating flight is the code with no outgoing edge or, in a cycle, the smallest code.
    ``operator_polled`` indicates whether the feed contains a poll of the operating flight itself.
    """
    polls = flight_polls.unionByName(codeshare_polls, allowMissingColumns=True)
    polls_by_code = checkpoint_to_shared_folder(_aggregate_polls_by_code(polls))
    dropped_count = (
        polls_by_code.filter(F.isnull("node")).agg(total("polls")).first()[0]
    )
    log.info("dropped %d polls without a date, flight code or airport", dropped_count)

    codes = polls_by_code.dropna(subset="node")
    operator_node = F.col("node").withField("code", F.col("operator")).alias("target")
    edges = codes.dropna(subset="operator").select("node", operator_node)
    nodes = (
        codes.unionByName(
            edges.select(F.col("target").alias("node")), allowMissingColumns=True
        )
        .unionByName(connected_components(edges), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            (F.count("polls") > 0).alias("is_polled"),
            (F.count("operator") > 0).alias("points"),
            F.coalesce(F.max("root.code"), F.col("node.code")).alias("movement"),
        )
    )
    movements = nodes.groupBy(F.col("node.slot").alias("slot"), "movement").agg(
        F.min(F.struct("points", "node.code", "is_polled")).alias("operating"),
        F.array_join(F.sort_array(F.collect_list("node.code")), ",").alias(
            "flight_codes"
        ),
        row_count("code_count"),
    )
    operating_cols = [
        F.col("operating.code").alias("operating_flight"),
        F.col("operating.is_polled").alias("operator_polled"),
    ]
    return Movements(
        movements.select("slot.*", *operating_cols, "flight_codes", "code_count"),
        dropped_count,
    )


def _normalize_code(col_name: str) -> Column:
    return F.upper(text.null_if_empty(text.clean(col_name)))


def _aggregate_polls_by_code(polls: DataFrame) -> DataFrame:
    """Aggregate ``polls`` and ``operator`` per ``node`` (slot and code; null for invalid polls)."""
    normalized_polls = polls.select(
        "poll_id",
        parsing.parse_date("flight_date").alias("flight_date"),
        _normalize_code("departure.iata").alias("dep_iata"),
        parsing.parse_instant("departure.scheduled").alias("dep_scheduled"),
        _normalize_code("arrival.iata").alias("arr_iata"),
        _normalize_code("flight.iata").alias("code"),
        _normalize_code("operated_by.flight_iata").alias("named"),
    )
    is_valid = (
        F.isnotnull("flight_date")
        & F.concat("code", "dep_iata", "arr_iata").isNotNull()
    )
    slot = F.struct("flight_date", "dep_iata", "dep_scheduled").alias("slot")
    latest_ref = F.max(
        F.when(F.col("named") != F.col("code"), F.struct("poll_id", "named"))
    )
    by_node = normalized_polls.groupBy(
        F.when(is_valid, F.struct(slot, "code")).alias("node")
    )
    return by_node.agg(row_count("polls"), latest_ref["named"].alias("operator"))
