"""Allocate a total across rows in proportion to ``weight``, capped at each row's ``capacity``.

Rows are never collected to the driver, so the input can be any size. It should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import zero_if_null, row_count, total
from airside.operators.numbering import with_row_number


def compute_capped_shares(parties: DataFrame, amounts: Sequence[float]) -> list[Column]:
    """Return a weighted share column per amount, redistributing any excess over capacity.

    If total capacity is insufficient, every party with a positive weight gets its full capacity.
    """
    weight, capacity, multipliers = (
        F.col("weight"),
        F.col("capacity"),
        [0.0] * len(amounts),
    )
    while True:
        agg_exprs = [
            F.struct(
                total(F.when(is_capped, capacity)), total(F.when(~is_capped, weight))
            )
            for is_capped in (
                capacity <= weight * multiplier for multiplier in multipliers
            )
        ]
        totals = parties.agg(*agg_exprs).head()
        new_multipliers = [
            (
                max(multiplier, (amount - capped_total) / uncapped_weight)
                if uncapped_weight
                else multiplier
            )
            for multiplier, amount, (capped_total, uncapped_weight) in zip(
                multipliers, amounts, totals
            )
        ]
        if new_multipliers == multipliers:
            return [
                F.least(capacity, weight * multiplier) for multiplier in multipliers
            ]
        multipliers = new_multipliers


def apportion_sainte_lague(parties: DataFrame, key: str, total_seats: int) -> DataFrame:
    """Add a ``seats`` column using the Sainte-Lague method, breaking ties by ``key``.

    Seats go to the highest quotients weight / 1, 3, 5, ... Rounding changes a share by at most half
    a seat, so the rounded shares of a slightly smaller and a slightly larger total give lower and
    upper bounds. Only the quotients between the bounds, about two per party, need to be ranked.
    """
    margin = parties.count()
    shares = compute_capped_shares(
        parties, [total_seats - margin, total_seats + margin]
    )
    lower, upper = (F.floor(share + 0.5) for share in shares)
    seat_index = F.explode(F.when(lower < upper, F.sequence(lower, upper - 1))).alias(
        "held"
    )
    quotient = F.col("weight") / (2 * F.col("held") + 1)
    candidates = parties.select(key, "weight", seat_index).select(
        key, quotient.alias("quotient")
    )
    ranked = with_row_number(candidates, "rank", [F.desc("quotient"), key])
    remaining_seats = total_seats - parties.agg(total(lower)).head()[0]
    awarded = (
        ranked.filter(F.col("rank") <= remaining_seats)
        .groupBy(key)
        .agg(row_count("seats"))
    )
    return parties.join(awarded, key, "left").withColumn(
        "seats", lower + zero_if_null("seats")
    )
