"""Test the operators against brute-force references, using skewed synthetic data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airside.operators.components import connected_components
from airside.operators.lookup import lookup_join
from airside.operators.numbering import with_row_number, assign_sequential_ids
from airside.operators.parallel import parallel_map
from airside.operators.quantiles import exact_quantiles
from airside.operators.ranking import deduplicate_by_key, top_n_per_group, with_rank
from airside.operators.sequences import get_consecutive_pairs
from airside.operators.sizing import (
    BROADCAST_CONFIG_KEY,
    estimate_size_bytes,
    measure_size_bytes,
    repartition_if_small,
)
from tests.support import collect_multiset, get_executed_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return rows split evenly between one hot key, null keys and unique keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    return spark.range(0, 9000, numPartitions=12).select("id", key.alias("key"))


@pytest.fixture
def entries(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), ("4", 4), ("unused", 5)]
    return spark.createDataFrame(rows, "key string, entry int")


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["salted", "broadcast"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_matches_standard_join(
    skewed, entries, setting, how, nulls_match, limit
):
    setting(BROADCAST_CONFIG_KEY, limit)
    condition = (
        skewed.key.eqNullSafe(entries.key) if nulls_match else skewed.key == entries.key
    )
    expected = skewed.join(entries, condition, how).drop(entries.key)
    actual = lookup_join(skewed, entries, ["key"], how, nulls_match)
    assert collect_multiset(actual, *expected.columns) == collect_multiset(expected)


def test_lookup_join_broadcasts_only_within_size_threshold(skewed, entries, setting):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(skewed, entries, ["key"])
    )
    setting(BROADCAST_CONFIG_KEY, "100")
    assert "SortMergeJoin" in get_executed_plan(lookup_join(skewed, entries, ["key"]))


def test_salted_lookup_join_distributes_hot_keys_across_partitions(
    skewed, entries, setting
):
    setting(BROADCAST_CONFIG_KEY, "0")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(skewed, entries, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        collect_rows(joined_df.groupBy("key").agg(F.count_distinct("task")))
    )
    assert partitions_per_key["hot"] > 3 and partitions_per_key[None] > 3


def test_lookup_join_preserves_columns_that_collide_with_internal_names(
    skewed, entries, setting
):
    setting(BROADCAST_CONFIG_KEY, "0")
    df = skewed.withColumns(
        {name: F.lit(7) for name in ("_hash", "_salts", "_key_key")}
    )
    assert lookup_join(df, entries, ["key"]).columns == [*df.columns, "entry"]


def test_measured_size_includes_nested_values(spark):
    df = spark.sql(
        "SELECT array_repeat(struct(array(repeat('x', 1000))), 100) AS nested"
    )
    assert 100_000 < measure_size_bytes(df) < 110_000


def test_row_numbers_are_contiguous_and_independent_of_input_order(skewed):
    numbered_df = with_row_number(skewed.repartition(5), "rank", [F.desc("id")])
    assert dict(collect_rows(numbered_df, "id", "rank")) == {
        n: 9000 - n for n in range(9000)
    }


def test_sequential_ids_are_contiguous_across_file_splits_and_duplicates(
    skewed, setting, tmp_path
):
    setting("parquet.block.size", "1024")
    setting("spark.sql.files.maxPartitionBytes", "2048")
    numbered_df = assign_sequential_ids(
        skewed.select("key"), "id", str(tmp_path / "rows")
    )
    assert sorted(collect_rows(numbered_df, "id")) == [(n,) for n in range(1, 9001)]
    assert collect_multiset(numbered_df, "key") == collect_multiset(skewed, "key")
    assert "Exchange hashpartitioning" not in get_executed_plan(numbered_df)


def test_deduplicate_by_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        (None, None, "a"),
        (None, 1, "b"),
        (1, 2, None),
        (1, 1, "c"),
        (2, None, "d"),
    ]
    df = spark.createDataFrame(rows, "key int, rank int, label string")
    deduped_df = deduplicate_by_key(df, ["key"], ["rank"], F.count("*").alias("rows"))
    assert collect_multiset(deduped_df) == Counter(
        [(None, 1, "b", 2), (1, 2, None, 2), (2, None, "d", 1)]
    )


def test_top_n_limits_groups_before_shuffle(skewed):
    top_df = top_n_per_group(skewed.filter("key = 'hot'"), 2, [F.desc("id")], ["key"])
    assert collect_rows(top_df, "id", "position") == [(8997, 1), (8994, 2)]
    assert "Partial" in get_executed_plan(top_df)


def test_ties_share_a_rank(spark):
    rows = [(group, count) for group in "ab" for count in (5, 5, 3, 1, 1, 0)] + [
        ("b", 9)
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "g string, n int"), "rank", "n", ["g"]
    )
    expected = [(g, n, 1 + sum(h == g and m > n for h, m in rows)) for g, n in rows]
    assert collect_multiset(ranked_df) == Counter(expected)


@pytest.mark.parametrize("size", [1, 2, 1001])
def test_exact_quantiles_match_numpy(spark, size):
    rng = random.Random(size)
    values = [rng.choice([0, rng.randrange(-(2**31), 2**31)]) for _ in range(size)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "value int")
    probabilities = [0, 0.1, 0.25, 0.75, 1]
    assert exact_quantiles(df, "value", probabilities) == pytest.approx(
        np.quantile(values, probabilities)
    )


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(2000, leaf) for leaf in range(1000, 1200)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    edges_df = spark.createDataFrame([*edges, (7, None)], "a int, b int")
    components_df = connected_components(edges_df)
    assert collect_multiset(components_df) == Counter(expected)
    assert estimate_size_bytes(components_df).bit_length() < 1000


def test_connected_components_on_hub_too_large_to_broadcast(spark, setting):
    setting(BROADCAST_CONFIG_KEY, "0")
    edges_df = spark.range(0, 3000, numPartitions=6).select(
        "id", F.lit(5000).alias("hub")
    )
    assert collect_multiset(connected_components(edges_df)) == Counter(
        (n, 0) for n in [*range(1, 3000), 5000]
    )


@pytest.mark.parametrize(
    "reach, bits", [(40, 16), (3000, 3), (3000, 7), (2**63 - 1, 7)]
)
def test_consecutive_pairs_are_independent_of_bucket_boundaries(spark, reach, bits):
    rng = random.Random(reach)
    min_position = -reach if reach > 2**32 else 0
    positions = {rng.randint(min_position, reach) for _ in range(400)} | {0, 1, reach}
    rows = [
        (rng.choice("aab") if p % 5 else None, p, rng.choice("xyz")) for p in positions
    ]
    expected = Counter()
    for key in ("a", "b", None):
        values = [
            value for _, value in sorted(row[1:] for row in rows if row[0] == key)
        ]
        expected.update((key, *pair) for pair in zip(values, values[1:]))
    df = spark.createDataFrame(
        rows + rows[:50], "key string, position long, value string"
    )
    assert (
        collect_multiset(get_consecutive_pairs(df, ["key"], "position", "value", bits))
        == expected
    )


def test_only_small_tables_are_repartitioned(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**12, numPartitions=1000)
    assert (
        repartition_if_small(small_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df, "id") is large_df


def test_parallel_map_propagates_exceptions(spark):
    assert parallel_map(spark, lambda n: spark.range(n).count(), [1, 2]) == {1: 1, 2: 2}
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])
