"""Test apportionment against a seat-by-seat reference, and block selection in source mixing."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from airside.llm import queries
from airside.llm.apportionment import apportion_sainte_lague
from airside.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from tests.llm.support import assert_no_python_or_cartesian, generate_text, table
from tests.support import collect_multiset, collect_rows

DOCS_SCHEMA = "doc_id long, text string, source string, size string"
WEIGHTS_SCHEMA = "source string, weight double"
RECIPE = MixConfig(scale=1.5, max_epochs=2, shards=7, block_tokens=10)


@pytest.fixture(scope="module")
def docs(spark):
    """The sources B, a, é, z and null have 1000, 6000, 2000, 0 and 1000 words."""
    counts = {"B": 20, "a": 20, "é": 38, None: 20}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 50), source, "own")
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (500, generate_text(500, 5000), "a", None),
        (501, None, "a", None),
        (502, " \n", "z", None),
    ]
    return table(
        spark, [*rows, *[(None, generate_text(0, 50), "é", None)] * 2], DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def weights(spark, docs):
    return table(
        spark, collect_rows(assign_cyclic_weights(docs, [5, 2, 1])), WEIGHTS_SCHEMA
    )


@pytest.fixture(scope="module")
def mix(docs, weights):
    return mix_sources(docs, weights, RECIPE)


@pytest.mark.parametrize("seats", [3, 400, 5000])
def test_allocates_seats_to_highest_quotients(spark, seats):
    rng = random.Random(seats)
    parties = [
        (name, rng.choice([0, 1, 3, 5, 40]), rng.randint(0, 60)) for name in range(30)
    ]
    quotients = [
        (-Fraction(weight, 2 * allocated + 1), name)
        for name, weight, capacity in parties
        for allocated in range(capacity * (weight > 0))
    ]
    expected = Counter(name for _, name in sorted(quotients)[:seats])
    parties_df = table(spark, parties, "name int, weight int, capacity int")
    allocation_df = apportion_sainte_lague(parties_df, "name", seats)
    assert Counter(dict(collect_rows(allocation_df, "name", "seats"))) == expected


def test_weights_cycle_by_code_point_with_null_last(weights):
    assert dict(collect_rows(weights)) == {"B": 5, "a": 2, "z": 1, "é": 5, None: 2}


def test_redistributes_excess_from_capped_sources(mix):
    assert_no_python_or_cartesian(mix.documents)
    targets = {"B": 2000, "a": 7000, "z": 0, "é": 4000, None: 2000}
    assert dict(collect_rows(mix.documents, "source", "target")) == targets
    assert dict(collect_rows(mix.documents.groupBy("source").sum("taken"))) == targets


def test_pieces_fill_each_shard_quota_exactly(mix):
    assigned_blocks = Counter()
    shard_sizes = Counter()
    for source, size, pieces in collect_rows(mix.documents, "source", "size", "pieces"):
        coverage = Counter(
            offset
            for piece in pieces
            for offset in range(piece["start"], piece["stop"])
        )
        assert set(coverage) == set(range(size)) and set(coverage.values()) <= {1, 2}
        for piece in pieces:
            assigned_blocks[source, piece["shard"]] += Fraction(
                piece["stop"] - piece["start"], 10
            )
    for source, shard, blocks in collect_rows(mix.quotas):
        assert assigned_blocks.pop((source, shard), 0) == blocks
        shard_sizes[shard] += blocks
    assert (
        not assigned_blocks
        and len(shard_sizes) == 7
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_whole_documents_returns_input_rows_once_or_twice(docs, mix):
    input_rows = collect_multiset(docs.where("doc_id IS NULL OR doc_id <= 500"))
    mixed_rows = collect_multiset(mix.whole_documents())
    assert (
        input_rows <= mixed_rows <= input_rows + input_rows and mixed_rows != input_rows
    )


def test_selection_depends_on_seed_not_partitioning(docs, weights, mix):
    def collect_pieces(mix_result):
        return collect_multiset(
            mix_result.documents.selectExpr("doc_id", "string(pieces)")
        )

    baseline = collect_pieces(mix)
    assert collect_pieces(mix_sources(docs.repartition(3), weights, RECIPE)) == baseline
    assert (
        collect_pieces(mix_sources(docs, weights, replace(RECIPE, seed=1))) != baseline
    )


def test_samples_only_sources_with_positive_weight(spark, docs):
    weights = table(
        spark, [("B", 1), ("B", 2), (None, 4), ("a", -1), ("é", None)], WEIGHTS_SCHEMA
    )
    documents = mix_sources(
        docs, weights, MixConfig(scale=0.1, block_tokens=10, arcs=3)
    ).documents
    tokens_by_source = dict(
        collect_rows(documents.where("taken > 0").groupBy("source").sum("taken"))
    )
    assert tokens_by_source == {"B": 430, None: 570}


def test_query_is_within_two_blocks_of_each_target(spark, sample):
    documents = queries.source_mix(spark, sample("sf0.01")).toArrow().to_pandas()
    sources = documents.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * documents["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 2 * MixConfig().block_tokens
    assert (documents.taken <= 2 * documents["size"]).all()
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    tokens_per_weight = (sources.target / weights).max()
    capped_targets = [
        min(weight * tokens_per_weight, 2 * size)
        for weight, size in zip(weights, sources["size"])
    ]
    assert list(sources.target) == pytest.approx(capped_targets)
