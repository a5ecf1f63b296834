"""Test SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from airside.llm import queries
from airside.llm.bit_slices import link_within_radius
from airside.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
)
from airside.llm.tables import read_corpus_table
from airside.operators.components import connected_components
from airside.operators.sizing import BROADCAST_CONFIG_KEY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    reference_connected_components,
    table,
)
from tests.support import collect_multiset, collect_rows


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius=4):
    def is_within_radius(left, right):
        return (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= radius

    return reference_connected_components(fingerprints, is_within_radius)


def generate_chained_fingerprints(count):
    """Generate each fingerprint by flipping a few bits of an earlier one, so clusters form long chains."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_search_matches_brute_force(radius):
    fingerprints = generate_chained_fingerprints(300)
    roots = link_within_radius(
        fingerprints, np.arange(300) + 1, np.full(300, 300), radius
    )
    assert dict(enumerate(roots)) == reference_clusters(
        dict(enumerate(fingerprints.tolist())), radius
    )


@pytest.mark.parametrize("tile_rows", [2, 16, 2048])
def test_splitting_and_tiling_skewed_buckets_preserves_links(spark, tile_rows):
    fingerprints = set(generate_chained_fingerprints(700).view(np.int64).tolist())
    fingerprints |= {-(2**40) + i * 40503 % 2**20 for i in range(150)}
    links_df = find_hamming_links(
        table(spark, zip(fingerprints), "fingerprint long"), 4, tile_rows
    )
    assert "NestedLoop" not in links_df._jdf.queryExecution().executedPlan().toString()
    expected = reference_clusters(
        {fingerprint: fingerprint for fingerprint in fingerprints}
    )
    actual = dict(collect_rows(connected_components(links_df)))
    assert actual == {
        fingerprint: root
        for fingerprint, root in expected.items()
        if fingerprint != root
    }


def test_query_matches_brute_force_on_sample(spark, sample):
    docs = collect_rows(
        read_corpus_table(spark, sample("sf0.001"), "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in docs}
    roots = reference_clusters(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(
        collect_rows(queries.simhash_groups(spark, sample("sf0.001")))
    ) == sorted(expected)


def test_groups_edge_case_and_long_texts_with_broadcast_disabled(spark, setting):
    setting(BROADCAST_CONFIG_KEY, "0")
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "ONE",
        generate_text(1, 70_000),
        generate_text(1, 70_001),
        *["copy"] * 20,
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    actual = collect_rows(find_near_duplicate_groups(make_docs_df(spark, texts)))
    assert {
        doc_id: fingerprint % 2**64 for doc_id, fingerprint, _ in actual
    } == fingerprints
    assert {doc_id: root for doc_id, _, root in actual} == reference_clusters(
        fingerprints
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    expected = [
        (2, "same", 0, 0),
        (2, "other", 0, 0),
        (None, "alone", 0, 0),
        (7, None, 0, 0),
    ]
    duplicates = [(None, "same", 1, 1), (5, "SAME", 1, 1), (8, "", 1, 1)]
    schema = "doc_id long, text string, place int, row int"
    deduplicated_df = drop_near_duplicates(
        table(spark, duplicates + expected * 2, schema)
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        table(spark, expected, schema)
    )


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicate_groups(make_docs_df(spark, [])).collect()
    assert not drop_near_duplicates(make_docs_df(spark, [])).collect()
