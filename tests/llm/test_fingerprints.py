"""Test weighted fingerprints against the exact generalised Jaccard similarity."""

from collections import Counter

import pytest

from airside.llm.fingerprints import (
    fingerprint_similarity,
    weighted_fingerprint,
    with_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_text, table
from tests.support import collect_rows


def generalised_jaccard(left, right):
    left = Counter(left.lower().split())
    right = Counter(right.lower().split())
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard(spark):
    pairs = [
        ("a b", "a b"),
        ("a b", "c d"),
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 1000, "a " * 700),
        ("a b c", "a a b b c c"),
        (generate_text(1, 300), generate_text(1, 200) + " " + generate_text(2, 100)),
    ]
    fingerprints_df = table(spark, pairs, "left string, right string").withColumns(
        {side: weighted_fingerprint(side, samples=4096) for side in ("left", "right")}
    )
    actual = [
        similarity
        for (similarity,) in collect_rows(
            fingerprints_df.select(fingerprint_similarity("left", "right"))
        )
    ]
    assert actual == pytest.approx(
        [generalised_jaccard(*pair) for pair in pairs], abs=0.025
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 50) for seed in range(40))]
    subset_result = collect_rows(
        with_fingerprints(make_docs_df(spark, texts[::3])), "text", "fingerprint"
    )
    full_result = with_fingerprints(make_docs_df(spark, texts[::-1] * 2).coalesce(1))
    full_result = set(collect_rows(full_result, "text", "fingerprint"))
    assert len(full_result) == len(texts) and full_result >= set(subset_result)
    assert {text for text, fingerprint in full_result if not any(fingerprint)} == {
        None,
        "",
        " \t\n",
        "?!",
    }


def test_long_text_is_not_truncated(spark):
    prefix = "word " * 1_000_000
    docs = make_docs_df(spark, [prefix, prefix + "end " * 500_000])
    fingerprints = collect_rows(with_fingerprints(docs), "fingerprint")
    assert fingerprints[0] != fingerprints[1]


def test_replaces_existing_fingerprint_column_on_empty_input(spark):
    result_df = with_fingerprints(table(spark, [], "fingerprint int, text string"))
    assert (
        result_df.dtypes == [("fingerprint", "binary"), ("text", "string")]
        and not result_df.collect()
    )
