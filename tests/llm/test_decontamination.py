"""Tests for phrase search and contamination detection, using a brute-force reference scan."""

import random
import re

import duckdb
import pyarrow as pa
import pytest

from airside.llm import duckdb_sql, queries
from airside.llm.decontamination import detect_contamination, drop_contaminated
from airside.llm.postings import build_index, find_phrases
from airside.sources.tables import get_table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cartesian,
    make_docs_df,
    generate_text,
    table,
)
from tests.support import assert_same_table, collect_multiset, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items):
    doc_words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 13)
        ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1) if n]
        for i in (i for i in range(len(doc_words)) if doc_words[i : i + n] in ngrams):
            hit_positions.update(range(i, i + n))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def test_contamination_matches_brute_force_reference(spark):
    rng = random.Random(1)
    passage = generate_text(1, 30)
    random_texts = [" ".join(rng.choices("xy", k=300)) for _ in range(20)]
    items = [
        (1, passage),
        (1, passage),
        (2, passage.upper()),
        (3, "École"),
        (None, "one"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "ha " * 14),
        (7, random_texts[0]),
        (8, "in no text"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        passage.replace(" ", ",\n"),
        generate_text(1, 12),
        "ha " * 40,
    ]
    texts += [f"{'pad ' * count}{generate_text(1, 13)}" for count in (247, 248, 30_000)]
    docs = [
        *enumerate(texts),
        (3, passage),
        (3, passage),
        (None, passage),
        (None, "clean"),
    ]

    result_df = detect_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert_no_python_or_cartesian(result_df)
    actual = collect_rows(
        result_df, "row", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert len(actual) == len(docs)
    for row, *metrics in actual:
        assert tuple(metrics) == reference_contamination(row["text"], items)


def test_proximity_search_allows_gaps_between_terms(spark, tmp_path):
    texts = [
        "the red fox runs",
        "the red fox then runs",
        "the red fox a b c runs",
        "the red runs",
    ]
    index_df = build_index(make_docs_df(spark, texts), str(tmp_path / "index"))
    phrase_rows = [(1, ["the", "red", "fox", "runs"]), (2, [])]
    phrases_df = table(spark, phrase_rows, "phrase_id long, terms array<string>")
    assert index_df.count() == 19
    for slop, expected in ((0, [(0, 0, 4)]), (1, [(0, 0, 4), (1, 0, 5)])):
        matches_df = find_phrases(index_df, phrases_df, slop)
        assert sorted(collect_rows(matches_df, "doc_id", "start", "stop")) == expected


def test_clean_rows_preserve_columns_with_conflicting_names(spark):
    schema = "doc_id long, text string, contaminated string, text_hash int, row int"
    docs_df = table(
        spark, [(1, "a leak", "own", 1, 1), *[(2, None, "own", 2, 2)] * 2], schema
    )
    clean_df = drop_contaminated(docs_df, table(spark, [(1, "Leak")], ITEMS_SCHEMA))
    assert collect_multiset(clean_df) == collect_multiset(docs_df.filter("doc_id = 2"))


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "leak")]), (["leak"], [])])
def test_empty_corpus_or_benchmark_drops_no_rows(spark, texts, items):
    clean_df = drop_contaminated(
        make_docs_df(spark, texts), table(spark, items, ITEMS_SCHEMA)
    )
    assert clean_df.count() == len(texts)


def test_contamination_query_matches_duckdb_reference(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            path = get_table_path(sample("sf0.001"), name)
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        expected = pa.table(connection.sql(duckdb_sql.BENCHMARK_CONTAMINATION))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(
        queries.benchmark_contamination(spark, sample("sf0.001")), expected
    )
