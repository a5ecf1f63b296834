"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from airside.llm import queries
from airside.llm.suffix_dedup import remove_duplicate_substrings
from airside.llm.suffix_runs import TextSegment, RunLayout
from airside.llm.suffix_sort import multikey_quicksort
from airside.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_text, table
from tests.support import collect_rows


def reference_remove_repeats(docs, min_bytes=50):
    seen_windows, results = set(), Counter()
    sorted_docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    for doc_id, rows in groupby(sorted_docs, key=lambda doc: doc[0]):
        doc_windows = set()
        for content in ((text or "").encode() for _, text in rows):
            duplicate_mask = bytearray(len(content))
            for offset in range(len(content) - min_bytes + 1):
                doc_windows.add(content[offset : offset + min_bytes])
                if content[offset : offset + min_bytes] in seen_windows:
                    duplicate_mask[offset : offset + min_bytes] = b"x" * min_bytes
            spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
            deduplicated = bytes(
                byte
                for byte, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            )
            results[doc_id, len(content), spans, deduplicated] += 1
        seen_windows |= doc_windows
    return results


def run_remove_repeats(docs, **settings):
    return Counter(
        (
            doc_id,
            n_bytes,
            tuple((span["start"], span["stop"]) for span in spans),
            deduplicated,
        )
        for doc_id, n_bytes, spans, deduplicated in collect_rows(
            remove_duplicate_substrings(docs, **settings)
        )
    )


def generate_overlapping_texts(count):
    """Generate texts that copy variable-length substrings from earlier texts and share a common footer."""
    rng = random.Random(count)
    texts = [generate_text(0, 100)]
    for seed in range(1, count):
        source_text = rng.choice(texts)
        substring = source_text[rng.randrange(len(source_text)) :][
            : rng.randint(30, 120)
        ]
        footer = generate_text("hot", rng.randint(3, 15))
        texts.append(
            generate_text(seed, 20)
            + substring
            + generate_text(count + seed, 5)
            + footer
        )
    return texts


@pytest.mark.parametrize("shape", [(0, 50), (1, 50), (3000, 3), (3000, 50)])
def test_multikey_quicksort_sorts(shape):
    strings = (np.random.default_rng(1).random(shape) < 0.05).astype(np.uint8) * 200
    order = multikey_quicksort(strings)
    assert sorted(order) == list(range(len(strings)))
    assert strings[order].tolist() == sorted(strings.tolist())


@pytest.mark.parametrize(
    ("length", "settings"),
    [
        (50, {}),
        (50, {"bucket_bytes": 3000, "buckets_per_pass": 20}),
        (16, {}),
        (97, {}),
    ],
)
def test_result_is_independent_of_bucket_and_pass_settings(spark, length, settings):
    periodic = [
        "a" * 400,
        "b" + "a" * 49,
        "a" * 50,
        "ab" * 300,
        "ba" * 200,
        "\0" * 70,
        "\0" * 60,
    ]
    texts = [
        *generate_overlapping_texts(200),
        *periodic,
        *EDGE_CASE_TEXTS,
        *[generate_text("copy", 30)] * 100,
    ]
    ids = random.Random(2).sample(range(-1000, 1000), len(texts))
    duplicate_id_docs = [
        (5000, generate_text("twin", 30) + suffix) for suffix in ("", "", texts[0])
    ]
    docs = [
        *zip(ids, texts),
        *duplicate_id_docs,
        *[(None, texts[1] + generate_text("nameless", 30))] * 2,
    ]
    assert run_remove_repeats(
        table(spark, docs), min_bytes=length, **settings
    ) == reference_remove_repeats(docs, length)


def test_extra_passes_do_not_rescan_corpus(spark):
    texts = generate_overlapping_texts(20)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = make_docs_df(spark, texts).withColumn("text", count_reads("text"))
    cumulative_reads = []
    for buckets_per_pass in (2**15, 2):
        assert run_remove_repeats(
            docs, buckets_per_pass=buckets_per_pass
        ) == reference_remove_repeats(enumerate(texts))
        cumulative_reads.append(read_count.value)
    assert cumulative_reads[1] - cumulative_reads[0] == cumulative_reads[0]


def test_handles_passes_with_no_suffixes(spark):
    texts = ["a" * 50, "a" * 60]
    assert run_remove_repeats(
        make_docs_df(spark, texts), buckets_per_pass=3
    ) == reference_remove_repeats(enumerate(texts))


def test_matches_cross_segment_but_not_document_boundaries(spark):
    long_text = generate_text(1, 120_000)
    texts = [long_text[1000:], long_text, "x" * 30, "y" * 30, "x" * 30 + "y" * 30]
    docs = make_docs_df(spark, texts).selectExpr(
        "*", "1 AS rank", "2 AS spans", "3 AS content"
    )
    assert run_remove_repeats(docs) == reference_remove_repeats(enumerate(texts))


def test_long_periodic_text_collapses_to_few_runs_and_deduplicates_exactly(spark):
    periodic_text = "<" + "abc" * 3_000_000 + ">"
    assert (
        len(
            RunLayout(50).runs_of(
                [TextSegment(0, 0, 0, periodic_text[:100_000].encode())]
            )
        )
        < 10
    )
    result_df = remove_duplicate_substrings(
        make_docs_df(spark, [("bca" * 17)[:50], periodic_text])
    ).filter("doc_id = 1")
    assert collect_rows(result_df, "kept") == [(b"<a>",)]


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_corpus_with_no_full_window_is_unchanged(spark, texts):
    assert run_remove_repeats(make_docs_df(spark, texts)) == reference_remove_repeats(
        enumerate(texts)
    )


def test_query_matches_brute_force_on_sample(spark, sample):
    docs = collect_rows(
        read_corpus_table(spark, sample("sf0.001"), "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_remove_repeats(docs)
    ]
    assert (
        sorted(collect_rows(queries.repeated_passages(spark, sample("sf0.001"))))
        == expected
    )
