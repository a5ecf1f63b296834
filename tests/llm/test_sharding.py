"""Test that the shuffle preserves all rows, produces exact shard sizes and is uniformly random."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airside.llm import queries
from airside.llm.sharding import sample_matrix_row, shuffle_into_shards, write_shards
from airside.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import collect_multiset, collect_rows


def build_transfer_matrix(row_sums, column_sums, seed):
    row_sums, column_sums = np.array(row_sums), np.array(column_sums)
    return np.array(
        [
            sample_matrix_row(i, row_sums, column_sums, seed)
            for i in range(len(row_sums))
        ]
    )


def test_separately_sampled_rows_form_matrix_with_exact_margins():
    row_sums = [3 * 10**11, 0, 7, 10**11 - 7, 0]
    column_sums = [10**11] * 4 + [0]
    counts = build_transfer_matrix(row_sums, column_sums, seed=1)
    assert counts.min() == 0
    assert (counts.sum(1).tolist(), counts.sum(0).tolist()) == (row_sums, column_sums)


def test_matrix_distribution_matches_uniform_permutation():
    row_sums, trials = [2, 1, 3], 3000
    observed = Counter(
        tuple(build_transfer_matrix(row_sums, [3, 3], seed)[:, 0])
        for seed in range(trials)
    )
    assert len(observed) == 6
    for column, count in observed.items():
        probability = math.prod(map(math.comb, row_sums, column)) / math.comb(6, 3)
        assert count / trials == pytest.approx(probability, abs=0.025)


@pytest.mark.parametrize("count", [0, 5, 20_003])
def test_slots_are_contiguous_and_shard_sizes_differ_by_at_most_one(spark, count):
    sharded = shuffle_into_shards(spark.range(0, count, 1, 11), 7).toArrow()
    assert sorted(collect_rows(sharded, "id")) == [(row_id,) for row_id in range(count)]
    assert sorted(collect_rows(sharded, "slot", "shard")) == [
        divmod(n, 7) for n in range(count)
    ]


def test_shuffle_order_is_random_and_reproducible(spark):
    df = spark.range(0, 8000, 1, 4)
    baseline, rerun, reseeded = (
        sorted(collect_rows(shuffle_into_shards(df, 4, seed))) for seed in (1, 1, 2)
    )
    assert baseline == rerun != reseeded
    ids, shards, slots = np.array(baseline).T
    for values in (shards, slots):
        assert abs(np.corrcoef(ids, values)[0, 1]) < 0.05
        assert abs(np.corrcoef(values[1:], values[:-1])[0, 1]) < 0.05


def test_writes_edge_case_and_duplicate_rows_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 100, "long " * 10**6]
    rows = [(text, None, 1, "old") for text in texts]
    docs = table(spark, rows, "text string, row int, cell int, slot string")
    write_shards(shuffle_into_shards(docs, 3), str(tmp_path / "shards"))
    assert collect_multiset(
        pq.read_table(tmp_path / "shards"), "text", "row", "cell"
    ) == collect_multiset(docs.drop("slot"))
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(set(slots))


def test_manifest_records_size_checksum_and_location_of_each_document(spark, sample):
    docs = collect_rows(
        read_corpus_table(spark, sample("sf0.001"), "documents"), "doc_id", "text"
    )
    manifest = queries.shard_manifest(spark, sample("sf0.001")).toArrow()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert sorted(collect_rows(manifest, "doc_id", "size", "text_crc32")) == sorted(
        expected
    )
    assert sorted(collect_rows(manifest, "slot", "shard")) == [
        divmod(n, 40) for n in range(len(docs))
    ]


def test_manifest_is_computed_from_shuffle_output(spark, sample, monkeypatch):
    def shuffle_and_corrupt(df, shards):
        # Simulate data corruption during the shuffle.
        return shuffle_into_shards(df, shards).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_corrupt)
    docs = collect_rows(
        read_corpus_table(spark, sample("sf0.001"), "documents"), "doc_id", "text"
    )
    manifest = queries.shard_manifest(spark, sample("sf0.001"))
    expected = [
        (doc_id, len(text.encode()) + 17, zlib.crc32(f"{text}!".encode()))
        for doc_id, text in docs
    ]
    assert sorted(collect_rows(manifest, "doc_id", "size", "text_crc32")) == sorted(
        expected
    )
