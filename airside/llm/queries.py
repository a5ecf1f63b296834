"""Queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm import settings
from airside.llm.decontamination import detect_contamination
from airside.llm.sharding import shuffle_into_shards
from airside.llm.simhash import find_near_duplicate_groups
from airside.llm.spans import total_span_length
from airside.llm.suffix_dedup import remove_duplicate_substrings
from airside.llm.tables import read_corpus_table
from airside.llm.token_counts import with_token_counts
from airside.llm.toxicity import with_toxicity


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and its ``is_toxic`` flag."""
    docs_df = _read_documents(spark, data_dir)
    scored_df = with_toxicity(
        docs_df, settings.build_toxicity_chain(spark, docs_df, data_dir)
    )
    return scored_df.select("doc_id", "is_toxic", "p_toxic", "p_junk")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard count in the weighted source mix."""
    mixed_df = settings.build_weighted_mix(_read_documents(spark, data_dir)).documents
    n_shards = F.size(F.array_distinct("pieces.shard")).alias("n_shards")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", n_shards
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], settings.TOKENIZER_FILE
    )
    return with_token_counts(
        _read_documents(spark, data_dir).fillna("", "text"), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > settings.CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a hash of the matched item ids."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select("doc_id", fingerprint_hex, "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a hash of the remaining bytes."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    Shards are balanced by row count. Full documents are shuffled, and the size and checksum are
    computed from the text after the shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(
        _read_documents(spark, data_dir), settings.SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + settings.RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
