"""Near-duplicate detection using SimHash and exact bit-sliced Hamming distance comparison.

Fingerprints are deduplicated first. Two fingerprints within the Hamming radius must match on at
least one bit field (Manku et al., 2007), so they are bucketed by field and compared only within a
bucket. Oversized buckets are split the same way on their remaining bits, and any that are still
too large are tiled across tasks. Tasks emit spanning edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from airside.llm.batches import text_udf
from airside.llm.bit_slices import link_within_radius
from airside.llm.text import TEXT_KEY, text_key_columns
from airside.model import LONG, columns
from airside.operators.components import connected_components
from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder, create_literal_df

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Target fingerprints per tile side, and the maximum number of times an oversized bucket is split.
TILE_ROWS = 2048
MAX_BUCKET_SPLITS = 3

SHINGLE_BATCH_SIZE = 2**16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [_compute_fingerprint(text, shingle_words) for text in texts]

    return text_udf(compute_fingerprints, LongType())(text)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are connected components, with edges between fingerprints whose Hamming distance is at
    most ``max_distance``. Rows with duplicate ids are grouped independently by their own text, and
    null ids are ignored when choosing ``component_id``.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint_to_shared_folder(docs_df.select("doc_id", fingerprint))
    grouped_df = _with_component_min(fingerprints_df, "doc_id", max_distance)
    return grouped_df.withColumnRenamed("smallest", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id, nulls last.

    Ties between rows with the same id and text are broken arbitrarily. Selection uses only ids and
    hashes, so the corpus is re-read rather than checkpointed.
    """
    keyed_df = docs_df.select(*text_key_columns(), F.struct("*").alias("row"))
    rank = F.struct(F.isnull("doc_id").alias("is_last"), *TEXT_KEY).alias("rank")
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint_to_shared_folder(keyed_df.select(rank, fingerprint))
    is_first = (F.col("rank") == F.col("smallest")).alias("is_first")
    keys_df = _with_component_min(fingerprints_df, "rank", max_distance).select(
        "rank.*", is_first
    )
    duplicate_keys_df = (
        keys_df.groupBy(*TEXT_KEY, "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    duplicate_keys_df = checkpoint_to_shared_folder(duplicate_keys_df.drop("count"))

    unique_df = lookup_join(
        keyed_df, duplicate_keys_df, TEXT_KEY, "left_anti", nulls_match=True
    )
    tied_df = lookup_join(
        keyed_df,
        duplicate_keys_df.filter("is_first"),
        TEXT_KEY,
        "inner",
        nulls_match=True,
    )
    return unique_df.select("row.*").union(
        tied_df.dropDuplicates(TEXT_KEY).select("row.*")
    )


def find_hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    The input must be materialized and contain distinct ``fingerprint`` values.
    """
    bucketed_df = _assign_buckets(fingerprints_df, max_distance, tile_rows)

    # Each bucket is hash-partitioned into strips. Tile (a, b) compares strip a with strip b.
    strip = F.pmod(F.xxhash64("fingerprint"), F.col("strips"))
    partner_strip = F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    tile = F.shiftleft(F.least("strip", "partner"), 32) + F.greatest("strip", "partner")
    side = F.signum(F.col("strip") - F.col("partner")).cast("byte")
    paired_df = bucketed_df.select(
        "*", strip.alias("strip"), partner_strip.alias("partner")
    )
    tiles_df = paired_df.select(
        "bucket", tile.alias("tile"), side.alias("side"), "fingerprint"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _find_spanning_links(batch, max_distance)

    sorted_df = tiles_df.repartition("bucket", "tile").sortWithinPartitions(
        *tiles_df.columns
    )
    return sorted_df.mapInArrow(compare_tiles, "fingerprint long, linked long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while hashes := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        bit_counts = bit_counts + bits.sum(0, np.int32)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _with_component_min(df: DataFrame, rank_col: str, max_distance: int) -> DataFrame:
    """Add ``smallest``, the minimum of ``rank_col`` in each fingerprint's connected component."""
    distinct_df = checkpoint_to_shared_folder(
        df.groupBy("fingerprint").agg(F.min(rank_col).alias("smallest"))
    )
    roots_df = connected_components(find_hamming_links(distinct_df, max_distance))
    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = checkpoint_to_shared_folder(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups_df = checkpoint_to_shared_folder(
        members_df.groupBy("root").agg(F.min("smallest").alias("smallest"))
    )
    lookup_df = checkpoint_to_shared_folder(
        lookup_join(members_df.drop("smallest"), groups_df, ["root"]).drop("root")
    )
    return lookup_join(df, lookup_df, ["fingerprint"])


def _assign_buckets(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Assign each ``fingerprint`` to several buckets so any pair within ``max_distance`` shares one.

    A bucket holds the fingerprints that match under a bit mask, and ``strips`` is its strip count
    for tiling. A bucket is split further while that replicates fewer rows than tiling would.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    n_fields = max_distance + 1
    spark = fingerprints_df.sparkSession
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    field_masks = F.lit(_extend_mask(0, n_fields)).cast("array<long>")
    masked_df = fingerprints_df.select(
        "fingerprint", F.explode(field_masks).alias("mask")
    )
    assigned_dfs = []
    while True:
        bucketed_df = masked_df.select("fingerprint", "mask", bucket)
        sizes_df = bucketed_df.groupBy("mask", "bucket").agg(
            F.ceil(F.count("*") / tile_rows).alias("strips")
        )
        oversized_df = checkpoint_to_shared_folder(sizes_df.filter("strips > 1"))
        bucketed_df = lookup_join(
            bucketed_df, oversized_df.drop("mask"), ["bucket"]
        ).fillna(1, "strips")

        should_split = (F.col("strips") > n_fields) & F.lit(
            len(assigned_dfs) < MAX_BUCKET_SPLITS
        )
        assigned_dfs.append(
            bucketed_df.filter(~should_split).select("fingerprint", "bucket", "strips")
        )
        masks = oversized_df.filter(should_split).agg(F.collect_set("mask")).head()[0]
        if not masks:
            return reduce(DataFrame.union, assigned_dfs)
        mask_pairs = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _extend_mask(mask, n_fields)
        ]
        child_masks_df = F.broadcast(
            create_literal_df(spark, mask_pairs, columns(parent=LONG, mask=LONG))
        )
        masked_df = (
            bucketed_df.filter(should_split)
            .withColumnRenamed("mask", "parent")
            .join(child_masks_df, "parent")
        )


def _extend_mask(mask: int, n_fields: int) -> list[int]:
    """Split the unset bits round-robin into fields and return one extended, signed mask per field."""
    bit_values = [*(2**bit for bit in range(BITS - 1)), -(2 ** (BITS - 1))]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[field::n_fields]) for field in range(n_fields)]


def _assign_tile_ids(batch: pa.RecordBatch) -> np.ndarray:
    buckets = batch["bucket"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.cumsum(
        np.append(0, (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1]))
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _assign_tile_ids(combined).argmax()
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _find_spanning_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Find each tile's spanning edges by comparing side -1 with side 1, or side 0 with itself."""
    fingerprints = batch["fingerprint"].to_numpy()
    sides = batch["side"].to_numpy()
    tile_ids = _assign_tile_ids(batch)
    stop = np.searchsorted(tile_ids, tile_ids, "right")
    right_side_start = np.searchsorted(3 * tile_ids + sides, 3 * tile_ids + 1)
    start = np.select(
        [sides < 0, sides == 0], [right_side_start, np.arange(len(batch)) + 1], stop
    )
    roots = link_within_radius(fingerprints.view(np.uint64), start, stop, max_distance)
    links = pa.record_batch(
        {"fingerprint": fingerprints, "linked": fingerprints[roots]}
    )
    return links.filter(roots != np.arange(len(batch)))
