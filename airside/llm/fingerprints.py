"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Terms are weighted by term frequency. Corresponding samples of two fingerprints match with a
probability equal to the generalised Jaccard similarity of the texts: the sum of the minimum weights
over the sum of the maximum weights. Samples are stored as 16-bit hashes, which adds a collision
probability of 1 in 65,535.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from airside.llm.batches import count_terms, find_run_starts, splitmix64, text_udf

SAMPLES = 64
SAMPLE_BYTES = 2


def weighted_fingerprint(
    text: Column | str, samples: int = SAMPLES, seed: int = 0
) -> Column:
    """Compute the binary fingerprint of a whole text, determined only by its terms and the seed.

    Null texts and texts without terms get an all-zero fingerprint. No term produces a zero sample.
    """
    return text_udf(
        partial(_compute_signatures, samples=samples, seed=seed), BinaryType()
    )(text)


def with_fingerprints(
    docs: DataFrame, samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text`` without a shuffle."""
    return docs.withColumn("fingerprint", weighted_fingerprint("text", samples, seed))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples between two fingerprint columns, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_BYTES))

    def samples_match(start: Column) -> Column:
        return F.substring(left, start, SAMPLE_BYTES) == F.substring(
            right, start, SAMPLE_BYTES
        )

    return F.size(F.filter(starts, samples_match)) / F.size(starts)


def _compute_signatures(texts: list[bytes], samples: int, seed: int) -> list[bytes]:
    term_counts = count_terms(texts)
    vocabulary = term_counts.vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
    # A draw depends only on the (term, weight) pair, so deduplicate the pairs across texts.
    pairs, inverse = np.unique(
        term_counts.terms << 32 | term_counts.counts, return_inverse=True
    )
    hashes = hashes[pairs >> 32]
    log_weights = np.log(pairs & 0xFFFFFFFF).astype(np.float32)

    starts = find_run_starts(term_counts.rows)
    signatures = np.zeros((len(texts), samples), ">u2")
    for sample in range(samples):
        sample_seed = xxhash.xxh64_intdigest(sample.to_bytes(4), seed)
        draws = _draw_weighted_samples(hashes ^ np.uint64(sample_seed), log_weights)
        min_draws = np.minimum.reduceat(draws.take(inverse), starts)
        signatures[term_counts.rows[starts], sample] = (
            splitmix64(min_draws & 0xFFFFFFFF) % 0xFFFF + 1
        )
    return [signature.tobytes() for signature in signatures]


def _draw_weighted_samples(keys: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack each weighted term's rank into the upper 32 bits and its sample ID into the lower 32."""
    hash1 = splitmix64(keys)
    hash2 = splitmix64(hash1)
    # The sum of two exponential variables follows Gamma(2, 1).
    stride = -np.log(_hash_to_uniform(hash1, 0) * _hash_to_uniform(hash1, 1))
    scale = -np.log(_hash_to_uniform(hash2, 0) * _hash_to_uniform(hash2, 1))
    phase = _hash_to_uniform(hash1, 2)
    level = np.floor(log_weights / stride + phase)
    rank = scale * np.exp(stride * (phase - level - 1))
    sample_id = (hash2 >> 32).astype(np.uint32) + level.astype(np.uint32)
    # Positive floats keep their sort order when reinterpreted as unsigned integers.
    return rank.view(np.uint32).astype(np.uint64) << 32 | sample_id


def _hash_to_uniform(hashes: np.ndarray, segment_index: int) -> np.ndarray:
    """Map one of the three 21-bit segments of each hash to the open interval (0, 1)."""
    segment = (hashes >> (21 * segment_index)).astype(np.int32) & (2**21 - 1)
    return (segment.astype(np.float32) + 0.5) / 2**21
