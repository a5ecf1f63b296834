"""Feature extraction for text classification: terms, prefix stems and style indicators.

Inflection and compounding spread a single signal, such as an insult, over many rare words. Stems
(word prefixes) pool those counts and generalize to forms that are absent from the labelled data.

Excessive capitals, symbol spam and repetition cannot be detected from individual words. Each style
metric is therefore compared with a series of thresholds, each of which gives a binary indicator.
"""

import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.batches import (
    TermCounts,
    count_terms,
    expand_counts,
    tokenize_texts,
    build_term_counts,
)

# Symbols are the ASCII punctuation characters that are uncommon in ordinary prose.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": string.punctuation.encode().translate(None, b".,'\"-"),
    "line_breaks": b"\n",
}
LEVELS = 2 ** np.arange(1, 12)
STEM_LENGTHS = range(3, 9)

# A stem is redundant if one longer stem accounts for at least this fraction of its texts.
REDUNDANT_STEM_THRESHOLD = 0.9

# A term reaches the maximum value of 1 if it occurs once per this many distinct words. Without
# this normalization, long texts would score on predictive terms by chance. Counting distinct words
# prevents repeated filler from diluting the values.
PROMINENCE_WINDOW_WORDS = 64
MIN_FEATURE_VALUE = 0.25

# A passage spans two strides, so its terms have the maximum value and neighbours overlap by half.
PASSAGE_STRIDE = PROMINENCE_WINDOW_WORDS // 2


class Features(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with unique (row, feature) pairs.

    Text ``rows[i]`` has value ``values[i]`` for feature ``names[numbers[i]]``.
    """

    rows: np.ndarray
    numbers: np.ndarray
    values: np.ndarray
    names: pa.Array


def extract_features(
    texts: list[bytes], known_names: pa.Array | None = None
) -> Features:
    """Extract term, stem and indicator features, optionally restricted to ``known_names``.

    Stem and indicator names contain punctuation, so they cannot collide with terms.
    """
    counts = count_terms(texts)
    term_features = Features(
        counts.rows, counts.terms, _scaled_term_frequency(counts), counts.vocabulary
    )
    return _with_stems_and_indicators(
        term_features, _extract_indicators(texts, counts), known_names
    )


def extract_features_with_passages(
    texts: list[bytes], known_names: pa.Array
) -> tuple[Features, np.ndarray]:
    """Return the ``extract_features`` rows plus a row per passage, and each passage's text index.

    Passage rows follow the text rows. Every text has at least one passage, and its passages cover
    all of its words and inherit its indicators.
    """
    rows, term_ids, vocabulary = tokenize_texts(texts)
    counts = build_term_counts(rows, term_ids, vocabulary)
    n_words = np.bincount(rows, minlength=len(texts))
    n_passages = np.maximum((n_words - 1) // PASSAGE_STRIDE, 1)
    passage_offsets = len(texts) + np.cumsum(n_passages) - n_passages
    stride_ids = expand_counts(n_words)[1] // PASSAGE_STRIDE

    entries = [(counts.rows, counts.terms, _scaled_term_frequency(counts))]
    for passage_ids in (
        np.maximum(stride_ids - 1, 0),
        np.minimum(stride_ids, n_passages[rows] - 1),
    ):
        entries.append(
            (passage_offsets[rows] + passage_ids, term_ids, np.ones(len(term_ids)))
        )
    term_features = Features(*map(np.concatenate, zip(*entries)), vocabulary)
    parent_rows = expand_counts(n_passages)[0]
    indicators = {
        name: np.append(mask, mask[parent_rows])
        for name, mask in _extract_indicators(texts, counts).items()
    }
    return (
        _with_stems_and_indicators(term_features, indicators, known_names),
        parent_rows,
    )


def _scaled_term_frequency(term_counts: TermCounts) -> np.ndarray:
    return (
        term_counts.counts
        * PROMINENCE_WINDOW_WORDS
        / np.bincount(term_counts.rows)[term_counts.rows]
    )


def _with_stems_and_indicators(
    terms: Features, indicators: dict[str, np.ndarray], known_names: pa.Array | None
) -> Features:
    name_arrays = [
        terms.names,
        *(_extract_stems(terms.names, length) for length in STEM_LENGTHS),
    ]
    groups = [
        _sum_features_by_name(terms._replace(names=array), known_names)
        for array in name_arrays
    ]

    feature_ids, rows = np.nonzero(list(indicators.values()))
    names = pa.array(list(indicators), terms.names.type)
    groups.append(
        _sum_features_by_name(
            Features(rows, feature_ids, np.ones(len(rows)), names), known_names
        )
    )

    offsets = np.cumsum([0, *(len(group.names) for group in groups)])
    return Features(
        np.concatenate([group.rows for group in groups]),
        np.concatenate(
            [group.numbers + offset for group, offset in zip(groups, offsets)]
        ),
        np.concatenate([group.values for group in groups]),
        pa.concat_arrays([group.names for group in groups]),
    )


def drop_redundant_stems(doc_freqs: Mapping[str, int]) -> list[str]:
    """Return the feature names without redundant stems, based on document frequency.

    For example, if every text with "tra*" also has "tras*", then "tra*" adds no information and
    should not generalize to "travel".
    """
    redundant = {
        shorter_stem
        for name, doc_freq in doc_freqs.items()
        if name.endswith("*") and (shorter_stem := f"{name[:-2]}*") in doc_freqs
        if doc_freq >= REDUNDANT_STEM_THRESHOLD * doc_freqs[shorter_stem]
    }
    return [name for name in doc_freqs if name not in redundant]


def _extract_stems(terms: pa.Array, length: int) -> pa.Array:
    """Return each term's first ``length`` characters followed by ``*``, or null if it is shorter."""
    stems = pc.utf8_rpad(pc.utf8_slice_codeunits(terms, 0, length), length + 1, "*")
    return pc.if_else(pc.less(pc.utf8_length(terms), length), None, stems)


def _sum_features_by_name(features: Features, known_names: pa.Array | None) -> Features:
    """Sum and clip the values per text and feature name, dropping null and unknown names."""
    names = features.names
    if known_names is not None:
        names = pc.if_else(pc.is_in(names, known_names), names, None)
    encoded = names.dictionary_encode()
    feature_ids = encoded.indices.fill_null(-1).to_numpy()[features.numbers]
    valid = np.flatnonzero(feature_ids >= 0)
    packed_keys, inverse = np.unique(
        features.rows[valid] << 32 | feature_ids[valid], return_inverse=True
    )
    values = (
        np.bincount(inverse, features.values[valid])
        .clip(MIN_FEATURE_VALUE, 1)
        .astype(np.float32)
    )
    return Features(
        packed_keys >> 32, packed_keys & 0xFFFFFFFF, values, encoded.dictionary
    )


def _extract_indicators(
    texts: list[bytes], term_counts: TermCounts
) -> dict[str, np.ndarray]:
    """Return a boolean mask over the texts for each indicator."""
    sizes = np.fromiter(map(len, texts), np.int64)
    n_words = np.bincount(term_counts.rows, term_counts.counts, len(texts))
    n_distinct = np.bincount(term_counts.rows, minlength=len(texts))
    indicators = {f"bytes<{level}": sizes < level for level in LEVELS}
    indicators |= {
        f"distinct_words<1/{level}": n_distinct * level < n_words for level in LEVELS
    }
    for name, chars in CHARACTER_CLASSES.items():
        counts = sizes - [len(text.translate(None, chars)) for text in texts]
        indicators |= {f"{name}>1/{level}": counts * level > sizes for level in LEVELS}
    return indicators
