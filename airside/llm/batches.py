"""Array helpers for the operators that work on Arrow batches inside tasks."""

import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Text that a task works on at once. Its temporary arrays are some tens of times larger.
MAX_SLICE_BYTES = 4 * 1024**2

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``; a larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        reach = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, limit: int = MAX_SLICE_BYTES
) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null as empty, in lists of bounded size."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for part in iter_bounded_slices(pc.binary_length(encoded).to_numpy(), limit):
        yield encoded[part].to_pylist()


def text_udf(
    function: Callable[[list[bytes]], Sequence],
    return_type: DataType,
    limit: int = MAX_SLICE_BYTES,
) -> Callable:
    """An Arrow UDF of one text column, from a function of a bounded list of UTF-8 texts."""
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(part), arrow_type)
            for part in iter_text_slices(texts, limit)
        ]
        # A worker outlives its stage, and would otherwise sit on this memory during the next ones.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an index ``i`` and a step below ``counts[i]``, in order."""
    counts = counts.astype(np.int64)
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the finalizer of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TermCounts(NamedTuple):
    """A sparse matrix: text ``rows[i]`` holds ``vocabulary[terms[i]]`` ``counts[i]`` times."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def count_terms(texts: list[bytes]) -> TermCounts:
    """Count each text's terms: its lower-cased words without punctuation. Rows come in order."""
    return build_term_counts(*tokenize_texts(texts))


def tokenize_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row and the term of every word, in reading order, and the terms' vocabulary."""
    blanked = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in texts], pa.large_string()
    )
    words = pc.utf8_split_whitespace(blanked)
    spellings = words.flatten().dictionary_encode()
    # The Unicode steps are slow, so they see each spelling once.
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(spellings.dictionary), r"\pP", ""
    )
    cleaned = pc.if_else(pc.equal(cleaned, ""), None, cleaned).dictionary_encode()
    terms = cleaned.indices.fill_null(-1).to_numpy()[spellings.indices.to_numpy()]
    rows = pc.list_parent_indices(words).to_numpy()
    return rows[terms >= 0], terms[terms >= 0], cleaned.dictionary


def build_term_counts(
    rows: np.ndarray, terms: np.ndarray, vocabulary: pa.Array
) -> TermCounts:
    """Count the words that ``split_terms`` lists."""
    cells, counts = np.unique(rows << 32 | terms, return_counts=True)
    return TermCounts(cells >> 32, cells & 0xFFFFFFFF, counts, vocabulary)
