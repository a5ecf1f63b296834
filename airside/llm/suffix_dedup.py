"""Exact substring deduplication using a distributed sort of all suffixes.

Sampled splitters range-partition the suffixes into buckets by prefix, and one task sorts each
bucket. Suffixes that tie with a splitter are partitioned by their full window and document, so even
a very frequent substring is spread over many buckets. Each bucket therefore also compares across
its boundary, against the previous bucket's last suffix, which is that bucket's splitter.

A corpus with too many buckets is sorted in multiple passes. Its suffixes are then written once,
partitioned by pass, so the total work stays linear in corpus size regardless of the pass count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import total
from airside.llm.batches import iter_bounded_slices, find_run_starts, iter_text_slices
from airside.llm.spans import merge_spans
from airside.llm.suffix_runs import TextSegment, RunLayout
from airside.operators.lookup import lookup_join
from airside.sources.storage import (
    checkpoint_to_shared_folder,
    exists,
    create_empty_df,
    release_shuffles,
    working_folder,
)

MIN_BYTES = 50
BUCKET_BYTES = 4 * 1024**2
BUCKETS_PER_PASS = 2**15
SAMPLES_PER_BUCKET = 16

# Suffixes that tie with a splitter are shuffled individually, so shrink their buckets by this factor.
TIE_WEIGHT = 8

PIECE_BYTES = 2**18
RUN_BATCH_SIZE = 2**18
RUNS_PER_STORED_BLOCK = 2**8
MAX_RANK = 2**63 - 1
TEXT_KEY = ["rank", "variant"]

RunReader = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


def remove_duplicate_substrings(
    docs_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    buckets_per_pass: int = BUCKETS_PER_PASS,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the removed ``spans`` as UTF-8 byte offsets and
    the remaining bytes as ``kept``. A span boundary may split a multi-byte character. Null text is
    treated as empty. Null ids sort last, and rows with the same id are not deduplicated against
    each other.

    Each bucket holds the suffixes of about ``bucket_bytes`` of text and needs roughly 25 times that
    in memory. A corpus with more than ``buckets_per_pass`` buckets is sorted in multiple passes to
    bound the sample size and splitter count. Neither setting changes the result.
    """
    layout = RunLayout(min_bytes)
    texts_df, n_bytes = _rank_texts(docs_df)
    n_buckets = max(
        n_bytes / bucket_bytes, docs_df.sparkSession.sparkContext.defaultParallelism
    )
    sample_rate = min(SAMPLES_PER_BUCKET * n_buckets / max(n_bytes, 1), 1)
    n_passes = math.ceil(n_buckets / buckets_per_pass)

    sort_input_df = texts_df.select(*TEXT_KEY, "content")
    span_dfs = []
    for pass_df, read_runs, sample_df in _iter_passes(
        sort_input_df, layout, n_passes, sample_rate
    ):
        spans_df = _find_duplicate_spans(
            pass_df, read_runs, layout, _select_splitters(sample_df, layout)
        )
        span_dfs.append(checkpoint_to_shared_folder(spans_df))
        release_shuffles(spans_df)
    merged_spans_df = merge_spans(reduce(DataFrame.union, span_dfs), TEXT_KEY)

    joined_df = texts_df.join(merged_spans_df, TEXT_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    n_bytes = F.length("content").cast("long").alias("n_bytes")
    return joined_df.select(
        "doc_id", n_bytes, "spans", _remove_spans("content", "spans").alias("kept")
    )


def _remove_spans(content_col: str, spans_col: str) -> Column:
    """Return the bytes outside the spans.

    The slices are cast to strings because Spark can concatenate those in linear time.
    """
    starts = F.array_prepend(F.col(spans_col)["stop"], 0)
    stops = F.array_append(F.col(spans_col)["start"], F.length(content_col))
    gaps = F.zip_with(
        starts,
        stops,
        lambda a, b: F.substring(content_col, a + 1, b - a).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _rank_texts(docs_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts keyed by ``rank`` and ``variant``, and their total size in bytes.

    The key is cheap to shuffle with every run. ``variant`` is 0 unless different texts share an id.
    """
    texts_df = docs_df.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK)).alias("rank"),
        F.coalesce("text", F.lit("")).cast("binary").alias("content"),
    )
    digest = F.xxhash64("content")
    is_shared = (F.min(digest) != F.max(digest)).alias("is_shared")
    size = F.sum(F.length("content")).alias("size")
    id_stats_df = checkpoint_to_shared_folder(
        texts_df.groupBy("rank").agg(is_shared, size)
    )
    texts_df = lookup_join(
        texts_df, id_stats_df.filter("is_shared").drop("size"), ["rank"]
    )
    texts_df = texts_df.withColumn(
        "variant", F.when(F.col("is_shared"), digest).otherwise(0)
    )
    return texts_df, id_stats_df.agg(total("size")).first()[0]


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window_bytes: int
) -> Iterator[list[TextSegment]]:
    """Yield size-bounded lists of segments, overlapped so that each window appears exactly once."""
    for batch in batches:
        keys = zip(batch["rank"].to_pylist(), batch["variant"].to_pylist())
        for texts in iter_text_slices(batch["content"]):
            segments = [
                TextSegment(
                    *key,
                    position,
                    text[position : position + PIECE_BYTES + window_bytes - 1],
                )
                for text, key in zip(texts, keys)
                for position in range(0, len(text) - window_bytes + 1, PIECE_BYTES)
            ]
            for segment_slice in iter_bounded_slices(
                [len(segment.content) for segment in segments], PIECE_BYTES
            ):
                yield segments[segment_slice]


def _read_runs_from_texts(
    layout: RunLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return _coalesce_arrays(
        map(layout.runs_of, _split_into_segments(batches, layout.length))
    )


def _read_runs_from_blocks(
    layout: RunLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return _coalesce_arrays(
        layout.unpack([block.as_py()]) for batch in batches for block in batch["runs"]
    )


def _sample_windows(
    layout: RunLayout, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    windows = []
    for segments in _split_into_segments(batches, layout.length):
        for segment in segments:
            n_windows = len(segment.content) - layout.length + 1
            for _ in range(rng.binomial(n_windows, rate)):
                start = rng.integers(n_windows)
                windows.append(
                    segment._replace(
                        content=segment.content[start : start + layout.length]
                    )
                )
    if windows:
        yield layout.runs_of(windows)


def _iter_passes(
    texts_df: DataFrame, layout: RunLayout, n_passes: int, sample_rate: float
) -> Iterator[tuple[DataFrame, RunReader, DataFrame]]:
    """Yield each pass's input DataFrame, the reader for its suffix runs, and a packed sample."""
    read_runs = partial(_read_runs_from_texts, layout)
    sample_df = _pack_by_pass(
        texts_df, partial(_sample_windows, layout, sample_rate), layout, n_passes
    )
    if n_passes == 1:
        yield texts_df, read_runs, sample_df
        return
    with working_folder(texts_df.sparkSession, "suffixes") as work_dir:
        load_sample = _write_by_pass(sample_df, f"{work_dir}/sample")
        load_blocks = _write_by_pass(
            _pack_by_pass(texts_df, read_runs, layout, n_passes), f"{work_dir}/all"
        )
        for pass_id in range(n_passes):
            yield load_blocks(pass_id), partial(
                _read_runs_from_blocks, layout
            ), load_sample(pass_id)


def _pack_by_pass(
    texts_df: DataFrame, read_runs: RunReader, layout: RunLayout, n_passes: int
) -> DataFrame:
    """Pack ``runs`` into small blocks by ``pass``. Identical windows go to the same pass."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in read_runs(batches):
            blocks = [
                (
                    pass_id,
                    layout.pack(
                        runs.take(indices[offset : offset + RUNS_PER_STORED_BLOCK])
                    ),
                )
                for pass_id, indices in _group_indices_by_value(
                    layout.shares(runs, n_passes)
                )
                for offset in range(0, len(indices), RUNS_PER_STORED_BLOCK)
            ]
            yield _to_record_batch(blocks, "pass")

    return texts_df.mapInArrow(pack_blocks, "pass int, runs binary")


def _write_by_pass(blocks_df: DataFrame, path: str) -> Callable[[int], DataFrame]:
    """Write the blocks partitioned by pass.

    Returns a function that reads one partition without listing the others.
    """
    spark = blocks_df.sparkSession
    schema = blocks_df.drop("pass").schema
    blocks_df.hint("rebalance", "pass").write.partitionBy("pass").parquet(
        path, compression="none"
    )

    def read_pass(pass_id: int) -> DataFrame:
        partition_path = f"{path}/pass={pass_id}"
        if not exists(spark, partition_path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(partition_path)

    return read_pass


def _select_splitters(sample_df: DataFrame, layout: RunLayout) -> np.ndarray:
    """Sort a random sample and select evenly spaced suffixes as bucket boundaries."""
    samples = layout.unpack(sample_df.toArrow()["runs"].to_pylist())
    samples = samples[np.unique(layout.sort_keys(samples), return_index=True)[1]]
    tie_counts = np.diff(find_run_starts(layout.anchors(samples)), append=len(samples))
    weights = np.repeat(np.where(tie_counts > 2, TIE_WEIGHT, 1), tie_counts)
    return samples[find_run_starts(np.cumsum(weights) // SAMPLES_PER_BUCKET)[1:]]


def _find_duplicate_spans(
    pass_df: DataFrame, read_runs: RunReader, layout: RunLayout, splitters: np.ndarray
) -> DataFrame:
    """Return possibly overlapping spans that cover the duplicate windows in one pass."""
    broadcast_splitters = pass_df.sparkSession.sparkContext.broadcast(splitters)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in read_runs(batches):
            yield _pack_by_bucket(runs, layout, broadcast_splitters.value)

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = TaskContext.get().partitionId()
        boundary = layout.pack(broadcast_splitters.value[:bucket][-1:])
        blocks = (block for batch in batches for block in batch["runs"].to_pylist())
        runs = layout.unpack([boundary, *blocks])
        known_duplicates = runs[runs["settled"]]
        runs = runs[~runs["settled"]]
        for duplicates in (known_duplicates, layout.repeated(runs)):
            start = duplicates["position"] + duplicates["first"]
            stop = (
                duplicates["position"]
                + duplicates["last"]
                + layout.length
                + duplicates["echo"]
            )
            columns = [
                duplicates["rank"].copy(),
                duplicates["variant"].copy(),
                start,
                stop,
            ]
            yield pa.record_batch(columns, [*TEXT_KEY, "start", "stop"])

    return (
        pass_df.mapInArrow(partition_runs, "bucket int, runs binary")
        .repartitionById(len(splitters) + 1, "bucket")
        .mapInArrow(sort_bucket, "rank long, variant long, start int, stop int")
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays so that each bucket's block is large enough to compress well."""
    pending = []
    for array in filter(len, arrays):
        pending.append(array)
        if sum(map(len, pending)) >= RUN_BATCH_SIZE:
            combined, pending = np.concatenate(pending), []
            yield combined
    if pending:
        yield np.concatenate(pending)


def _pack_by_bucket(
    runs: np.ndarray, layout: RunLayout, splitters: np.ndarray
) -> pa.RecordBatch:
    """Pack runs into blocks by bucket.

    Duplicates within this batch are marked ``settled`` map-side and shuffled without their text.
    """
    runs["settled"][layout.copies_of_earlier(runs)] = True
    anchors = layout.anchors(runs)
    splitter_anchors = layout.anchors(splitters)
    buckets = np.searchsorted(splitter_anchors, anchors)
    is_tied = (buckets < np.searchsorted(splitter_anchors, anchors, "right")) & ~runs[
        "settled"
    ]
    buckets = np.where(runs["settled"], runs["rank"] % (len(splitters) + 1), buckets)

    tied_suffixes = layout.singles(runs[is_tied])
    tied_buckets = np.searchsorted(
        layout.sort_keys(splitters), layout.sort_keys(tied_suffixes)
    )
    blocks = [
        (bucket, layout.pack(records.take(indices)))
        for records, target_buckets in (
            (runs, np.where(is_tied, -1, buckets)),
            (tied_suffixes, tied_buckets),
        )
        for bucket, indices in _group_indices_by_value(target_buckets)
        if bucket >= 0
    ]
    return _to_record_batch(blocks, "bucket")


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, find_run_starts(values[order]))[1:]:
        yield values[indices[0]], indices


def _to_record_batch(
    blocks: list[tuple[int, bytes]], partition_col: str
) -> pa.RecordBatch:
    schema = pa.schema({partition_col: pa.int32(), "runs": pa.binary()})
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, block)) for block in blocks], schema
    )
