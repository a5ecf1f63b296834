"""Distributed listing, reading and writing of files in folder trees.

Files are stored under their original names. Only characters that would make Spark hide a file or a
file system misread its path are percent-encoded: colons, NULs, and a dot, underscore or slash at
the start of a path segment. This also prevents path traversal through names such as ``../x``. The
dot in a folder named like a JSON file is encoded too, so the folder and file can coexist. Segments
that exceed the length limit are split across subfolders.
"""

import posixpath
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cache, partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.measures import total
from airside.model import BOOLEAN, LANDED_BLOBS_SCHEMA, columns, concat_schemas
from airside.sources import storage

_TO_ESCAPE = re.compile(r"[:\0]|%(?=00|25|2B|2E|2F|3A|5F)|(?<![^/])[./_]|\.(?=json/)")
_CONTINUED = "%2B/%2B"
_ESCAPES = {
    _CONTINUED: "",
    "%00": "\0",
    "%2E": ".",
    "%2F": "/",
    "%3A": ":",
    "%5F": "_",
    "%25": "%",
}

MAX_SEGMENT_BYTES = 255

# Error message prefixes that indicate which side of a copy failed.
SOURCE_FAULT = "source: "
TARGET_FAULT = "target: "
NOT_FOUND = f"{SOURCE_FAULT}not found"

_ENTRY = concat_schemas(LANDED_BLOBS_SCHEMA, columns(is_folder=BOOLEAN))
_ARROW_ENTRY = pa.schema(
    zip(_ENTRY.names, [pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.bool_()])
)

ENTRIES_PER_TASK = 20_000
MAX_LISTING_TASKS = 2_000
ROWS_PER_BATCH = 10_000
TRANSFERS_AT_ONCE = 8
FILES_PER_BATCH = 128
FILES_PER_TASK = 5_000
BYTES_PER_TASK = 128 * 1024**2
CHUNK_BYTES = 8 * 1024**2


def encode_file_name(name: str) -> str:
    """Encode a file name as its relative storage path."""
    escaped = _TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", name)
    return "/".join(map(_split_long_segment, escaped.split("/")))


def _split_long_segment(segment: str) -> str:
    if len(segment.encode()) <= MAX_SEGMENT_BYTES:
        return segment
    step = (MAX_SEGMENT_BYTES - len(_CONTINUED)) // 4
    return _CONTINUED.join(segment[i : i + step] for i in range(0, len(segment), step))


def decode_file_name(path: Column) -> Column:
    """Decode a relative storage path into the original file name."""
    for escape, character in _ESCAPES.items():
        path = F.replace(path, F.lit(escape), F.lit(character))
    return path


def connect(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return a folder's file system and its path with a trailing slash, for use on executors."""
    file_system, root = arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return file_system, root.rstrip("/") + "/"


def _walk(
    uri: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the input folders, then traverse subfolders until ``budget`` entries have been seen."""
    file_system, root = connect(uri)
    input_folders = [name for batch in batches for name in batch["name"].to_pylist()]
    pending, rows = deque(), []
    while input_folders or (pending and budget > 0):
        folder = input_folders.pop() if input_folders else pending.popleft()
        entries = file_system.get_file_info(arrow_fs.FileSelector(root + folder))
        budget -= len(entries)
        for entry in entries:
            if entry.base_name.startswith(storage.HIDDEN_PREFIXES):
                continue
            if entry.is_file:
                rows.append((entry.path[len(root) :], entry.size, entry.mtime, False))
            else:
                pending.append(entry.path[len(root) :])
        if len(rows) >= ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=_ARROW_ENTRY)
            rows = []
    rows += [(folder, 0, None, True) for folder in pending]
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_ARROW_ENTRY)


def list_paths(
    spark: SparkSession, folder: str, budget: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Eagerly list the relative path, size and mtime of all non-hidden files, including empty ones.

    A single task starts at the root folder. Subfolders still unvisited when a task reaches its
    ``budget`` of entries are distributed across the tasks of the next pass.
    """
    listing = storage.create_empty_df(spark, LANDED_BLOBS_SCHEMA)
    if storage.is_empty_folder(spark, folder):
        return listing
    walk = partial(_walk, storage.as_uri(spark, folder), budget)
    pending = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    while True:
        entries = storage.materialize_temp_table(
            pending.mapInArrow(walk, _ENTRY), "listing"
        )
        listing = listing.unionByName(
            entries.filter(~F.col("is_folder")).drop("is_folder")
        )
        pending = entries.filter("is_folder").select("name")
        pending_count = pending.count()
        if not pending_count:
            return listing
        pending = pending.repartition(min(pending_count, MAX_LISTING_TASKS), "name")


def list_files(
    spark: SparkSession, folder: str, budget: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return the output of ``list_paths`` with paths decoded to the original file names."""
    return list_paths(spark, folder, budget).withColumn(
        "name", decode_file_name(F.col("name"))
    )


def repartition_files(
    listing: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Repartition a listing, choosing the partition count from file count and ``size_bytes``."""
    file_count, total_bytes = listing.agg(F.count("*"), total("size_bytes")).first()
    parallelism = min(file_count, listing.sparkSession.sparkContext.defaultParallelism)
    num_partitions = max(
        1, parallelism, file_count // FILES_PER_TASK, total_bytes // bytes_per_task
    )
    return listing.repartition(num_partitions, "name")


class _SourceReadError(Exception):
    """Raised when a source file cannot be read. The message is reported as the ``cause``."""


def _read_chunks(file_system: arrow_fs.FileSystem, path: str) -> Iterator[bytes]:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            yield from iter(partial(stream.read, CHUNK_BYTES), b"")
    except FileNotFoundError as exc:
        raise _SourceReadError(NOT_FOUND) from exc
    except OSError as exc:
        raise _SourceReadError(f"{SOURCE_FAULT}{exc}") from exc


def _write_file(
    file_system: arrow_fs.FileSystem, path: str, content: Iterable[bytes]
) -> int:
    """Atomically write chunks to a file and return the number of bytes written."""
    chunks = iter(content)
    first_chunks = [next(chunks, b""), next(chunks, b"")]
    is_hierarchical = file_system.type_name in ("local", "hdfs")
    if is_hierarchical:
        file_system.create_dir(posixpath.dirname(path))
    # Object stores publish a file on close, so a direct write is safe if the source is fully read.
    temp_path = (
        f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
        if is_hierarchical or first_chunks[1]
        else None
    )
    try:
        with file_system.open_output_stream(
            temp_path or path, compression=None
        ) as stream:
            bytes_written = sum(map(stream.write, chain(first_chunks, chunks)))
        if temp_path:
            file_system.move(temp_path, path)
    except (OSError, _SourceReadError):
        if temp_path:
            with suppress(OSError):
                file_system.delete_file(temp_path)
        raise
    return bytes_written


def _copy_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (file_system, root), cached_connect = connect(uri), cache(connect)

    def copy_file(batch: pa.RecordBatch, row_index: int) -> tuple[int, str | None]:
        [file] = batch.slice(row_index, 1).to_pylist()
        if "origin" in file:
            source_fs, source_root = cached_connect(file["origin"])
            content = _read_chunks(source_fs, source_root + file["name"])
        else:
            content = [file["content"]]
        try:
            return (
                _write_file(
                    file_system, root + encode_file_name(file["blob_name"]), content
                ),
                None,
            )
        except _SourceReadError as exc:
            return 0, str(exc)
        except (OSError, pa.ArrowInvalid) as exc:
            return 0, f"{TARGET_FAULT}{exc}"

    with ThreadPoolExecutor(TRANSFERS_AT_ONCE) as pool:
        for batch in batches:
            sizes, errors = zip(
                *pool.map(partial(copy_file, batch), range(batch.num_rows))
            )
            results = {
                "copied_bytes": pa.array(sizes),
                "cause": pa.array(errors, pa.string()),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("name", "blob_name")} | results
            )


def copy_files(objects: DataFrame, folder: str) -> DataFrame:
    """Copy each object to its ``blob_name`` when the returned DataFrame is evaluated.

    Each object has either inline ``content`` or an ``origin`` from which ``name`` is streamed. The
    result contains both names, ``copied_bytes`` and the ``cause`` of any failure. A failed copy
    does not affect other files, and task retries are idempotent.
    """
    if "content" in objects.columns:
        # Python workers receive thousands of rows per batch, so limit each task to about one chunk.
        source_column = F.col("content").cast("binary")
        repartitioned = repartition_files(
            objects.withColumn("size_bytes", F.octet_length(source_column)), CHUNK_BYTES
        )
    else:
        source_column = "origin"
        repartitioned = repartition_files(objects)
    copy_partition = partial(
        _copy_batches, storage.as_uri(objects.sparkSession, folder)
    )
    return repartitioned.select("name", "blob_name", source_column).mapInArrow(
        copy_partition, "name string, blob_name string, copied_bytes long, cause string"
    )


def _read_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = connect(uri)

    def read_file(name: str) -> bytes:
        with file_system.open_input_file(root + name) as file:
            return file.read()

    def iter_name_batches() -> Iterator[list[str]]:
        names, size = [], 0
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            names.append(file["name"])
            if (size := size + file["size_bytes"]) >= CHUNK_BYTES or len(
                names
            ) == FILES_PER_BATCH:
                yield names
                names, size = [], 0
        yield names

    with ThreadPoolExecutor(TRANSFERS_AT_ONCE) as pool:
        for names in filter(None, iter_name_batches()):
            yield pa.record_batch(
                {"name": names, "content": list(pool.map(read_file, names))}
            )
    # Workers are reused across stages and would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def with_content(paths: DataFrame, folder: str) -> DataFrame:
    """Load original ``name`` and ``content`` for batch or streaming ``list_paths`` rows."""
    read_partition = partial(_read_batches, storage.as_uri(paths.sparkSession, folder))
    loaded = paths.select("name", "size_bytes").mapInArrow(
        read_partition, "name string, content binary"
    )
    return loaded.select(
        decode_file_name(F.col("name")).alias("name"), loaded.content.cast("string")
    )
