"""Hadoop file system helpers and the cluster's shared working folder."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark treats files and folders with these prefixes as metadata and skips them on read.
HIDDEN_PREFIXES = ("_", ".")

_COPY_BUFFER_BYTES = 1024**2


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file readers report it."""
    return _resolve_path(spark, path)[1].toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a percent-encoded URI."""
    return _resolve_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if the path is not a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else 0
    )


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an empty folder, ignoring hidden entries."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(HIDDEN_PREFIXES):
            return False
    return True


def validate_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``target`` is or contains ``source``, which Spark would delete before reading."""
    if f"{qualify_path(spark, source)}/".startswith(f"{qualify_path(spark, target)}/"):
        raise ValueError(f"the output {target} must not be or hold the input {source}")


def list_entries(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted non-hidden entry names matching a glob, or ``[]`` if the folder is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    names = (
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path, glob_filter)
    )
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create a small text file atomically by writing and renaming a temporary file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = _resolve_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )[1]
    with closing(file_system.create(temp_path)) as stream:
        stream.write(content.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def concatenate(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate files, in the given order, into a new file that is committed atomically.

    Parts with a compression codec's file extension are decompressed while streaming.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    factory_class = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec_factory = factory_class(spark._jsparkSession.sessionState().newHadoopConf())
    temp_path = _resolve_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )[1]
    with closing(file_system.create(temp_path)) as target:
        for part in parts:
            part_file_system, part_path = _resolve_path(spark, part)
            codec, stream = codec_factory.getCodec(part_path), part_file_system.open(
                part_path
            )
            with closing(
                codec.createInputStream(stream) if codec else stream
            ) as source:
                copy_bytes(source, target, _COPY_BUFFER_BYTES, False)
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors share for checkpoints and intermediate tables.

    It is configured by ``spark.checkpoint.dir``. Only a local session may omit the setting, in
    which case it falls back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None:
            if context.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="airside-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def make_unique_folder_path(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Return a unique folder path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary folder path; delete it on success and keep it for recovery on failure."""
    folder = make_unique_folder_path(spark, label, parent)
    yield folder
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def release_shuffles(rows: DataFrame) -> None:
    """Delete a checkpointed DataFrame's shuffle files without waiting for Spark's next cleanup."""
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet, overwriting any existing table, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_temp_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike ``checkpoint_to_shared_folder``, this gives the planner accurate size statistics.
    """
    folder = make_unique_folder_path(rows.sparkSession, label)
    materialized_df = stored(rows, folder)
    file_system, hadoop_path = _resolve_path(rows.sparkSession, folder)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python tasks."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
