"""DataFrame size estimation for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from airside.functions.measures import total

BROADCAST_CONFIG_KEY = "spark.airside.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024**2

# Spark's default minimum input split size.
MIN_SPLIT_BYTES = 4 * 1024**2

# Tables above this size have enough row groups to be read in parallel without repartitioning.
LARGE_TABLE_BYTES = 1024**3

_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to compute the memory it needs as the build side of a join."""
    size_exprs = [
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return df.agg(
        total(F.expr(" + ".join([f"{_BYTES_PER_ROW}L", *size_exprs])))
    ).collect()[0][0]


def _byte_size_sql(value_expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in bytes, including nested values."""
    size_exprs = []
    if isinstance(data_type, StringType | BinaryType):
        size_exprs = [f"nvl(octet_length({value_expr}), 0)"]
    elif isinstance(data_type, StructType):
        size_exprs = [
            _byte_size_sql(f"{value_expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        item_size_expr = _byte_size_sql("item", data_type.elementType)
        size_exprs = [
            f"nvl(aggregate({value_expr}, 0L, (so_far, item) -> so_far + {item_size_expr}), 0)"
        ]
    return " + ".join([f"{_BYTES_PER_FIELD}L", *size_exprs])


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame fits within ``spark.airside.broadcastBytes``.

    The scan is skipped if the estimate is also below Spark's much stricter auto-broadcast threshold.
    """
    spark = df.sparkSession
    max_bytes = int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))
    if estimate_size_bytes(df) < min(
        max_bytes, spark._jconf.autoBroadcastJoinThreshold()
    ):
        return True
    return measure_size_bytes(df) <= max_bytes


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether a table is too small, or has too few row groups, to use half of the cores."""
    size_bytes = estimate_size_bytes(df)
    min_tasks = df.sparkSession.sparkContext.defaultParallelism / 2
    if size_bytes > LARGE_TABLE_BYTES:
        return False
    if size_bytes < min_tasks * MIN_SPLIT_BYTES:
        return True
    return df.select(F.spark_partition_id()).distinct().count() < min_tasks


def repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive work; leave large ones as is.

    Spark splits input by on-disk size, so a few well-compressed megabytes holding a gigabyte of
    JSON would be processed by a single task. Rows with the same key share a partition.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, *key_cols) if has_low_parallelism(df) else df
