"""Read Parquet tables as streams and run streaming queries with the available-now trigger."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from airside.sources import storage

BYTES_PER_BATCH_KEY = "spark.airside.bytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 256 * 1024**3


def get_source_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap batch size and effectively disable the file age limit."""
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BYTES_PER_BATCH_KEY, str(DEFAULT_BYTES_PER_BATCH)
        ),
        "maxFileAge": "36500d",
    }


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a streaming DataFrame."""
    if not storage.is_folder(spark, path):
        # The file source requires a folder or a glob, so wrap a single file name in a glob.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    reader = spark.readStream.schema(schema).options(**get_source_options(spark))
    return reader.parquet(path).select(*schema.names)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Call ``process_batch`` on each new micro-batch. Interrupted batches replay on restart."""
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
    )
