"""Read the source bucket as a DataFrame of objects, either live or from a recorded snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.model import BUCKET_OBJECTS_SCHEMA
from airside.sources import files, storage

HTTP_OK = 200
HTTP_NOT_FOUND = 404


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read the objects in a ``.parquet`` snapshot, or list the objects in a folder or bucket.

    Live objects are not downloaded. They have an ``origin`` URI instead of a ``content`` column.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(BUCKET_OBJECTS_SCHEMA).parquet(path)
    if not storage.is_folder(spark, path):
        raise FileNotFoundError(f"there is no source folder at {path}")
    listing = files.list_paths(spark, path).select("name", "size_bytes")
    return listing.withColumn("origin", F.lit(storage.as_uri(spark, path)))


def with_source_error(objects: DataFrame) -> DataFrame:
    """Add any recorded source error as ``refusal``; it is null for live objects not yet fetched."""
    if "content" not in objects.columns:
        return objects.withColumn("refusal", F.lit(None).cast("string"))
    status = F.col("http_status")
    source_error = (
        F.when(status == HTTP_NOT_FOUND, files.NOT_FOUND)
        .when(status.isNull(), f"{files.SOURCE_FAULT}no answer")
        .when(status != HTTP_OK, F.concat(F.lit(f"{files.SOURCE_FAULT}HTTP "), status))
        .when(F.isnull("content"), f"{files.SOURCE_FAULT}no content")
    )
    return objects.withColumn("refusal", source_error)
