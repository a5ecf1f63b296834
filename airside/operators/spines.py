"""Label and date spines, so that reports show zeros instead of missing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_label_spine(spark: SparkSession, **domains: Sequence[str]) -> DataFrame:
    """Build the Cartesian product of short, fixed lists of labels."""
    spine_df = spark.sql("SELECT 1").select()
    for name, labels in domains.items():
        spine_df = spine_df.withColumn(name, F.explode(F.lit(list(labels))))
    return spine_df


def fill_missing_counts(
    counts_df: DataFrame, spine_df: DataFrame, *measure_cols: str
) -> DataFrame:
    """Left-join the counts onto the spine and fill missing ``measure_cols`` with 0."""
    return spine_df.join(counts_df, spine_df.columns, "left").fillna(
        0, list(measure_cols)
    )


def build_date_spine(
    df: DataFrame, date_col: str, grain: str, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Build one row per label and ``day`` or ``month`` from the first to the last date in ``df``."""
    dates = F.sequence(F.min(date_col), F.max(date_col), F.expr(f"INTERVAL 1 {grain}"))
    spine_df = df.agg(dates.alias("dates")).select(F.explode("dates").alias(date_col))
    return spine_df.select(F.explode(F.lit(list(labels))).alias(label_col), date_col)
