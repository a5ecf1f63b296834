"""Run every layer in order, from the source bucket to the warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airside.model import FACT_FLIGHTS
from airside.plans import landing, silver, star, warehouse


@dataclass(frozen=True)
class PipelineResult:
    """The result of each stage and the path of the published warehouse."""

    landing: landing.Landing
    cleaning: silver.CleaningResult
    row_counts: dict[str, int]
    published: DataFrame
    warehouse: str


def run_all_layers(
    bucket: DataFrame, lake_path: str, prefix: str = ""
) -> PipelineResult:
    """Build the ``bronze``, ``silver``, ``gold`` and ``warehouse`` layers under ``lake_path``.

    A failed stage stops all downstream stages. Landing fails on write errors, but not when a source
    object is unavailable. It skips existing files and every other stage overwrites its output, so
    rerun the pipeline to recover from a failure.
    """
    spark = bucket.sparkSession
    bronze_path, silver_path, gold_path, warehouse_path = (
        f"{lake_path}/{layer}" for layer in ("bronze", "silver", "gold", "warehouse")
    )
    landing_result = landing.land_raw_files(
        bucket, prefix, bronze_path, f"{lake_path}/reports/landing"
    )
    cleaning_result = silver.build_silver(
        spark, bronze_path, silver_path, f"{lake_path}/reports/malformed_files"
    )
    row_counts = star.build_star(spark, silver_path, gold_path)
    if row_counts[FACT_FLIGHTS.name] != cleaning_result.kept:
        raise RuntimeError(
            f"not publishing {row_counts[FACT_FLIGHTS.name]} facts for {cleaning_result.kept} flights"
        )
    return PipelineResult(
        landing_result,
        cleaning_result,
        row_counts,
        warehouse.publish(spark, gold_path, warehouse_path),
        warehouse_path,
    )
