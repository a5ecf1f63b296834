"""Landing: copy the source bucket's objects into the Bronze folder and audit the result."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.measures import zero_if_null, row_count, total
from airside.operators.lookup import lookup_join
from airside.operators.parallel import run_concurrently
from airside.sources import files, raw_json, storage
from airside.sources.bucket import with_source_error

log = logging.getLogger(__name__)

STATUSES = ("ok", "skip-exists", "missing", "error")
PREVIEW_OBJECTS = 20
BYTES_PER_MB = 1024 * 1024


@dataclass(frozen=True)
class Scope:
    """Options for selecting source objects and naming their target blobs.

    The blob name is the object name with ``prefix`` stripped (unless ``keep_prefix`` is set), under
    ``target_prefix``. ``limit`` selects only the first objects by name, for a trial run.
    """

    prefix: str = ""
    keep_prefix: bool = False
    target_prefix: str = ""
    limit: int | None = None


@dataclass(frozen=True)
class Landing:
    """The outcomes of a landing run, and the target's file count and size afterwards.

    ``failed_writes`` counts target-side errors only, excluding source errors and invalid names.
    """

    outcomes: DataFrame
    counts: dict[str, int]
    failed_writes: int
    landed_files: int
    landed_bytes: int


def select_source_objects(bucket: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Return the objects in scope with their ``blob_name``, excluding folder placeholders."""
    name = F.col("name")
    objects = bucket.filter(name.startswith(scope.prefix) & ~name.endswith("/"))
    if scope.limit:
        max_name = (
            objects.select("name").orderBy("name").limit(scope.limit).agg(F.max("name"))
        )
        objects = objects.filter(name <= max_name.scalar())
    blob_name = name
    if not scope.keep_prefix:
        blob_name = F.ltrim(F.substr(name, F.lit(len(scope.prefix) + 1)), F.lit("/"))
    if scope.target_prefix:
        blob_name = F.concat(F.lit(scope.target_prefix.rstrip("/") + "/"), blob_name)
    return objects.withColumn("blob_name", blob_name)


def dry_run(objects: DataFrame) -> DataFrame:
    """Log a preview of the objects to be copied, and return the total object count and size."""
    listing = objects.select(
        "name", "blob_name", zero_if_null("size_bytes").alias("size_bytes")
    )
    for name, blob_name, size in (
        listing.orderBy("name").limit(PREVIEW_OBJECTS).collect()
    ):
        log.info("would copy %s to %s (%d bytes)", name, blob_name, size)
    totals = listing.agg(
        row_count("object_count"), total("size_bytes").alias("total_bytes")
    )
    return totals.withColumn("total_mb", F.col("total_bytes") / BYTES_PER_MB)


def land(
    objects: DataFrame,
    target: str,
    journal: str,
    overwrite: bool = False,
    landed_before: DataFrame | None = None,
    any_name: bool = False,
) -> Landing:
    """Copy objects missing from the target; write each one's status and cause to ``journal``.

    Files are written atomically, so a restart copies only what has not landed. If objects share a
    blob name, the first by source name is copied. A blob name that is not a valid file path is an
    error, unless ``any_name`` is set, which stores it under a safe name. ``landed_before`` lists
    blobs to treat as already landed even though they are absent from the target folder.
    """
    spark = objects.sparkSession
    storage.validate_no_overlap(spark, target, journal)
    storage.make_folder(spark, target)
    # List the target before copying, so a retried task doesn't see its own output as existing.
    existing_files = files.list_files(spark, target).select("name", "size_bytes")
    if landed_before is not None:
        existing_files = existing_files.union(
            landed_before.select(*existing_files.columns)
        )

    objects = with_source_error(objects)
    excluded = storage.materialize_temp_table(
        _find_skipped_or_rejected(objects, existing_files, overwrite, any_name),
        "settled",
    )
    to_copy = lookup_join(objects, excluded.select("name"), ["name"], "left_anti")
    attempts = files.copy_files(to_copy, target).unionByName(
        excluded, allowMissingColumns=True
    )
    outcomes = storage.stored(_to_landing_results(attempts), journal)

    copied = outcomes.filter("status = 'ok'").selectExpr(
        "blob_name", "copied_bytes", "1"
    )
    versions = existing_files.withColumn("version", F.lit(0)).union(copied)
    sizes = versions.groupBy("name").agg(
        F.max_by("size_bytes", "version").alias("size_bytes")
    )
    count_exprs = [F.count_if(F.col("status") == status) for status in STATUSES]
    (*status_counts, failed_writes), (landed_files, landed_bytes) = run_concurrently(
        spark,
        outcomes.agg(
            *count_exprs, F.count_if(F.col("cause").startswith(files.TARGET_FAULT))
        ).first,
        sizes.agg(F.count("*"), total("size_bytes")).first,
    )
    counts = dict(zip(STATUSES, status_counts))
    log.info("landing outcomes: %s; the cause of each error is in %s", counts, journal)
    log.info(
        "%s holds %d files, %.1f MB", target, landed_files, landed_bytes / BYTES_PER_MB
    )
    return Landing(outcomes, counts, failed_writes, landed_files, landed_bytes)


def _explode_parent_folders(name: str) -> Column:
    parts = F.split(name, "/")
    paths = F.transform(
        parts, lambda _, index: F.array_join(F.slice(parts, 1, index + 1), "/")
    )
    return F.explode(F.array_remove(paths, F.col(name)))


def _resolve_target_paths(objects: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Return each target path with ``is_landed``, ``is_folder`` and its first readable source."""
    landed_paths = existing_files.select(F.col("name").alias("blob_name"), "size_bytes")
    incoming_paths = objects.select(
        "blob_name", F.when(F.isnull("refusal"), F.col("name")).alias("name")
    )
    file_paths = landed_paths.unionByName(incoming_paths, allowMissingColumns=True)
    folders = file_paths.select(
        _explode_parent_folders("blob_name").alias("blob_name"), F.lit(1).alias("below")
    )
    return (
        file_paths.unionByName(folders, allowMissingColumns=True)
        .groupBy("blob_name")
        .agg(
            (F.count("size_bytes") > 0).alias("is_landed"),
            (F.count("below") > 0).alias("is_folder"),
            F.min("name").alias("first_name"),
        )
    )


def _find_skipped_or_rejected(
    objects: DataFrame, existing_files: DataFrame, overwrite: bool, any_name: bool
) -> DataFrame:
    """Return the objects excluded from the copy, with a ``cause`` if rejected (null if skipped)."""
    paths = storage.checkpoint_to_shared_folder(
        _resolve_target_paths(objects, existing_files)
    )
    candidates = objects.join(paths, "blob_name")
    cause = F.col("refusal")
    if not any_name:
        parent_folders = objects.select(
            "name", _explode_parent_folders("blob_name").alias("blob_name")
        )
        conflicting_paths = paths.filter("is_landed AND is_folder")
        conflict_counts = (
            parent_folders.join(conflicting_paths, "blob_name", "left_semi")
            .groupBy("name")
            .count()
        )
        candidates = candidates.join(conflict_counts, "name", "left")
        name_error = (
            F.when(
                F.exists(F.split("blob_name", "/"), _is_unwritable),
                "name: not a valid path",
            )
            .when(F.col("is_folder"), "name: a folder of other files")
            .when(F.col("count") > 0, "name: below a landed file")
        )
        cause = F.coalesce(cause, name_error)
    skip_existing = F.col("is_landed") & F.lit(not overwrite)
    is_excluded = (
        skip_existing | cause.isNotNull() | (F.col("name") != F.col("first_name"))
    )
    reported_cause = F.when(~skip_existing, cause).alias("cause")
    return candidates.filter(is_excluded).select("name", "blob_name", reported_cause)


def _is_unwritable(part: Column) -> Column:
    is_too_long = F.octet_length(part) > files.MAX_SEGMENT_BYTES
    return part.isin("", ".", "..") | is_too_long | part.contains("\0")


def _to_landing_results(attempts: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("cause") == files.NOT_FOUND, "missing")
        .when(F.isnotnull("cause"), "error")
        .when(F.isnull("copied_bytes"), "skip-exists")
        .otherwise("ok")
    )
    copied_bytes = zero_if_null("copied_bytes").alias("copied_bytes")
    return attempts.select(
        "name", "blob_name", status.alias("status"), copied_bytes, "cause"
    )


def land_raw_files(
    bucket: DataFrame, prefix: str, target: str, journal: str
) -> Landing:
    """Land every available JSON file; if any write fails, raise after writing the rest.

    Keeping full object names prevents path collisions and ensures the newest name still sorts last.
    """
    raw_files = bucket.filter(F.col("name").endswith(raw_json.SUFFIX))
    objects = select_source_objects(raw_files, Scope(prefix, keep_prefix=True))
    result = land(objects, target, journal, any_name=True)
    if result.failed_writes:
        raise OSError(
            f"{result.failed_writes} files could not be written; {journal} says why"
        )
    return result


def unpack(bucket: DataFrame, folder: str) -> None:
    """Write each JSON object with content to ``folder`` under its full name; raise on failure."""
    storage.make_folder(bucket.sparkSession, folder)
    objects = bucket.filter(
        F.isnotnull("content") & F.col("name").endswith(raw_json.SUFFIX)
    )
    copy_results = files.copy_files(
        objects.withColumn("blob_name", F.col("name")), folder
    )
    failure_count, cause = copy_results.agg(F.count("cause"), F.min("cause")).first()
    if failure_count:
        raise OSError(
            f"{failure_count} objects could not be written to {folder} ({cause})"
        )


def audit(objects: DataFrame, landed_blobs: DataFrame) -> DataFrame:
    """Reconcile source and target: mark each file complete, not_landed, extra or size_differs."""
    source = objects.select(
        "name", "blob_name", zero_if_null("size_bytes").alias("source_bytes")
    )
    target = landed_blobs.select(
        F.col("name").alias("blob_name"), F.col("size_bytes").alias("landed_bytes")
    )
    state = (
        F.when(F.col("landed_bytes").isNull(), "not_landed")
        .when(F.col("name").isNull(), "extra")
        .when(F.col("source_bytes") == F.col("landed_bytes"), "complete")
        .otherwise("size_differs")
    )
    return source.join(target, "blob_name", "full").select(
        "name", "blob_name", "source_bytes", "landed_bytes", state.alias("state")
    )
