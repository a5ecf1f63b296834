"""Bronze layer: parse raw files, quarantine malformed ones and profile schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.measures import zero_if_null, row_count
from airside.model import POLLS, RAW_PATHS, REQUIRED_COLUMNS
from airside.operators.sizing import repartition_if_small
from airside.plans import cleaning
from airside.sources import files, raw_json, storage

DECLARED_PATHS = sorted({*POLLS.names, *RAW_PATHS.values()})


def list_raw_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """List the storage paths and sizes of the JSON files under ``raw_path``."""
    if not storage.is_folder(spark, raw_path):
        raise FileNotFoundError(f"there is no folder of raw files at {raw_path}")
    is_json = files.decode_file_name(F.col("name")).endswith(raw_json.SUFFIX)
    return files.list_paths(spark, raw_path).filter(is_json)


def parse_files(listing_df: DataFrame, raw_path: str, output_path: str) -> DataFrame:
    """Parse the listed files once and materialize the ``raw_json.explode_files`` output."""
    raw_files_df = files.with_content(files.repartition_files(listing_df), raw_path)
    return storage.stored(raw_json.explode_files(raw_files_df), output_path)


def flatten_records(exploded_df: DataFrame) -> DataFrame:
    """Flatten parsed records without cleaning them, keeping ``file_name`` and ``position``."""
    return cleaning.flatten(
        raw_json.select_records(exploded_df), "file_name", "position"
    )


def deduplicate_raw_records(exploded_df: DataFrame) -> DataFrame:
    """Keep each flight's record with the latest actual departure.

    Ties go to the last record in the last file.
    """
    records_df = cleaning.prepare_for_deduplication(flatten_records(exploded_df))
    return cleaning.deduplicate_records(records_df, ["file_name", "position"])


def quarantine_malformed(exploded_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the names of malformed files, including empty ones, to ``quarantine_path``."""
    return storage.stored(raw_json.select_malformed_files(exploded_df), quarantine_path)


def build_file_audit(raw_files_df: DataFrame) -> DataFrame:
    """Return each file's state, record count and count of records with all required fields."""

    def has_required_fields(record: Column) -> Column:
        fields = []
        for name in REQUIRED_COLUMNS:
            top_level, _, leaf = RAW_PATHS[name].partition(".")
            fields.append(record[top_level][leaf] if leaf else record[top_level])
        return F.concat(*fields).isNotNull()

    files_df = repartition_if_small(raw_files_df, "name").filter(
        ~F.col("name").endswith("/")
    )
    parsed_df = raw_json.with_state(files_df).select(
        "name",
        "state",
        raw_json.parse_records(raw_json.get_readable_content()).alias("records"),
    )
    return parsed_df.select(
        "name",
        "state",
        zero_if_null(F.array_size("records")).cast("long").alias("record_count"),
        zero_if_null(F.array_size(F.filter("records", has_required_fields)))
        .cast("long")
        .alias("usable_records"),
    )


def write_file_audit(raw_files_df: DataFrame, output_path: str) -> DataFrame:
    """Write the file audit to ``output_path/files``.

    The names of malformed files are written to ``output_path/quarantine``.
    """
    audit_df = storage.stored(build_file_audit(raw_files_df), f"{output_path}/files")
    malformed_df = audit_df.filter(F.col("state") == raw_json.MALFORMED).select("name")
    storage.stored(malformed_df, f"{output_path}/quarantine")
    return audit_df


def _object_entries(json_object: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of duplicate keys."""
    keys = F.map_keys(json_object)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    entries = F.map_entries(json_object)
    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _describe_field(entry: Column, *parents: Column) -> Column:
    """An entry whose strings all start with the mark ``$``, as in ``number:departure.delay``."""
    value = entry["value"]
    json_type = (
        F.when(value.startswith("$"), "string:")
        .when(value.isNull(), "null:")
        .when(value.startswith("{"), "object:")
        .when(value.startswith("["), "array:")
        .when(value.isin("true", "false"), "boolean:")
        .otherwise("number:")
    )
    keys = [F.substr(path_entry["key"], F.lit(2)) for path_entry in (*parents, entry)]
    return F.concat(json_type, F.concat_ws(".", *keys))


def _describe_nested_fields(entry: Column) -> Column:
    """Return ``type:path`` for a top-level entry and, if it is an object, for each of its members."""
    top_level_field = F.array(_describe_field(entry))
    nested = F.array(F.from_json(entry["value"], "map<string, string>"))
    members = F.flatten(F.transform(nested, _object_entries))
    member_fields = F.transform(members, lambda member: _describe_field(member, entry))
    return F.when(
        entry["value"].startswith("{"), F.concat(top_level_field, member_fields)
    ).otherwise(top_level_field)


def profile_fields(raw_files_df: DataFrame) -> DataFrame:
    """Count records and files by field path and JSON type, up to two levels deep."""
    # Without a schema, "12" and 12 parse identically, so prefix every string to tell them apart.
    prefixed_json = F.regexp_replace(
        raw_json.get_readable_content(),
        f'"({raw_json.STRING_BODY_PATTERN})"',
        r'"\$$1"',
    )
    objects = F.explode(F.from_json(prefixed_json, "array<map<string, string>>"))
    records_df = raw_json.with_state(repartition_if_small(raw_files_df, "name")).select(
        "name", objects.alias("record")
    )
    fields = F.array_distinct(
        F.flatten(
            F.transform(_object_entries(F.col("record")), _describe_nested_fields)
        )
    )
    json_type, path = (F.split("field", ":", 2)[index] for index in (0, 1))
    return (
        records_df.select("name", F.explode(fields).alias("field"))
        .groupBy("field")
        .agg(row_count("records"), F.count_distinct("name").alias("files"))
        .select(path.alias("path"), json_type.alias("json_type"), "records", "files")
        .withColumn("is_declared", F.col("path").isin(DECLARED_PATHS))
    )
