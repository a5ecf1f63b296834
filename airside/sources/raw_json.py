"""Validate raw JSON feed files and parse their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airside.model import RAW_RECORD_SCHEMA

SUFFIX = ".json"
MALFORMED = "malformed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER_PATTERN = rf'\G((?:"{STRING_BODY_PATTERN}"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_REFORMATTED_NUMBER_PATTERN = r'"\s*+:\s*+(?:-?\d++[.eE]|-0)'


def _wrap_in_array(content: Column) -> Column:
    return F.concat(F.lit("["), content, F.lit("]"))


def _detect_root_type(content: Column) -> Column:
    """Return ``object`` for a single JSON object, ``array`` for an array of objects, else null.

    ``from_json`` stops after the first value and ignores trailing text. To detect this, the content
    is wrapped in an array with its own hash as a sentinel. The content is exactly one JSON value
    only if the sentinel is parsed as the second element.
    """
    is_array = content.rlike(r"^[ \t\r\n]*+\[")
    sentinel = F.xxhash64(content).cast("string")
    records_json = F.when(is_array, content).otherwise(_wrap_in_array(content))
    wrapped = F.concat(
        F.lit("["), records_json, F.lit(',[{"_seal":"'), sentinel, F.lit('"}]]')
    )

    def is_well_formed(parsed: Column) -> Column:
        records = F.get(parsed, 0)
        return (
            (F.size(parsed) == 2)
            & (F.get(F.get(parsed, 1), 0)["_seal"] == sentinel)
            & F.forall(records, lambda record: record.isNotNull())
            & (is_array | (F.size(records) == 1))
        )

    # Bind the parsed value to a lambda argument so the optimizer doesn't re-parse it for each use.
    parsed = F.from_json(
        wrapped, "array<array<struct<_seal: string>>>", _STRICT_JSON_OPTIONS
    )
    is_valid = F.is_valid_utf8(content) & F.exists(F.array(parsed), is_well_formed)
    return F.when(is_valid, F.when(is_array, "array").otherwise("object"))


def with_state(raw_files: DataFrame) -> DataFrame:
    """Add each file's ``state``: ignored, unavailable, object, array or malformed."""
    content = F.col("content")
    state = (
        F.when(~F.col("name").endswith(SUFFIX), "ignored")
        .when(content.isNull(), "unavailable")
        .otherwise(F.coalesce(_detect_root_type(content), F.lit(MALFORMED)))
    )
    return raw_files.withColumn("state", state)


def get_readable_content() -> Column:
    """Return a file's records as a JSON array if ``with_state`` marked it valid, else null."""
    state, content = F.col("state"), F.col("content")
    return F.when(state == "array", content).when(
        state == "object", _wrap_in_array(content)
    )


def parse_records(content: Column) -> Column:
    """Parse a valid file's records with ``RAW_RECORD_SCHEMA``, preserving number formatting.

    The parser would turn ``1e2`` into ``100.0``, so numbers in affected files are quoted first.
    """
    quoted = F.regexp_replace(content, _NEXT_NUMBER_PATTERN, '$1"$2"')
    json_text = F.when(content.rlike(_REFORMATTED_NUMBER_PATTERN), quoted).otherwise(
        content
    )
    return F.from_json(json_text, ArrayType(RAW_RECORD_SCHEMA), _STRICT_JSON_OPTIONS)


def explode_files(raw_files: DataFrame) -> DataFrame:
    """Return one row per record, with ``file_name``, ``state`` and its ``position`` in the file.

    A file without records produces one row with a null position, so a single pass yields both the
    records and the names of malformed files.
    """
    records = F.posexplode_outer(parse_records(get_readable_content())).alias(
        "position", "record"
    )
    exploded = with_state(raw_files).select(
        F.col("name").alias("file_name"), "state", records
    )
    return exploded.select("file_name", "state", "position", "record.*")


def select_records(exploded: DataFrame) -> DataFrame:
    """Select the parsed records from the output of ``explode_files``."""
    return exploded.filter(F.col("position").isNotNull()).drop("state")


def select_malformed_files(exploded: DataFrame) -> DataFrame:
    """Select the ``name`` of each malformed file from the output of ``explode_files``."""
    return exploded.filter(F.col("state") == MALFORMED).select(
        F.col("file_name").alias("name")
    )
