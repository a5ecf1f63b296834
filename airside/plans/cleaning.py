"""Bronze-to-Silver cleaning steps: flatten, validate, deduplicate and standardize."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions import parsing, text
from airside.functions.measures import zero_if_null, row_count, total
from airside.model import (
    DELAY_COLUMNS,
    FLIGHT_KEY,
    RAW_PATHS,
    REQUIRED_COLUMNS,
    SILVER_SCHEMA,
    TEXT,
    TIME_COLUMNS,
)
from airside.operators.ranking import deduplicate_by_key
from airside.operators.sequences import get_consecutive_pairs
from airside.sources import storage

TEXT_COLUMNS = tuple(field.name for field in SILVER_SCHEMA if field.dataType == TEXT)

_PARSERS = {"flight_date": parsing.parse_date} | dict.fromkeys(
    TIME_COLUMNS, parsing.parse_instant
)


def flatten(records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the 27 flattened columns; a null struct yields nulls."""
    return records_df.selectExpr(
        *passthrough_cols, *[f"{path} AS {name}" for name, path in RAW_PATHS.items()]
    )


def has_required_fields() -> Column:
    """Check that the date, flight code and both airports are non-null. Blank strings pass."""
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_COLUMNS))


def _standardized_columns(flat_df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Build expressions to standardize text, date and time columns, skipping any already parsed."""
    string_cols = [
        name for name, dtype in flat_df.dtypes if name in cols and dtype == "string"
    ]
    return {name: _PARSERS.get(name, text.clean)(name) for name in string_cols}


def standardize(flat_df: DataFrame) -> DataFrame:
    """Convert flattened records to the Silver types and clean their text columns.

    Unknown delays default to 0, as reports expect; the ``_observed`` columns preserve the nulls.
    """
    # Parsing the delays in one lambda keeps this wide projection out of whole-stage codegen,
    # which would generate a single method too large for the JVM to compile.
    delay_cols = [name for name in DELAY_COLUMNS if name in flat_df.columns]
    parsed_df = flat_df.withColumns(
        _standardized_columns(flat_df, ["flight_date", *TEXT_COLUMNS, *TIME_COLUMNS])
        | {"delays": parsing.parse_minutes(delay_cols)}
    )
    observed_delays = {
        name: F.get("delays", index) for index, name in enumerate(delay_cols)
    }
    return parsed_df.withColumns(
        {name: zero_if_null(delay) for name, delay in observed_delays.items()}
        | {f"{name}_observed": delay for name, delay in observed_delays.items()}
    ).drop("delays")


def prepare_for_deduplication(flat_df: DataFrame) -> DataFrame:
    """Drop records missing a required field and parse both departure times as timestamps."""
    timestamps = _standardized_columns(flat_df, ["dep_scheduled", "dep_actual"])
    return flat_df.filter(has_required_fields()).withColumns(timestamps)


def deduplicate_records(
    records_df: DataFrame, tiebreak_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep one record per flight, by latest actual departure, then greatest ``tiebreak_cols``."""
    return deduplicate_by_key(
        records_df, FLIGHT_KEY, ["dep_actual", *tiebreak_cols], *aggregates
    )


def select_latest_polls(flat_df: DataFrame) -> DataFrame:
    """Deduplicate to one standardized poll per flight, with the flight's poll count in ``polls``.

    Flights are grouped by their standardized key, and polls that identify no flight get a null date.
    Deduplication discards most polls, so the remaining columns are standardized afterwards.
    """
    keyed_df = flat_df.withColumns(
        _standardized_columns(
            flat_df, [*REQUIRED_COLUMNS, "dep_scheduled", "dep_actual"]
        )
    )
    is_identifiable = F.least("flight_iata", "dep_iata", "arr_iata") != ""
    flight_date = F.when(has_required_fields() & is_identifiable, F.col("flight_date"))
    candidates_df = keyed_df.withColumn("flight_date", flight_date)
    return standardize(
        deduplicate_records(candidates_df, ["poll_id"], row_count("polls"))
    )


def dedupe_polls(polls_df: DataFrame) -> DataFrame:
    """Return the poll that deduplication keeps for each flight, with the flight's poll count."""
    records_df = prepare_for_deduplication(flatten(polls_df, "poll_id"))
    projected_df = records_df.select(
        *FLIGHT_KEY, "poll_id", "flight_status", "dep_actual"
    )
    return deduplicate_records(projected_df, ["poll_id"], row_count("polls"))


def dedupe_polls_as_text(polls_df: DataFrame) -> DataFrame:
    """Deduplicate like a spreadsheet: sort the raw strings with nulls last and keep the last row.

    This prefers polls with no actual departure, so use it only to reproduce figures computed
    that way. ``lost_actual`` flags flights whose known actual departure is discarded.
    """
    records_df = flatten(polls_df, "poll_id").filter(has_required_fields())
    dep_actual = F.col("dep_actual")
    deduped_df = deduplicate_by_key(
        records_df.select(*FLIGHT_KEY, "poll_id", "flight_status", "dep_actual"),
        FLIGHT_KEY,
        [dep_actual.isNull(), dep_actual, "poll_id"],
        F.count(dep_actual).alias("actuals"),
    )
    return deduped_df.withColumn(
        "lost_actual", dep_actual.isNull() & (F.col("actuals") > 0)
    ).drop("actuals")


def count_cleaning_steps(flat_df: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts: loaded = dropped + duplicates_removed + kept."""
    is_complete = has_required_fields()
    keys = [F.when(is_complete, F.col(name)).alias(name) for name in FLIGHT_KEY]
    counts_df = (
        flat_df.withColumns(_standardized_columns(flat_df, ["dep_scheduled"]))
        .groupBy(is_complete.alias("is_flight"), *keys)
        .agg(row_count("records"))
    )
    is_flight = F.col("is_flight")
    record_count = F.col("records")
    return counts_df.agg(
        total(record_count).alias("loaded"),
        total(F.when(~is_flight, record_count)).alias("dropped"),
        total(F.when(is_flight, record_count - 1)).alias("duplicates_removed"),
        F.count_if(is_flight).alias("kept"),
    )


def find_incomplete_polls(polls_df: DataFrame) -> DataFrame:
    """Find polls with a null or blank required field; only nulls cause a poll to be dropped."""

    def list_matching_fields(predicate: Callable[[str], Column]) -> Column:
        return F.concat_ws(
            ",", *[F.when(predicate(name), name) for name in REQUIRED_COLUMNS]
        )

    checks_df = flatten(polls_df, "poll_id").select(
        "poll_id",
        list_matching_fields(F.isnull).alias("missing_fields"),
        list_matching_fields(
            lambda name: text.strip(name).isin("", *text.NULL_SENTINELS)
        ).alias("blank_fields"),
        (~has_required_fields()).alias("is_dropped"),
    )
    incomplete_df = checks_df.filter(
        F.col("is_dropped") | (F.col("blank_fields") != "")
    )
    return incomplete_df.groupBy(*checks_df.columns).agg(row_count("deliveries"))


def quarantine_dropped_polls(polls_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine polls missing a required field, unmodified, so they can be fixed and replayed."""
    is_complete = reduce(
        and_, (F.col(RAW_PATHS[name]).isNotNull() for name in REQUIRED_COLUMNS)
    )
    return storage.stored(polls_df.filter(~is_complete), quarantine_path)


def count_status_transitions(polls_df: DataFrame) -> DataFrame:
    """Count status transitions between consecutive polls of the same flight."""
    status = F.coalesce(text.normalize_status("flight_status"), F.lit("unknown"))
    statuses_df = prepare_for_deduplication(flatten(polls_df, "poll_id")).withColumn(
        "status", status
    )
    return (
        get_consecutive_pairs(statuses_df, FLIGHT_KEY, "poll_id", "status")
        .withColumnsRenamed({"earlier": "from_status", "later": "to_status"})
        .groupBy(*FLIGHT_KEY, "from_status", "to_status")
        .agg(row_count("steps"))
        .groupBy("from_status", "to_status")
        .agg(F.sum("steps").alias("steps"), row_count("flights"))
    )
