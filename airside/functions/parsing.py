"""Strict parsers for the feed's dates, timestamps and numbers; each takes columns by name.

They ignore surrounding whitespace and return null for invalid input. The format is validated
before casting, because Spark's casts also accept ``2025-3``, ``10:15`` or ``12d``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the components of an extended-format ISO 8601 timestamp, and for a decimal number.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r"(?::\d\d(?:\.\d+)?)"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def _extract_match_sql(name: str, pattern: str) -> str:
    """Build SQL returning the trimmed value if it matches ``pattern``, else an empty string."""
    padding = r"\p{IsWhite_Space}*+"
    return rf"regexp_extract({name}, r'^{padding}({pattern}){padding}\z', 1)"


def _number(name: str) -> str:
    fallback = (
        f"try_cast(nullif({_extract_match_sql(name, _NUMBER_PATTERN)}, '') AS double)"
    )
    return rf"IF({name} RLIKE r'^-?\d{{1,9}}\z', int({name}), {fallback})"


def parse_date(name: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.expr(f"try_cast({_extract_match_sql(name, _DATE_PATTERN)} AS date)")


def parse_instant(name: str) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator.

    A missing offset defaults to UTC, regardless of the session time zone.
    """
    matched = _extract_match_sql(
        name,
        f"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}?{_UTC_OFFSET_PATTERN}?",
    )
    with_seconds = f"regexp_replace({matched}, '^(.{{16}})(?!:)', '$1:00')"
    with_offset = rf"regexp_replace({with_seconds}, r'^(.{{19}}[.\d]*)\z', '$1Z')"
    is_complete = rf"{name} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z'"
    return F.expr(
        f"try_cast(IF({is_complete}, {name}, {with_offset}) AS timestamp_ltz)"
    )


def parse_number(name: str) -> Column:
    """Parse a decimal number with an optional exponent."""
    return F.expr(_number(name))


def parse_minutes(names: Sequence[str]) -> Column:
    """Parse delay columns into an array of minutes, truncated toward zero; null on int overflow."""
    minutes = f"try_cast({_number('delay')} AS int)"
    return F.expr(f"transform(array({', '.join(names)}), delay -> {minutes})")
