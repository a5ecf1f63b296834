"""Tests for text, parsing and calendar expressions, using synthetic edge-case values."""

import datetime
import sys

from pyspark.sql import functions as F

from airside.functions import calendar, parsing, text
from airside.functions.measures import percent
from airside.model import DATE, TEXT, columns
from tests.support import parse_date, make_df, collect_rows, parse_utc


def evaluate(spark, expression, values, data_type=TEXT):
    df = make_df(
        spark, [{"value": value} for value in values], columns(value=data_type)
    )
    return dict(collect_rows(df.select("value", expression.alias("result"))))


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def test_strip_removes_exactly_unicode_whitespace(spark):
    # Python treats four separator control characters as whitespace, but Unicode does not.
    whitespace = {chr(c) for c in range(sys.maxunicode) if chr(c).isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert set(text.WHITESPACE) == whitespace
    affixes = [*whitespace, "", "a", "~", "é", "à", "\x1f", "\x7f", "​", "𝒵"]
    values = {
        f"{prefix}{body}{suffix}"
        for prefix in affixes
        for suffix in affixes
        for body in ("", "a b")
    }
    assert_evaluates_to(
        spark, text.strip("value"), {v: v.strip("".join(whitespace)) for v in values}
    )


def test_clean_distinguishes_null_tokens_from_codes(spark):
    expected = {
        "None": None,
        " nan\t": None,
        "NA": "NA",
        "none": "none",
        " ": "",
        None: None,
    }
    assert_evaluates_to(spark, text.clean("value"), expected)


def test_is_cancelled_matches_only_cancelled_status(spark):
    expected = {
        "cancelled": True,
        "\xa0CANCELLED\n": True,
        "canceled": False,
        None: False,
    }
    assert_evaluates_to(spark, text.is_cancelled("value"), expected)


def test_parse_instant_accepts_supported_formats_and_nulls_invalid_values(spark):
    timestamp = parse_utc("2025-03-14T10:00")
    suffixes = [
        "T10:00:00+00:00",
        "T10:00:00Z",
        " 10:00:00",
        "T10:00",
        "T10:00Z",
        "T05:00:00-05:00",
    ]
    suffixes += ["T15:30+0530", "T11:00:00+01", "T10:00:00.000Z", " 10:00:00.0\xa0"]
    invalid_values = [
        "2025-02-30T10:00:00Z",
        "2025-03-14T25:00:00Z",
        "2025-03-14",
        "10:00",
        "now",
        "",
        None,
    ]
    invalid_values += [
        "03/14/2025 10:15",
        "2025-3-14T10:00:00Z",
        "2025-03-14T10:00:00 America/Lima",
    ]
    expected = {
        f"2025-03-14{suffix}": timestamp for suffix in suffixes
    } | dict.fromkeys(invalid_values)
    expected["2025-03-14T10:00:00.1234567"] = timestamp + datetime.timedelta(
        microseconds=123456
    )
    assert_evaluates_to(spark, parsing.parse_instant("value"), expected)


def test_parse_date_requires_valid_complete_iso_date(spark):
    invalid_values = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-29T10:00",
        "0000-01-01",
        "",
    ]
    invalid_values += ["٢٠٢٤-02-29"]
    expected = {"\t2024-02-29 ": parse_date("2024-02-29")} | dict.fromkeys(
        invalid_values
    )
    assert_evaluates_to(spark, parsing.parse_date("value"), expected)


def test_parse_minutes_truncates_toward_zero_and_nulls_invalid_values(spark):
    expected = {
        "12.9": 12,
        "-12.9": -12,
        " 7 ": 7,
        "1e2": 100,
        "+.5": 0,
        "-2147483648.9": -(2**31),
    }
    expected |= dict.fromkeys(
        ["2147483648", "1e999", "NaN", "Infinity", "12d", "0x10", "n/a", ""]
    )
    assert_evaluates_to(spark, parsing.parse_minutes(["value"])[0], expected)


def test_calendar_labels_for_full_year(spark):
    days = [parse_date("2024-01-01") + datetime.timedelta(n) for n in range(366)]
    label_funcs = (calendar.season, calendar.weekday_name, calendar.year_quarter)
    labels = F.concat_ws(" ", *[func("value") for func in label_funcs])
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    expected = {
        d: f"{seasons[d.month - 1]} {d:%A} 2024-Q{(d.month + 2) // 3}" for d in days
    }
    assert evaluate(spark, labels, [*days, None], DATE) == expected | {None: ""}


def test_date_and_hour_are_extracted_in_utc(spark):
    timestamp = F.lit(parse_utc("1969-12-31T23:30"))
    result_df = spark.range(1).select(
        calendar.utc_date(timestamp), calendar.utc_hour(timestamp)
    )
    assert collect_rows(result_df) == [(parse_date("1969-12-31"), 23)]


def test_percent_is_null_for_zero_denominator(spark):
    shares_df = spark.range(2).select(percent(F.lit(1), "id").alias("share"))
    assert sorted(collect_rows(shares_df), key=str) == [(100.0,), (None,)]
