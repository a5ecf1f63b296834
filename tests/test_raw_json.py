"""Test raw file classification and parsing against Python's JSON parser.

The files are synthetic, and many are intentionally corrupted.
"""

import json
import random
from collections import Counter

import pytest

from airside.model import RAW_PATHS, TEXT, columns
from airside.plans import bronze, cleaning
from airside.sources import raw_json
from airside.sources.files import list_paths, with_content
from tests import odd_tables
from tests.support import collect_multiset, make_df, collect_rows

FILES_SCHEMA = columns(name=TEXT, content=TEXT)
TRICKY_FILES = [
    '{"flight_date": "a"}]',
    '[{"flight_date": "a"}]]',
    '[{"flight_date": "a"}], [{"_seal": "0"}]]',
    '{"flight_date": "a"}, {"flight_date": "b"}',
    '{"flight_date": "a"}],[{"flight_date": "b"}',
    '[{"flight_date": "a"},]',
    '[[{"flight_date": "a"}]]',
    '{"departure": {"delay": NaN}}',
    '{"departure": {"delay": 007}}',
    '{"departure": {"gate": "raw\nline break"}}',
    '{"departure": {"gate": tru, "iata": "JFK"}}',
    '﻿{"flight_date": "a"}',
    '\xa0{"flight_date": "a"}',
    '{"departure": {"delay": 1e2, "gate": ":1.50"}, "arrival": {"delay" :\n-12.90, "gate": -0}}',
    r'{"flight": {"number": 0.10, "iata": "say \"a\": 1.0\\", "icao": "é\t$1"}}',
    '{"flight_date": "first", "flight_date": "last", "x": {"y": 1, "y": "2"}, "z": {}, "z": []}',
    '{"a.b": 1, "a": {"b": 2, "": null}, "": "{not an object", "t": "true", "$": false}',
]


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def refuse(constant):
    raise ValueError(constant)


def reference_parse(content):
    """Return a file's expected state and records, using Python's JSON parser."""
    try:
        value = json.loads(
            content,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except ValueError:
        return "malformed", []
    if isinstance(value, dict):
        return "object", [value]
    if isinstance(value, list) and all(isinstance(item, dict) for item in value):
        return "array", value
    return "malformed", []


def get_nested_value(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def generate_mutations(count):
    rng = random.Random(3)
    valid_json = '[{"flight_date": "d", "departure": {"iata": "J\\"K", "delay": -1.50}}, {"x": [1, {}]}]'
    for _ in range(count):
        text = (
            valid_json
            if rng.random() < 0.5
            else valid_json[1 : valid_json.index("}}") + 2]
        )
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *'[]{},:"\\ 0e'])
            text = text[:offset] + insertion + text[offset + rng.randrange(2) :]
        yield text


@pytest.fixture(scope="module")
def contents():
    texts = [
        *TRICKY_FILES,
        *odd_tables.MALFORMED_FILES,
        *odd_tables.EDGE_CASE_FILES,
        *generate_mutations(3000),
    ]
    texts += [
        row["content"]
        for row in odd_tables.generate_tables()["bucket_objects"]
        if row["content"]
    ]
    return {f"{i}.json": text for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def raw_files(spark, contents):
    rows = [{"name": name, "content": content} for name, content in contents.items()]
    return make_df(spark, rows, FILES_SCHEMA).repartition(4)


def test_audit_accepts_only_single_object_or_array_of_objects(raw_files, contents):
    audit_rows = collect_rows(
        bronze.build_file_audit(raw_files), "name", "state", "record_count"
    )
    assert len(audit_rows) == len(contents)
    for name, state, count in audit_rows:
        expected_state, records = reference_parse(contents[name])
        assert (state, count) == (expected_state, len(records)), contents[name]


def test_strings_are_unescaped_and_numbers_keep_original_text(raw_files, contents):
    records_df = raw_json.select_records(raw_json.explode_files(raw_files))
    for name, position, *values in collect_rows(
        cleaning.flatten(records_df, "file_name", "position")
    ):
        expected_record = reference_parse(contents[name])[1][position]
        assert values == [
            get_nested_value(expected_record, path) for path in RAW_PATHS.values()
        ], contents[name]


def test_field_profile_counts_every_path_and_type(raw_files, contents):
    json_types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    record_counts, file_counts = Counter(), Counter()
    for content in contents.values():
        file_fields = set()
        for record in reference_parse(content)[1]:
            fields = list(record.items())
            for key, value in record.items():
                if isinstance(value, dict):
                    fields += [
                        (f"{key}.{nested_key}", item)
                        for nested_key, item in value.items()
                    ]
            typed_fields = {
                (path, json_types.get(type(value), "null")) for path, value in fields
            }
            record_counts.update(typed_fields)
            file_fields |= typed_fields
        file_counts.update(file_fields)
    expected = Counter(
        (*field, record_counts[field], file_counts[field]) for field in record_counts
    )
    assert (
        collect_multiset(
            bronze.profile_fields(raw_files), "path", "json_type", "records", "files"
        )
        == expected
    )


def test_reads_all_records_from_large_file(spark):
    content = json.dumps([{"departure": {"delay": 1.5, "gate": "\\" * 500}}] * 20_000)
    raw_df = make_df(spark, [{"name": "a.json", "content": content}], FILES_SCHEMA)
    records_df = raw_json.select_records(raw_json.explode_files(raw_df))
    assert collect_rows(records_df.groupBy("departure.delay").count()) == [
        ("1.5", 20_000)
    ]


def test_non_utf8_file_is_malformed(spark, tmp_path):
    (tmp_path / "latin.json").write_bytes('{"flight_date": "é"}'.encode("latin-1"))
    states_df = raw_json.with_state(
        with_content(list_paths(spark, str(tmp_path)), str(tmp_path))
    )
    assert collect_rows(states_df, "name", "state") == [("latin.json", "malformed")]
