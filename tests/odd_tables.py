"""Small test tables that concentrate many data quality issues on a few keys.

All data is synthetic, including the deliberately corrupted files and values.
"""

import datetime
import json
import random

from airside.model import FACT_FLIGHTS, RAW_PATHS, SILVER_SCHEMA, TEXT, TIME_COLUMNS
from tests.support import parse_date, make_record, parse_utc

PADDING = ["", "", "", "", " ", "\t", "\n", "\xa0", " ", "　 ", "\x85"]
AIRPORTS = [
    "JFK",
    "JFK",
    "JFK",
    "LGA",
    "LGA",
    "jfk",
    " lga\xa0",
    "ISP\n",
    "AAA",
    "NA",
    "",
    None,
]
AIRLINES = [
    "Kite Air",
    "Kite Air",
    " Kite Air",
    "Émeu",
    "𝒵 Jet",
    "ｚ",
    "Unknown",
    "",
    "None",
    None,
]
CODES = ["KT", "KT", "kt ", "EM", "ZJ", "NA", "K-T", "", " ", None]
STATUSES = ["landed", "landed", "cancelled", "Cancelled", " cancelled\t", "canceled"]
STATUSES += ["", "nan", None]
TEXT_VALUES = [
    "A1",
    "0042",
    "NA",
    "None",
    "nan",
    "",
    " ",
    'a "b", c\\',
    "x\r\ny",
    "​",
    "é" * 60,
    None,
]
DATES = [
    "2023-11-30",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-05",
    "2024-07-01",
]
BAD_DATES = [
    "2023-02-29",
    "2024-3-5",
    "03/05/2024",
    "2024-03-05T10:00",
    "today",
    "",
    "None",
    None,
]
TIME_SUFFIXES = [
    "T10:00:00+00:00",
    "T10:00:00Z",
    " 10:00:00",
    "T10:00",
    "T05:00:00-05:00",
    "T15:30+0530",
    "T10:00:00.000Z",
    "T23:59:59.999999",
    "T12:00:00+01",
    "T25:00:00Z",
    "T10:00:00 EST",
    "",
]
DELAYS = ["7", "-3", "12.9", "-0.9", "1e2", "+5", ".5", "3e10", "2147483647"]
DELAYS += ["12d", "NaN", "", None]

# Joins in the name-keyed fact table fan out per key variant, so names and ICAO codes have few variants.
VALUES_BY_COLUMN = {
    "flight_status": STATUSES,
    "flight_iata": CODES,
    "airline_name": AIRLINES,
    "aircraft_registration": ["Field", "field ", None],
    "aircraft_iata": ["Q40", "R22", "q40", None],
    **dict.fromkeys(["dep_iata", "arr_iata"], AIRPORTS),
    **dict.fromkeys(["dep_icao", "arr_icao"], ["KT", None]),
    **dict.fromkeys(["dep_airport", "arr_airport"], ["Field", None]),
}
AIRLINE_CODES = [
    ("KT", "KT"),
    ("kt ", None),
    ("KT", "EM"),
    ("EM", " em"),
    ("K-T", ""),
    (None, "ZJ"),
    ("", " "),
    (None, None),
]

MALFORMED_FILES = [
    "",
    " \n",
    "null",
    "12",
    '"text"',
    "<html></html>",
    '[{"flight_date": "2024-03-05"}',
    '{"flight_date": "2024-03-05"}\n{"flight_date": "2024-03-06"}\n',
    '{"flight_date": "2024-03-05"} trailing',
    '[{"flight_date": "2024-03-05"}, 1]',
    '[{"flight_date": "2024-03-05"}, null]',
    "{'flight_date': '2024-03-05'}",
]
EDGE_CASE_FILES = [
    "[]",
    "{}",
    ' \n{"error": {"code": 429, "retry": true, "hints": [1, {"a": 2}]}}\t',
    '{"flight_date": "2024-03-05", "departure": "n/a", "flight": [], "flight.iata": null}',
]
FILE_NAME_TEMPLATES = [
    "feeds/flights/2024/03/poll-{}.json",
    "feeds/flights/2024/03/poll-{}.json",
    "feeds/flights//2024/poll {} (é).json",
    "feeds/flights-old/poll-{}.json",
    "feeds/flights/_hidden/.poll-{}.json",
    "feeds/flights/../10:00/a=b/[{}]*%3A%20+#?.json",
    "feeds/flights/poll-{}.JSON",
    "feeds/flights/folder-{}/",
    "Feeds/Flights/poll-{}.json",
]


def generate_tables(seed=7):
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_padding(text):
        return text if text is None else choice(PADDING) + text + choice(PADDING)

    def sample_value(column_name):
        return choice(VALUES_BY_COLUMN.get(column_name, TEXT_VALUES))

    def make_raw_record():
        date = choice(DATES)
        values = {name: sample_value(name) for name in RAW_PATHS}
        values |= {
            name: choice([add_padding(date + choice(TIME_SUFFIXES))] * 4 + [None])
            for name in TIME_COLUMNS
        }
        values |= {
            "dep_delay": add_padding(choice(DELAYS)),
            "arr_delay": choice(DELAYS),
        }
        values["flight_date"] = choice(
            [date] * 6 + [add_padding(date), choice(BAD_DATES)]
        )
        record = make_record(**values)
        if rng.random() < 0.1:
            record[
                choice(["departure", "arrival", "airline", "flight", "aircraft"])
            ] = None
        return record

    def sample_timestamp(date):
        time_suffix = choice(["T10:00", "T10:00", "T10:59:59.5", "T23:59:59.999999"])
        return choice([parse_utc(date + time_suffix)] * 4 + [None])

    def make_silver_row():
        date = choice(DATES)
        row = {
            column.name: sample_value(column.name)
            for column in SILVER_SCHEMA
            if column.dataType == TEXT
        }
        row |= {name: sample_timestamp(date) for name in TIME_COLUMNS}
        row["flight_date"] = choice([parse_date(date)] * 9 + [None])
        row["airline_iata"], row["airline_icao"] = choice(AIRLINE_CODES)
        row["dep_delay"] = choice([0, 0, 5, 15, 16, -4, 200])
        row["arr_delay"] = choice([0] * 9 + [1, 2, 3, -7, 61, 1440, -525600, 2**31 - 1])
        return row

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def make_fact_row(flight_id):
        row = {
            column.name: choice(TEXT_VALUES)
            for column in FACT_FLIGHTS.schema
            if column.dataType == TEXT
        }
        row |= {
            name: choice([*range(1, 15), 40, None])
            for name in FACT_FLIGHTS.schema.names[1:6]
        }
        return row | {
            "flight_id": flight_id // 2 if flight_id % 20 == 0 else flight_id,
            "flight_status": choice(STATUSES),
            "departure_delay_min": choice([0, 3, -2, 90]),
            "arrival_delay_min": 0,
            "scheduled_departure": sample_timestamp("2022-03-01"),
        }

    def make_file_content():
        records = [make_raw_record() for _ in range(choice([1, 1, 3, 12]))]
        for record in records:
            if record["flight"] and rng.random() < 0.3:
                record["flight"]["number"] = choice([42, -1, 12.5])
        payload = records[0] if len(records) == 1 else records
        return json.dumps(
            payload, indent=choice([None, 1]), ensure_ascii=choice([True, False])
        )

    start = parse_utc("2024-03-05T00:00")
    contents = [make_file_content() for _ in range(70)] + (
        MALFORMED_FILES + EDGE_CASE_FILES + [None]
    ) * 2
    bucket_objects = [
        {
            "name": FILE_NAME_TEMPLATES[i % len(FILE_NAME_TEMPLATES)].format(i),
            "size_bytes": choice([len(content or ""), 5, None]),
            "updated_at": start + datetime.timedelta(hours=rng.randrange(99)),
            "http_status": choice([200] * 9 + [404, 500, None]),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    landed_names = [f"2024/03/poll-{i}.json" for i in range(30)] + [
        "-old/poll-3.json",
        "mine",
    ]
    polls = [
        {
            "poll_id": n * choice([1, 100_003]),
            "polled_at": start - datetime.timedelta(n % 7),
        }
        | make_raw_record()
        for n in range(1, 900)
    ]
    existing_dates = [
        "2022-01-09",
        "2022-03-01",
        "2022-03-01",
        "2022-12-31",
        *DATES[:3],
        DATES[0],
    ]
    return {
        "bucket_objects": bucket_objects,
        "landed_blobs": [
            {"name": name, "size_bytes": 5, "landed_at": start} for name in landed_names
        ],
        "flight_polls": add_duplicates(polls),
        "flights_cleaned": add_duplicates([make_silver_row() for _ in range(400)]),
        "gold_flights": add_duplicates(
            [make_fact_row(flight_id) for flight_id in range(1, 400)]
        ),
        "gold_dates": [
            {
                "date_id": 12 - i,
                "full_date": date and parse_date(date),
                "month_name": choice(TEXT_VALUES),
            }
            for i, date in enumerate([*existing_dates, None])
        ],
        "gold_airlines": [
            {
                "airline_id": airline_id,
                "airline_name": choice(AIRLINES),
                "iata": choice(CODES),
                "icao": choice(CODES),
            }
            for airline_id in range(2, 25)
        ],
        "gold_aircraft": [
            {
                "aircraft_id": aircraft_id,
                "registration": sample_value("aircraft_registration"),
                "iata_type": sample_value("aircraft_iata"),
                "icao24": choice(TEXT_VALUES),
            }
            for aircraft_id in range(1, 13)
        ],
        "gold_airports": [
            {
                "airport_id": airport_id,
                "iata": code,
                "icao": choice(CODES),
                "city": choice(TEXT_VALUES),
            }
            for airport_id, code in enumerate(AIRPORTS, 1)
        ],
        "airport_directory": [
            {
                "entry_id": entry_id,
                "iata_code": choice(AIRPORTS),
                "city": choice(TEXT_VALUES),
                "country": choice(TEXT_VALUES),
                "timezone": choice(
                    ["America/New_York", "Asia/Kolkata", "GMT-ish", None]
                ),
                "latitude": choice([40.5, -33.25, 12.0, None]),
                "longitude": choice([-73.75, 151.0, 0.0]),
            }
            for entry_id in range(30)
        ],
        "codeshare_polls": [
            poll
            | {
                "operated_by": {
                    "flight_iata": (operating_poll["flight"] or {"iata": "zz9"})["iata"]
                }
            }
            for poll, operating_poll in zip(polls[::2], polls[1::2])
        ],
        "aircraft_registry": [
            {
                "entry_id": entry_id,
                "registration": choice(["FIELD", " field", "other", "", None]),
                "iata_type": choice(TEXT_VALUES),
                "icao_type": choice(TEXT_VALUES),
                "icao24": choice(TEXT_VALUES),
            }
            for entry_id in range(12)
        ],
    }
