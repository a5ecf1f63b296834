"""The data model: schemas for every layer, plus the star schema's keys and constraints."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOME_AIRPORTS = ("JFK", "LGA", "ISP")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, preserving their order."""
    return StructType([column for schema in schemas for column in schema])


def _string_schema(*names: str) -> StructType:
    return columns(**dict.fromkeys(names, TEXT))


BUCKET_OBJECTS_SCHEMA = columns(
    name=TEXT, size_bytes=LONG, updated_at=TIMESTAMP, http_status=INT, content=TEXT
)
LANDED_BLOBS_SCHEMA = columns(name=TEXT, size_bytes=LONG, landed_at=TIMESTAMP)

# One flight feed record. All leaf fields are strings so that malformed values are not lost on read.
RAW_RECORD_SCHEMA = columns(
    flight_date=TEXT,
    flight_status=TEXT,
    departure=_string_schema(
        "airport", "iata", "icao", "terminal", "gate", "delay", "scheduled", "actual"
    ),
    arrival=_string_schema(
        "airport",
        "iata",
        "icao",
        "terminal",
        "gate",
        "baggage",
        "delay",
        "scheduled",
        "actual",
    ),
    airline=_string_schema("name", "iata", "icao"),
    flight=_string_schema("number", "iata", "icao"),
    aircraft=_string_schema("registration", "iata"),
)
POLLS = concat_schemas(columns(poll_id=LONG, polled_at=TIMESTAMP), RAW_RECORD_SCHEMA)
CODESHARE_POLLS_SCHEMA = concat_schemas(
    POLLS,
    columns(operated_by=_string_schema("airline_name", "airline_iata", "flight_iata")),
)

# Nested struct -> prefix of its flattened columns, in Silver column order.
_PREFIXES = {
    "airline": "airline",
    "flight": "flight",
    "aircraft": "aircraft",
    "departure": "dep",
    "arrival": "arr",
}

# Flattened column name -> path of the field in a raw record.
RAW_PATHS = {"flight_date": "flight_date", "flight_status": "flight_status"} | {
    f"{prefix}_{leaf}": f"{struct_name}.{leaf}"
    for struct_name, prefix in _PREFIXES.items()
    for leaf in RAW_RECORD_SCHEMA[struct_name].dataType.names
}

TIME_COLUMNS = ("dep_scheduled", "dep_actual", "arr_scheduled", "arr_actual")
DELAY_COLUMNS = ("dep_delay", "arr_delay")
REQUIRED_COLUMNS = ("flight_date", "flight_iata", "dep_iata", "arr_iata")
FLIGHT_KEY = ("flight_date", "flight_iata", "dep_scheduled")

_SILVER_TYPES = (
    {"flight_date": DATE}
    | dict.fromkeys(TIME_COLUMNS, TIMESTAMP)
    | dict.fromkeys(DELAY_COLUMNS, INT)
)
SILVER_SCHEMA = columns(**{name: _SILVER_TYPES.get(name, TEXT) for name in RAW_PATHS})

AIRPORT_DIRECTORY_SCHEMA = concat_schemas(
    columns(entry_id=LONG),
    _string_schema(
        "iata_code", "icao_code", "airport_name", "city", "country", "timezone"
    ),
    columns(latitude=DOUBLE, longitude=DOUBLE),
)
AIRCRAFT_REGISTRY_SCHEMA = concat_schemas(
    columns(entry_id=LONG),
    _string_schema("registration", "iata_type", "icao_type", "icao24"),
)


@dataclass(frozen=True, eq=False)
class StarTable:
    """A fact or dimension table in the star schema. The first column is its surrogate key.

    ``aliases`` are alternative names it may be stored under, ``key`` is its natural key and
    ``max_lengths`` holds the declared maximum lengths of its string columns.
    """

    name: str
    aliases: tuple[str, ...]
    schema: StructType = field(repr=False)
    key: tuple[str, ...]
    max_lengths: dict[str, int] = field(repr=False)

    @property
    def id(self) -> str:
        return self.schema.names[0]


DIM_DATE = StarTable(
    name="dim_date",
    aliases=("gold_dates", "dates"),
    schema=columns(
        date_id=LONG,
        full_date=DATE,
        year=INT,
        month=INT,
        month_name=TEXT,
        day_of_week=INT,
        day=INT,
        is_weekend=BOOLEAN,
    ),
    key=("full_date",),
    max_lengths={"month_name": 20},
)
DIM_AIRLINE = StarTable(
    name="dim_airline",
    aliases=("gold_airlines", "airlines"),
    schema=concat_schemas(
        columns(airline_id=LONG), _string_schema("airline_name", "iata", "icao")
    ),
    key=("iata", "icao"),
    max_lengths={"airline_name": 30, "iata": 10, "icao": 10},
)
DIM_AIRCRAFT = StarTable(
    name="dim_aircraft",
    aliases=("gold_aircraft", "aircraft"),
    schema=concat_schemas(
        columns(aircraft_id=LONG),
        _string_schema("registration", "iata_type", "icao_type", "icao24"),
    ),
    key=("registration", "iata_type"),
    max_lengths={"registration": 20, "iata_type": 10, "icao_type": 10, "icao24": 10},
)
DIM_AIRPORT = StarTable(
    name="dim_airport",
    aliases=("gold_airports", "airports"),
    schema=concat_schemas(
        columns(airport_id=LONG),
        _string_schema(
            "iata", "icao", "airport_name", "city", "timezone_airport", "country"
        ),
    ),
    key=("iata", "icao"),
    max_lengths={
        "iata": 10,
        "icao": 10,
        "airport_name": 50,
        "city": 50,
        "timezone_airport": 10,
        "country": 50,
    },
)
DIMENSIONS = (DIM_DATE, DIM_AIRLINE, DIM_AIRCRAFT, DIM_AIRPORT)


@dataclass(frozen=True)
class ForeignKey:
    """A fact table foreign key and the Silver columns that form the dimension's natural key."""

    column: str
    dimension: StarTable
    silver_key: tuple[str, ...]


DATE_FK = ForeignKey("date_id", DIM_DATE, ("flight_date",))
AIRLINE_FK = ForeignKey("airline_id", DIM_AIRLINE, ("airline_iata", "airline_icao"))
AIRCRAFT_FK = ForeignKey(
    "aircraft_id", DIM_AIRCRAFT, ("aircraft_registration", "aircraft_iata")
)
DEPARTURE_FK = ForeignKey("departure_airport_id", DIM_AIRPORT, ("dep_iata", "dep_icao"))
ARRIVAL_FK = ForeignKey("arrival_airport_id", DIM_AIRPORT, ("arr_iata", "arr_icao"))
FOREIGN_KEYS = (DATE_FK, AIRLINE_FK, AIRCRAFT_FK, DEPARTURE_FK, ARRIVAL_FK)

# Fact column -> the Silver column it is copied from.
FACT_SOURCE_COLUMNS = {
    "flight_number": "flight_number",
    "flight_status": "flight_status",
    "departure_delay_min": "dep_delay",
    "arrival_delay_min": "arr_delay",
    "scheduled_departure": "dep_scheduled",
    "actual_departure": "dep_actual",
    "scheduled_arrival": "arr_scheduled",
    "actual_arrival": "arr_actual",
    "departure_terminal": "dep_terminal",
    "departure_gate": "dep_gate",
    "arrival_terminal": "arr_terminal",
    "arrival_gate": "arr_gate",
    "baggage_claim": "arr_baggage",
}

FACT_IDS_SCHEMA = columns(flight_id=LONG, **{fk.column: LONG for fk in FOREIGN_KEYS})
FACT_FLIGHTS = StarTable(
    name="fact_flights",
    aliases=("gold_flights", "flights"),
    schema=concat_schemas(
        FACT_IDS_SCHEMA,
        columns(
            **{
                name: SILVER_SCHEMA[source].dataType
                for name, source in FACT_SOURCE_COLUMNS.items()
            }
        ),
    ),
    key=(),
    max_lengths={
        "flight_status": 15,
        "departure_terminal": 20,
        "arrival_terminal": 20,
        "baggage_claim": 10,
    },
)
STAR_TABLES = (FACT_FLIGHTS, *DIMENSIONS)
