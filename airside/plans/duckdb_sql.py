"""DuckDB reference queries that give tests the expected results of the batch jobs."""

from airside.functions import duckdb_sql as sql
from airside.model import (
    DELAY_COLUMNS,
    FACT_SOURCE_COLUMNS,
    FOREIGN_KEYS,
    RAW_PATHS,
    RAW_RECORD_SCHEMA,
    TIME_COLUMNS,
    ForeignKey,
)

_FLAT = ", ".join(f"{path} AS {name}" for name, path in RAW_PATHS.items())
_SILVER = ", ".join(RAW_PATHS)
_COMPLETE = (
    "flight_date IS NOT NULL AND flight_iata IS NOT NULL"
    " AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL"
)


def _standardize_sql(name: str) -> str:
    if name == "flight_date":
        return sql.parse_date(name)
    if name in DELAY_COLUMNS:
        return f"coalesce({sql.parse_minutes(name)}, 0)"
    return sql.parse_timestamp(name) if name in TIME_COLUMNS else sql.clean_text(name)


_STANDARD = ", ".join(f"{_standardize_sql(name)} AS {name}" for name in RAW_PATHS)

POLLS = f"polls AS (SELECT poll_id, polled_at, {_FLAT} FROM flight_polls)"

BEST_POLLS = f"""{POLLS},
standard AS (SELECT poll_id, {_STANDARD} FROM polls),
best AS (
    SELECT * FROM standard
    WHERE flight_date IS NOT NULL AND flight_iata <> '' AND dep_iata <> '' AND arr_iata <> ''
    QUALIFY row_number() OVER (PARTITION BY flight_date, flight_iata, dep_scheduled
                               ORDER BY dep_actual DESC NULLS LAST, poll_id DESC) = 1)"""

_KEYED_POLLS = f"""{POLLS},
keyed AS (
    SELECT poll_id, flight_date, flight_iata, flight_status,
           {sql.parse_timestamp("dep_scheduled")} AS dep_scheduled,
           {sql.parse_timestamp("dep_actual")} AS dep_actual
    FROM polls WHERE {_COMPLETE})"""

_OBJECTS = """objects AS (
    SELECT *, ltrim(substr(name, length('feeds/flights') + 1), '/') AS blob_name
    FROM bucket_objects WHERE starts_with(name, 'feeds/flights') AND NOT ends_with(name, '/'))"""

_JSON_FLAT = ", ".join(
    f"record ->> '$.{path}' AS {name}" for name, path in RAW_PATHS.items()
)

RAW_RECORDS = f"""parsed AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS body
    FROM bucket_objects WHERE NOT ends_with(name, '/')),
listed AS (
    SELECT *, CASE json_type(body) WHEN 'OBJECT' THEN [body]
                                   WHEN 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM parsed),
files AS (
    SELECT *, CASE WHEN NOT ends_with(name, '.json') THEN 'ignored'
                   WHEN content IS NULL THEN 'unavailable'
                   WHEN len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
                       THEN lower(json_type(body))
                   ELSE 'malformed' END AS state
    FROM listed),
records AS (
    SELECT name AS file_name, http_status, unnest(items) AS record,
           generate_subscripts(items, 1) AS place
    FROM files WHERE state IN ('object', 'array')),
flat AS (SELECT file_name, http_status, place, {_JSON_FLAT} FROM records)"""


def _cleaning_sql(condition: str) -> str:
    return f"""{RAW_RECORDS},
kept AS (
    SELECT * FROM flat WHERE {_COMPLETE} AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY flight_date, flight_iata, {sql.parse_timestamp("dep_scheduled")}
        ORDER BY {sql.parse_timestamp("dep_actual")} DESC NULLS LAST, file_name DESC, place DESC) = 1),
silver AS (SELECT {_STANDARD} FROM kept)"""


SOURCE_INVENTORY = f"""
WITH {_OBJECTS}
SELECT count(*) AS object_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       total_bytes / 1048576 AS total_mb
FROM objects"""

LAND_SOURCE_OBJECTS = f"""
WITH {_OBJECTS},
parts AS (
    SELECT path, unnest(pieces) AS part, generate_subscripts(pieces, 1) AS depth, pieces
    FROM (SELECT path, string_split(path, '/') AS pieces
          FROM (SELECT blob_name AS path FROM objects UNION SELECT name FROM landed_blobs))),
folders AS (
    SELECT path, array_to_string(pieces[:depth], '/') AS folder
    FROM parts WHERE depth < len(pieces)),
unwritable AS (
    SELECT path FROM parts WHERE part IN ('', '.', '..') OR strlen(part) > 255 OR chr(0) IN part
    UNION SELECT folder FROM folders
    UNION SELECT path FROM folders JOIN landed_blobs ON folder = name),
judged AS (
    SELECT *, CASE WHEN blob_name IN (SELECT name FROM landed_blobs) THEN 'skip-exists'
                   WHEN http_status = 404 THEN 'missing'
                   WHEN http_status IS DISTINCT FROM 200 OR content IS NULL
                        OR blob_name IN (FROM unwritable) THEN 'error' END AS obstacle
    FROM objects)
SELECT name, blob_name, status, CASE WHEN status = 'ok' THEN bytes ELSE 0 END AS copied_bytes
FROM (SELECT name, blob_name, strlen(content) AS bytes,
             coalesce(obstacle, CASE WHEN name = min(name) OVER (PARTITION BY blob_name, obstacle)
                                     THEN 'ok' ELSE 'skip-exists' END) AS status
      FROM judged)"""

LANDING_AUDIT = f"""
WITH {_OBJECTS}
SELECT o.name, coalesce(o.blob_name, l.name) AS blob_name,
       CASE WHEN o.name IS NOT NULL THEN coalesce(o.size_bytes, 0) END AS source_bytes,
       l.size_bytes AS landed_bytes,
       CASE WHEN l.name IS NULL THEN 'not_landed' WHEN o.name IS NULL THEN 'extra'
            WHEN source_bytes = landed_bytes THEN 'complete' ELSE 'size_differs' END AS state
FROM objects o FULL JOIN landed_blobs l ON o.blob_name = l.name"""

BRONZE_JSON_SCAN = f"WITH {RAW_RECORDS} SELECT file_name, {_SILVER} FROM flat"

BRONZE_FILE_AUDIT = f"""
WITH {RAW_RECORDS}
SELECT name, state, count(file_name) AS record_count,
       count(*) FILTER ({_COMPLETE}) AS usable_records
FROM files LEFT JOIN flat ON name = file_name GROUP BY ALL"""

_DECLARED = sorted(
    {"poll_id", "polled_at", *RAW_RECORD_SCHEMA.names, *RAW_PATHS.values()}
)

BRONZE_FIELD_CENSUS = f"""
WITH {RAW_RECORDS},
outer_fields AS (
    SELECT file_name, place, f.key AS path, f.value, f.type FROM records, json_each(record) f
    QUALIFY row_number() OVER (PARTITION BY file_name, place, f.key ORDER BY f.id DESC) = 1),
inner_fields AS (
    SELECT file_name, place, o.path || '.' || f.key AS path, f.type
    FROM (FROM outer_fields WHERE type = 'OBJECT') o, json_each(o.value) f
    QUALIFY row_number() OVER (PARTITION BY file_name, place, o.path, f.key
                               ORDER BY f.id DESC) = 1),
fields AS (SELECT * EXCLUDE (value) FROM outer_fields UNION ALL FROM inner_fields)
SELECT path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(DISTINCT (file_name, place)) AS records, count(DISTINCT file_name) AS files,
       path IN {tuple(_DECLARED)} AS is_declared
FROM fields GROUP BY 1, 2"""

BRONZE_TO_SILVER = f"WITH {_cleaning_sql('true')} FROM silver"

SOURCE_TO_WAREHOUSE_RUN = f"""
WITH {_cleaning_sql("http_status = 200 AND starts_with(file_name, 'feeds/flights')")}
SELECT upper(dep_iata) AS airport, strftime(flight_date, '%Y-%m') AS year_month,
       count(*) AS total_departures,
       count(*) FILTER (lower(flight_status) = 'cancelled') AS cancelled_flights,
       avg(dep_delay) AS average_departure_delay
FROM silver WHERE upper(dep_iata) IN {sql.HOME_AIRPORT_CODES} AND flight_date IS NOT NULL GROUP BY ALL"""

SCHEDULED_WAREHOUSE_UPDATE = f"""
WITH {RAW_RECORDS},
runs(run, moment) AS (VALUES (1, TIMESTAMPTZ '2026-04-01 00:00:00Z'),
                             (2, TIMESTAMPTZ '2026-06-25 00:00:00Z'), (3, NULL)),
winners AS (
    SELECT run, flight_date, flight_iata, {sql.parse_timestamp("dep_scheduled")} AS slot, flight_status,
           place || ' ' || file_name AS origin
    FROM flat JOIN bucket_objects o ON file_name = o.name
    JOIN runs ON coalesce(updated_at < moment, true)
    WHERE {_COMPLETE} AND o.http_status = 200 AND starts_with(file_name, 'feeds/flights')
    QUALIFY row_number() OVER (
        PARTITION BY run, flight_date, flight_iata, slot
        ORDER BY {sql.parse_timestamp("dep_actual")} DESC NULLS LAST, file_name DESC, place DESC) = 1)
SELECT run, {sql.parse_date("flight_date")} AS full_date, count(*) AS flights,
       count(*) FILTER (earlier IS NULL) AS inserted,
       count(*) FILTER (earlier <> origin) AS replaced,
       count(*) FILTER ({sql.is_cancelled("flight_status")}) AS cancelled_flights
FROM (SELECT *, lag(origin) OVER (
          PARTITION BY flight_date, flight_iata, slot ORDER BY run) AS earlier
      FROM winners)
GROUP BY 1, 2"""


def _flight_code_sql(value: str) -> str:
    return f"upper(nullif({sql.clean_text(value)}, ''))"


CODESHARE_FLIGHTS = f"""
WITH RECURSIVE sightings AS (
    SELECT *, dense_rank() OVER (ORDER BY flight_date, dep_iata, dep_scheduled) AS slot
    FROM (SELECT poll_id, {sql.parse_date("flight_date")} AS flight_date,
                 {_flight_code_sql("departure.iata")} AS dep_iata,
                 {sql.parse_timestamp("departure.scheduled")} AS dep_scheduled,
                 {_flight_code_sql("arrival.iata")} AS arr_iata,
                 {_flight_code_sql("flight.iata")} AS flight_iata,
                 {_flight_code_sql("operated_by.flight_iata")} AS named
          FROM (FROM flight_polls UNION ALL BY NAME FROM codeshare_polls))
    WHERE {_COMPLETE}),
polled AS (
    SELECT slot, flight_iata AS code,
           arg_max(named, poll_id) FILTER (named <> flight_iata) AS target
    FROM sightings GROUP BY 1, 2),
links AS (
    SELECT slot, code, target FROM polled WHERE target IS NOT NULL
    UNION SELECT slot, target, code FROM polled WHERE target IS NOT NULL),
reach(slot, code, other) AS (
    SELECT slot, code, code FROM (SELECT slot, code FROM polled UNION SELECT slot, code FROM links)
    UNION SELECT r.slot, r.code, target
    FROM reach r JOIN links l ON r.slot = l.slot AND other = l.code),
movements AS (
    SELECT slot, coalesce(min(code) FILTER (target IS NULL), min(code)) AS operating_flight,
           count(p.code) = count(*) AS operator_polled,
           string_agg(code, ',' ORDER BY code) AS flight_codes, count(*) AS code_count
    FROM (SELECT slot, code, min(other) AS smallest FROM reach GROUP BY 1, 2)
    LEFT JOIN polled p USING (slot, code) GROUP BY slot, smallest)
SELECT * EXCLUDE (slot)
FROM (SELECT DISTINCT slot, flight_date, dep_iata, dep_scheduled FROM sightings)
JOIN movements USING (slot)"""

STANDARDIZE_POLLS = f"""
WITH {POLLS}
SELECT poll_id, {_STANDARD}, {sql.parse_minutes("polls.dep_delay")} AS dep_delay_observed,
       {sql.parse_minutes("polls.arr_delay")} AS arr_delay_observed
FROM polls"""


def _matching_column_names_sql(predicate: str) -> str:
    required_cols = ("flight_date", "flight_iata", "dep_iata", "arr_iata")
    cases = (
        f"CASE WHEN {sql.strip(name)} {predicate} THEN '{name}' END"
        for name in required_cols
    )
    return f"concat_ws(',', {', '.join(cases)})"


REJECTED_POLLS = f"""
WITH {POLLS},
findings AS (
    SELECT poll_id, {_matching_column_names_sql("IS NULL")} AS missing_fields,
           {_matching_column_names_sql("IN ('', 'None', 'nan')")} AS blank_fields
    FROM polls)
SELECT *, missing_fields <> '' AS is_dropped, count(*) AS deliveries
FROM findings WHERE missing_fields <> '' OR blank_fields <> '' GROUP BY ALL"""

DEDUPE_FLIGHTS = f"""
WITH {_KEYED_POLLS}
SELECT flight_date, flight_iata, dep_scheduled, poll_id, flight_status, dep_actual,
       count(*) OVER flight AS polls
FROM keyed WINDOW flight AS (PARTITION BY flight_date, flight_iata, dep_scheduled)
QUALIFY row_number() OVER (flight ORDER BY dep_actual DESC NULLS LAST, poll_id DESC) = 1"""

DEDUPE_FLIGHTS_LITERAL = f"""
WITH {POLLS}
SELECT flight_date, flight_iata, dep_scheduled, poll_id, flight_status, dep_actual,
       dep_actual IS NULL AND count(dep_actual) OVER flight > 0 AS lost_actual
FROM polls WHERE {_COMPLETE}
WINDOW flight AS (PARTITION BY flight_date, flight_iata, dep_scheduled)
QUALIFY row_number() OVER (flight ORDER BY dep_actual DESC NULLS FIRST, poll_id DESC) = 1"""

CLEANING_STEP_COUNTS = f"""
WITH {_KEYED_POLLS},
sizes AS (
    SELECT (SELECT count(*) FROM polls) AS loaded, (SELECT count(*) FROM keyed) AS complete,
           (SELECT count(*)
            FROM (SELECT DISTINCT flight_date, flight_iata, dep_scheduled FROM keyed)) AS kept)
SELECT loaded, loaded - complete AS dropped, complete - kept AS duplicates_removed, kept
FROM sizes"""

POLL_STATUS_TRANSITIONS = f"""
WITH {_KEYED_POLLS},
steps AS (
    SELECT *, coalesce(lower({sql.strip("flight_status")}), 'unknown') AS to_status,
           lag(to_status) OVER (PARTITION BY flight_date, flight_iata, dep_scheduled
                                ORDER BY poll_id) AS from_status
    FROM (SELECT DISTINCT * FROM keyed))
SELECT from_status, to_status, count(*) AS steps,
       count(DISTINCT (flight_date, flight_iata, dep_scheduled)) AS flights
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL"""

SILVER_CSV_ROUND_TRIP = "SELECT * FROM flights_cleaned"

_SAME_FLIGHT = (
    "s.flight_date = p.flight_date AND s.flight_iata = p.flight_iata"
    " AND s.dep_scheduled IS NOT DISTINCT FROM p.dep_scheduled"
)

SILVER_UPSERT = f"""
WITH {BEST_POLLS},
changes AS (
    SELECT * EXCLUDE (poll_id),
           CASE WHEN EXISTS (FROM flights_cleaned s WHERE {_SAME_FLIGHT})
                THEN 'updated' ELSE 'inserted' END AS action
    FROM best p
    WHERE NOT EXISTS (FROM flights_cleaned s WHERE {_SAME_FLIGHT}
                      AND s.dep_actual > coalesce(p.dep_actual, '-infinity')))
FROM changes
UNION ALL
SELECT *, 'kept' FROM flights_cleaned s WHERE NOT EXISTS (FROM changes p WHERE {_SAME_FLIGHT})"""

DIM_DATE = """
SELECT row_number() OVER (ORDER BY day_flown NULLS LAST) AS date_id, day_flown AS full_date,
       year(day_flown)::INT AS year, month(day_flown)::INT AS month,
       monthname(day_flown) AS month_name, (isodow(day_flown) - 1)::INT AS day_of_week,
       day(day_flown)::INT AS day, coalesce(isodow(day_flown) > 5, false) AS is_weekend
FROM (SELECT DISTINCT flight_date AS day_flown FROM flights_cleaned)"""

_MENTIONS = """mentions AS (
    SELECT 1 AS role, dep_iata AS iata, dep_icao AS icao, dep_airport AS airport_name, dep_actual
    FROM flights_cleaned
    UNION ALL SELECT 2, arr_iata, arr_icao, arr_airport, dep_actual FROM flights_cleaned)"""

# Where the order of new ids is unspecified, the queries select every column except those ids.
AIRLINE_MEMBERS = """
SELECT airline_name, airline_iata AS iata, airline_icao AS icao FROM flights_cleaned
QUALIFY row_number() OVER (PARTITION BY airline_iata, airline_icao
                           ORDER BY dep_actual NULLS LAST, airline_name NULLS LAST) = 1"""

AIRCRAFT_MEMBERS = """
SELECT DISTINCT aircraft_registration AS registration, aircraft_iata AS iata_type,
       NULL::VARCHAR AS icao_type, NULL::VARCHAR AS icao24
FROM flights_cleaned"""

AIRPORT_MEMBERS = f"""
WITH {_MENTIONS}
SELECT iata, icao, airport_name, NULL::VARCHAR AS city, NULL::VARCHAR AS timezone_airport,
       NULL::VARCHAR AS country
FROM mentions
QUALIFY row_number() OVER (PARTITION BY iata, icao
                           ORDER BY role, dep_actual NULLS LAST, airport_name NULLS LAST) = 1"""

STORED_MEMBER_IDS = f"""
WITH {_MENTIONS},
seen (dimension, key_1, key_2) AS (
    SELECT 'airline', airline_iata, airline_icao FROM flights_cleaned
    UNION SELECT 'aircraft', aircraft_registration, aircraft_iata FROM flights_cleaned
    UNION SELECT 'airport', iata, icao FROM mentions),
held (dimension, key_1, key_2, id) AS (
    SELECT 'airline', iata, icao, airline_id FROM gold_airlines
    UNION ALL SELECT 'aircraft', registration, iata_type, aircraft_id FROM gold_aircraft
    UNION ALL SELECT 'airport', iata, icao, airport_id FROM gold_airports)
SELECT seen.*, min(id) AS stored_id, min(id) IS NULL AS is_new
FROM seen LEFT JOIN held ON seen.dimension = held.dimension
     AND seen.key_1 IS NOT DISTINCT FROM held.key_1 AND seen.key_2 IS NOT DISTINCT FROM held.key_2
GROUP BY ALL"""

FACT_CONTENTS = f"""
SELECT flight_date AS full_date, airline_iata, airline_icao, aircraft_registration, aircraft_iata,
       dep_iata, dep_icao, arr_iata, arr_icao,
       {", ".join(f"{source} AS {name}" for name, source in FACT_SOURCE_COLUMNS.items())}
FROM flights_cleaned"""

_ENTRIES = f"""{_MENTIONS},
airlines AS (SELECT DISTINCT airline_name, airline_iata, airline_icao FROM flights_cleaned
             WHERE airline_name IS NOT NULL),
aircraft AS (SELECT DISTINCT aircraft_registration, aircraft_iata FROM flights_cleaned
             WHERE aircraft_registration IS NOT NULL),
airports AS (SELECT DISTINCT airport_name, iata, icao FROM mentions WHERE iata IS NOT NULL),
fact AS (
    SELECT f.flight_date, l.*, c.*, d.airport_name AS dep_airport, d.iata AS dep_iata,
           d.icao AS dep_icao, a.airport_name AS arr_airport, a.iata AS arr_iata,
           a.icao AS arr_icao, flight_number, flight_status, dep_delay, arr_delay,
           dep_scheduled, dep_actual, arr_scheduled, arr_actual
    FROM flights_cleaned f
    LEFT JOIN airlines l ON f.airline_name = l.airline_name
    LEFT JOIN aircraft c ON f.aircraft_registration = c.aircraft_registration
    LEFT JOIN airports d ON f.dep_iata = d.iata
    LEFT JOIN airports a ON f.arr_iata = a.iata)"""

NAME_KEYED_FACT_CONTENTS = f"WITH {_ENTRIES} FROM fact"

FANOUT_REPORT = f"""
WITH {_ENTRIES},
uses (lookup, dimension, lookup_key) AS (
    SELECT 'airline', 'airline', airline_name FROM flights_cleaned
    UNION ALL SELECT 'aircraft', 'aircraft', aircraft_registration FROM flights_cleaned
    UNION ALL SELECT 'departure_airport', 'airport', dep_iata FROM flights_cleaned
    UNION ALL SELECT 'arrival_airport', 'airport', arr_iata FROM flights_cleaned),
sizes (dimension, lookup_key, entries) AS (
    SELECT 'airline', airline_name, count(*) FROM airlines GROUP BY ALL
    UNION ALL SELECT 'aircraft', aircraft_registration, count(*) FROM aircraft GROUP BY ALL
    UNION ALL SELECT 'airport', iata, count(*) FROM airports GROUP BY ALL)
SELECT lookup, lookup_key, entries, count(*) AS flights, count(*) * (entries - 1) AS extra_rows
FROM uses JOIN sizes USING (dimension, lookup_key) WHERE entries > 1
GROUP BY lookup, lookup_key, entries"""

GOLD_LAYER_WITH_MARTS = f"""
WITH {_ENTRIES},
leaving AS (FROM flights_cleaned WHERE dep_iata IN {sql.HOME_AIRPORT_CODES})
SELECT 'dim_date' AS table_name, count(DISTINCT flight_date) AS row_count,
       NULL::BIGINT AS total_departures
FROM flights_cleaned
UNION ALL SELECT 'dim_airport', count(*), NULL FROM airports
UNION ALL SELECT 'dim_airline', count(*), NULL FROM airlines
UNION ALL SELECT 'dim_aircraft', count(*), NULL FROM aircraft
UNION ALL SELECT 'fact_flights', count(*), NULL FROM fact
UNION ALL SELECT 'kpi_by_airport', count(DISTINCT dep_iata), count(*) FROM leaving
UNION ALL SELECT 'kpi_by_airline', count(DISTINCT airline_name), count(airline_name) FROM leaving
UNION ALL SELECT 'flights_by_month', count(DISTINCT strftime(flight_date, '%Y-%m')),
                 count(flight_date) FROM leaving
UNION ALL SELECT 'flights_by_season_day',
                 count(DISTINCT {sql.season("flight_date")} || dayname(flight_date)),
                 count(flight_date) FROM leaving"""

STAR_DENORMALIZE = """
SELECT f.* EXCLUDE (date_id, airline_id, departure_airport_id, arrival_airport_id),
       d.iata AS dep_iata, d.icao AS dep_icao, d.airport_name AS dep_airport_name,
       a.iata AS arr_iata, a.icao AS arr_icao, a.airport_name AS arr_airport_name,
       l.airline_name, l.iata AS airline_iata, l.icao AS airline_icao, t.* EXCLUDE (date_id)
FROM gold_flights f
LEFT JOIN gold_airports d ON f.departure_airport_id = d.airport_id
LEFT JOIN gold_airports a ON f.arrival_airport_id = a.airport_id
LEFT JOIN gold_airlines l ON f.airline_id = l.airline_id
LEFT JOIN gold_dates t ON f.date_id = t.date_id"""

DIRECTORY = f"""directory AS (
    SELECT *, {sql.normalize_code("iata_code")} AS code FROM airport_directory WHERE code <> ''
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY code))"""

DIM_AIRPORT_ENRICHED = f"""
WITH {DIRECTORY}
SELECT airport_id, iata, icao, a.airport_name, coalesce(a.city, d.city) AS city,
       coalesce(timezone_airport, timezone) AS timezone_airport,
       coalesce(a.country, d.country) AS country, latitude, longitude,
       entry_id IS NOT NULL AS is_matched
FROM gold_airports a LEFT JOIN directory d ON {sql.normalize_code("iata")} = code"""

DIM_AIRCRAFT_ENRICHED = f"""
WITH registry AS (
    SELECT *, {sql.normalize_code("registration")} AS code FROM aircraft_registry WHERE code <> ''
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY code))
SELECT aircraft_id, a.registration, coalesce(a.iata_type, r.iata_type) AS iata_type,
       coalesce(a.icao_type, r.icao_type) AS icao_type, coalesce(a.icao24, r.icao24) AS icao24,
       entry_id IS NOT NULL AS is_matched
FROM gold_aircraft a LEFT JOIN registry r ON {sql.normalize_code("a.registration")} = code"""

WAREHOUSE_PUBLISH = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count,
       count(DISTINCT #1) AS distinct_ids,
       (SELECT count(*) FROM (SELECT COLUMNS(*) IS NULL FROM {table})
        UNPIVOT (is_null FOR name IN (COLUMNS(*))) WHERE is_null) AS null_cells
FROM {table}"""
    for table in (
        "gold_flights",
        "gold_dates",
        "gold_airlines",
        "gold_aircraft",
        "gold_airports",
    )
)

WAREHOUSE_REFRESH = f"""
WITH facts AS (
    SELECT flight_date AS full_date, dep_iata, true AS is_loaded, flight_status, dep_delay
    FROM flights_cleaned WHERE flight_date IS NOT NULL
    UNION ALL
    SELECT full_date, iata, false, flight_status, departure_delay_min
    FROM gold_flights LEFT JOIN gold_dates USING (date_id)
    LEFT JOIN gold_airports ON departure_airport_id = airport_id
    WHERE NOT EXISTS (FROM flights_cleaned WHERE flight_date = full_date))
SELECT full_date, dep_iata, count(*) AS flights, count(*) FILTER (is_loaded) AS loaded_flights,
       count(*) FILTER ({sql.is_cancelled("flight_status")}) AS cancelled_flights,
       sum(dep_delay)::BIGINT AS delay_minutes
FROM facts GROUP BY ALL"""


def _repaired_id_sql(link: ForeignKey) -> str:
    """Return the SQL expression for a fact row's foreign key after the repair."""
    table = link.dimension.aliases[0]
    id_col = link.dimension.id
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in link.dimension.key
    )
    has_key = " OR ".join(f"a.{key} IS NOT NULL" for key in link.dimension.key)
    is_unknown_member = " AND ".join(
        f"{name} IS NULL" for name in link.dimension.schema.names[1:]
    )
    return f"""coalesce(
    (SELECT min(b.{id_col}) FROM {table} a JOIN {table} b ON {join_condition}
     WHERE a.{id_col} = f.{link.column} AND ({has_key})),
    (SELECT min({id_col}) FROM {table} WHERE {is_unknown_member}),
    (SELECT coalesce(max({id_col}), 0) + 1 FROM {table})) AS {link.column}"""


# The repaired fact rows with their original flight ids.
RELINKED_FACTS = f"""
SELECT * REPLACE ({", ".join(map(_repaired_id_sql, FOREIGN_KEYS))})
FROM (SELECT DISTINCT * FROM gold_flights) f"""
