"""DuckDB reference queries that give the tests the expected results of the data quality checks."""

from airside.functions import duckdb_sql as sql
from airside.functions.duckdb_sql import DEPARTURES_CTE, HOME_AIRPORTS_CTE, MONTHS_CTE
from airside.model import (
    FACT_SOURCE_COLUMNS,
    FOREIGN_KEYS,
    SILVER_SCHEMA,
    STAR_TABLES,
    TEXT,
)
from airside.plans.duckdb_sql import FACT_CONTENTS, POLLS

_UNION = "\nUNION ALL "

_KEYS = (
    ("gold_flights", "primary", "flight_id"),
    ("gold_dates", "primary", "date_id"),
    ("gold_airlines", "primary", "airline_id"),
    ("gold_aircraft", "primary", "aircraft_id"),
    ("gold_airports", "primary", "airport_id"),
    ("gold_dates", "natural", "full_date"),
    ("gold_airlines", "natural", "iata, icao"),
    ("gold_aircraft", "natural", "registration, iata_type"),
    ("gold_airports", "natural", "iata, icao"),
)

PRIMARY_KEY_CHECK = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{key_kind}' AS key_kind,
       (SELECT count(*) FROM {table}) AS row_count, count(*) FILTER (copies > 1) AS repeated_keys,
       (SELECT count(*) FROM {table}) - count(*) AS surplus_rows,
       count(*) FILTER (copies > 1) = 0 AS passed
FROM (SELECT count(*) AS copies FROM {table} GROUP BY {key_cols})"""
    for table, key_kind, key_cols in _KEYS
)

FOREIGN_KEY_CHECK = _UNION.join(
    f"""SELECT '{fk.column}' AS column_name, count(*) FILTER (id IS NULL) AS null_rows,
       count(id) AS dangling_rows, count(DISTINCT id) AS dangling_ids,
       (SELECT count(*) FROM {fk.dimension.aliases[0]} d
        ANTI JOIN gold_flights f ON f.{fk.column} = d.{fk.dimension.id}) AS unused_members,
       count(*) = 0 AS passed
FROM (SELECT f.{fk.column} AS id FROM gold_flights f
      ANTI JOIN {fk.dimension.aliases[0]} d ON f.{fk.column} = d.{fk.dimension.id})"""
    for fk in FOREIGN_KEYS
)

_MANDATORY = [(table.aliases[0], table.id) for table in STAR_TABLES]
_MANDATORY += [("gold_flights", fk.column) for fk in FOREIGN_KEYS]

MODEL_COLUMN_CHECK = _UNION.join(
    [f"""SELECT '{table}' AS table_name, '{column}' AS column_name, 'mandatory' AS rule,
       NULL::INT AS max_length, NULL::INT AS longest, count(*) - count({column}) AS violations,
       count(*) = count({column}) AS passed
FROM {table}""" for table, column in _MANDATORY]
    + [
        f"""SELECT '{table.aliases[0]}', '{column}', 'length', {limit}, max(length({column}))::INT,
       count(*) FILTER (length({column}) > {limit}), coalesce(max(length({column})), 0) <= {limit}
FROM {table.aliases[0]}"""
        for table in STAR_TABLES
        for column, limit in table.max_lengths.items()
    ]
)

CODE_CONSISTENCY = f"""
WITH mentions (entity, spelling, icao, name) AS (
    SELECT 'airline', airline_iata, airline_icao, airline_name FROM flights_cleaned
    UNION ALL SELECT 'airport', dep_iata, dep_icao, dep_airport FROM flights_cleaned
    UNION ALL SELECT 'airport', arr_iata, arr_icao, arr_airport FROM flights_cleaned),
codes AS (
    SELECT entity, {sql.normalize_code("spelling")} AS iata, count(*) AS mentions,
           count(DISTINCT spelling) AS spellings, count(DISTINCT icao) AS icao_codes,
           count(DISTINCT name) AS names
    FROM mentions WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT *, regexp_full_match(iata, '[A-Z0-9]{{2,3}}') AS well_formed,
       well_formed AND spellings = 1 AND icao_codes <= 1 AND names <= 1 AS is_consistent
FROM codes"""

AIRLINE_IDENTITY_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT row_number() OVER (ORDER BY iata, icao) AS id, *
    FROM (SELECT nullif({sql.normalize_code("airline_iata")}, '') AS iata,
                 nullif({sql.normalize_code("airline_icao")}, '') AS icao, count(*) AS flights
          FROM flights_cleaned GROUP BY ALL)
    WHERE coalesce(iata, icao) IS NOT NULL),
reach (origin, reached) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT origin, b.id FROM reach JOIN pairs a ON reached = a.id
    JOIN pairs b ON a.iata = b.iata OR a.icao = b.icao)
SELECT p.iata, p.icao, min(o.iata) AS group_iata, min(o.icao) AS group_icao,
       count(*) AS group_size, p.flights, sum(o.flights)::BIGINT AS group_flights
FROM reach JOIN pairs p ON origin = p.id JOIN pairs o ON reached = o.id
GROUP BY p.iata, p.icao, p.flights"""

DUPLICATE_FLIGHT_KEYS = f"""
SELECT flight_date, {sql.normalize_code("f.flight_iata")} AS flight_iata, dep_scheduled,
       count(*) AS row_count, count(DISTINCT f) AS versions
FROM flights_cleaned f GROUP BY 1, 2, 3 HAVING count(*) > 1"""

_PROFILES = _UNION.join(f"""SELECT '{field.name}' AS column_name, count(*) AS row_count,
       count(*) - count({field.name}) AS null_count,
       count(*) FILTER ({sql.strip(field.name) + " = ''" if field.dataType == TEXT else "false"})
           AS blank_count
FROM flights_cleaned""" for field in SILVER_SCHEMA)

NULL_PROFILE = f"""
SELECT *, {sql.percent("null_count + blank_count", "row_count")} AS missing_pct
FROM ({_PROFILES})"""

MONTH_COVERAGE = f"""
WITH {DEPARTURES_CTE}, {HOME_AIRPORTS_CTE}, {MONTHS_CTE},
days AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE
        AS flight_date
    FROM months),
counts AS (
    SELECT airport, flight_date, count(year_month) AS n
    FROM (FROM home, days) LEFT JOIN departures USING (airport, flight_date) GROUP BY ALL),
strips AS (
    SELECT airport, strftime(flight_date, '%Y-%m') AS year_month, count(*)::INT AS days_in_month,
           (count(*) FILTER (n > 0))::INT AS days_present, sum(n)::BIGINT AS departures,
           string_agg(CASE WHEN n > 0 THEN 'x' ELSE '.' END, '' ORDER BY flight_date) AS marks
    FROM counts GROUP BY ALL)
SELECT airport, year_month, days_in_month, days_present,
       list_max([length(gap) FOR gap IN string_split(marks, 'x')])::INT AS longest_gap_days,
       departures, days_present = days_in_month AS is_complete
FROM strips"""

DELAY_OUTLIERS = """
WITH arrived AS (FROM flights_cleaned WHERE arr_actual IS NOT NULL),
fences AS (
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont(arr_delay::DOUBLE, 0.25) AS q1,
                 quantile_cont(arr_delay::DOUBLE, 0.75) AS q3 FROM arrived))
SELECT flight_date, flight_iata, dep_scheduled, arr_delay,
       CASE WHEN arr_delay < lower_fence THEN 'low' ELSE 'high' END AS side, fences.*
FROM arrived JOIN fences ON arr_delay NOT BETWEEN lower_fence AND upper_fence"""

ARRIVAL_DELAY_REPAIR = """
SELECT flight_date, flight_iata, dep_scheduled, arr_delay,
       trunc((epoch_us(arr_actual) - epoch_us(arr_scheduled)) / 60000000)::BIGINT AS computed_delay,
       CASE WHEN abs(computed_delay - arr_delay) > 60 THEN computed_delay ELSE arr_delay END
           AS repaired_delay,
       repaired_delay <> arr_delay AS is_repaired
FROM flights_cleaned"""

ARRIVAL_DELAY_CLIPPING = f"""
WITH RECURSIVE arrived AS (
    SELECT {sql.airline_label("airline_name")} AS airline, arr_delay::HUGEINT AS delay
    FROM flights_cleaned WHERE arr_actual IS NOT NULL),
passes (airline, pass, low, high, n, total, squares) AS (
    SELECT airline, 0, min(delay), max(delay), count(*), sum(delay), sum(delay * delay)
    FROM arrived GROUP BY airline
    UNION ALL
    SELECT airline, pass + 1, min(delay), max(delay), count(*), sum(delay), sum(delay * delay)
    FROM passes JOIN arrived USING (airline)
    WHERE delay BETWEEN low AND high
      AND (n * delay - total) * (n * delay - total) <= 9 * (n * squares - total * total)
    GROUP BY airline, pass, n HAVING count(*) < n)
SELECT airline, max(n) AS flights, arg_min(total / n, pass) AS raw_mean, min(n) AS kept,
       arg_max(total / n, pass) AS clipped_mean, max(low)::INT AS min_kept,
       min(high)::INT AS max_kept, max(pass) AS rounds
FROM passes GROUP BY airline"""

KPI_RECONCILE = _UNION.join(
    f"""SELECT '{mart}' AS mart, count(*) FILTER (dep_iata IN {sql.HOME_AIRPORT_CODES}) AS source_rows,
       count(*) FILTER (dep_iata IN {sql.HOME_AIRPORT_CODES} AND {required_col} IS NULL) AS excluded_rows,
       count({required_col}) FILTER (dep_iata IN {sql.HOME_AIRPORT_CODES}) AS mart_total,
       count(*) FILTER (dep_iata NOT IN {sql.HOME_AIRPORT_CODES} AND {sql.normalize_code("dep_iata")} IN {sql.HOME_AIRPORT_CODES})
           AS variant_rows,
       true AS is_match
FROM flights_cleaned"""
    for mart, required_col in (
        ("kpi_by_airport", "dep_iata"),
        ("kpi_by_airline", "airline_name"),
        ("flights_by_month", "flight_date"),
        ("flights_by_season_day", "flight_date"),
    )
)

STAR_RECONCILE = f"""
WITH silver AS ({FACT_CONTENTS}),
star AS (
    SELECT full_date, l.iata AS l1, l.icao AS l2, registration, iata_type, d.iata AS d1,
           d.icao AS d2, a.iata AS a1, a.icao AS a2, {", ".join(FACT_SOURCE_COLUMNS)}
    FROM gold_flights LEFT JOIN gold_dates USING (date_id)
    LEFT JOIN gold_airlines l USING (airline_id) LEFT JOIN gold_aircraft USING (aircraft_id)
    LEFT JOIN gold_airports d ON departure_airport_id = d.airport_id
    LEFT JOIN gold_airports a ON arrival_airport_id = a.airport_id),
sides AS (SELECT true AS is_silver, * FROM silver UNION ALL SELECT false, * FROM star),
versions AS (
    SELECT * EXCLUDE (is_silver), count(*) FILTER (is_silver) AS in_silver,
           count(*) FILTER (NOT is_silver) AS in_star
    FROM sides GROUP BY ALL)
SELECT full_date AS flight_date, sum(in_silver)::BIGINT AS silver_flights,
       sum(in_star)::BIGINT AS star_flights,
       CASE WHEN star_flights = 0 THEN 'not_loaded' WHEN silver_flights = 0 THEN 'not_in_silver'
            WHEN bool_and(in_silver = in_star) THEN 'matches' ELSE 'differs' END AS state
FROM versions GROUP BY 1"""

POLL_SETTLING_DAYS = f"""
WITH {POLLS},
flights AS (
    SELECT (max(polled_at)::DATE - {sql.parse_date("flight_date")})::INT AS days_after_flight
    FROM polls WHERE flight_iata || dep_iata || arr_iata IS NOT NULL
    GROUP BY flight_date, flight_iata, {sql.parse_timestamp("dep_scheduled")})
SELECT DISTINCT days_after_flight, count(*) OVER (PARTITION BY days_after_flight) AS flights,
       100 * cume_dist() OVER (ORDER BY days_after_flight) AS settled_pct
FROM flights WHERE days_after_flight IS NOT NULL"""
