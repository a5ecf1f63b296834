"""DuckDB batch equivalents of the incremental jobs, used as reference queries in tests."""

from airside.functions import duckdb_sql as sql
from airside.plans.duckdb_sql import BEST_POLLS, POLLS, RAW_RECORDS

STREAM_BRONZE_INGEST = f"""
WITH {RAW_RECORDS}
SELECT file_name, flight_date, flight_status, flight_iata, dep_iata, arr_iata, dep_scheduled,
       dep_actual
FROM flat"""

STREAM_SILVER_UPSERT = f"WITH {BEST_POLLS} FROM best"

STREAM_GOLD_REFRESH = f"""
WITH {BEST_POLLS}
SELECT upper(dep_iata) AS airport, strftime(flight_date, '%Y-%m') AS year_month,
       count(*) AS total_departures,
       count(*) FILTER (lower(flight_status) = 'cancelled') AS cancelled_flights,
       100 * cancelled_flights / total_departures AS cancellation_rate,
       avg(dep_delay) AS average_departure_delay
FROM best WHERE upper(dep_iata) IN {sql.HOME_AIRPORT_CODES} GROUP BY 1, 2"""

STREAM_DEPARTURE_WINDOWS = f"""
WITH leaving AS (
    SELECT *, {sql.normalize_code("dep_iata")} AS airport, floor(epoch(dep_scheduled) / 3600) AS hour
    FROM flights_cleaned WHERE dep_scheduled IS NOT NULL)
SELECT airport, to_timestamp(hour * 3600) AS window_start,
       to_timestamp((hour + 1) * 3600) AS window_end, count(*) AS departures,
       count(*) FILTER ({sql.is_cancelled("flight_status")}) AS cancelled, avg(dep_delay) AS avg_delay
FROM leaving WHERE airport IN {sql.HOME_AIRPORT_CODES} GROUP BY airport, hour"""

STREAM_SLIDING_ACTIVITY = f"""
WITH {POLLS},
flights AS (
    SELECT DISTINCT {sql.normalize_code("dep_iata")} AS airport, {sql.normalize_code("flight_iata")} AS code,
           {sql.parse_timestamp("dep_scheduled")} AS scheduled
    FROM polls),
windows AS (
    SELECT airport, floor(epoch(scheduled) / 3600) - unnest(range(6)) AS hour
    FROM flights WHERE airport IN {sql.HOME_AIRPORT_CODES} AND code <> '' AND scheduled IS NOT NULL)
SELECT airport, to_timestamp(hour * 3600) AS window_start,
       to_timestamp((hour + 6) * 3600) AS window_end, count(*) AS flights
FROM windows GROUP BY airport, hour"""

STREAM_CANCELLATION_TRACKING = f"""
WITH {POLLS},
sightings AS (
    SELECT poll_id, polled_at, {sql.strip("flight_date")} AS flight_date,
           {sql.strip("flight_iata")} AS flight_iata,
           {sql.parse_timestamp("dep_scheduled")} AS dep_scheduled,
           lower({sql.strip("flight_status")}) AS status,
           {sql.strip("airline_name")} AS airline_name
    FROM polls)
SELECT flight_date, flight_iata, dep_scheduled,
       min(polled_at) FILTER (status = 'cancelled') OVER flight AS first_cancelled_at,
       status AS latest_status, airline_name,
       status IS NOT DISTINCT FROM 'cancelled' AS still_cancelled
FROM sightings WHERE flight_date <> '' AND flight_iata <> ''
WINDOW flight AS (PARTITION BY flight_date, flight_iata, dep_scheduled)
QUALIFY row_number() OVER (flight ORDER BY poll_id DESC) = 1 AND first_cancelled_at IS NOT NULL"""
