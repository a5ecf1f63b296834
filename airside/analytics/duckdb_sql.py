"""DuckDB reference queries that produce the expected results for the analytics tests."""

from airside.functions import duckdb_sql as sql
from airside.functions.duckdb_sql import (
    DEPARTURES_CTE,
    HOME_AIRPORTS_CTE,
    MONTHS_CTE,
    percent,
)
from airside.model import STAR_TABLES
from airside.plans.duckdb_sql import DIRECTORY

_CANCELLED = "count(*) FILTER (is_cancelled)"
_RATE = percent(_CANCELLED, "count(*)")
_SEASON = sql.season("flight_date")
_WEEKDAYS = (
    "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"
)

_STAR_DEPARTURES = f"""departures AS (
    SELECT full_date AS flight_date, strftime(full_date, '%Y-%m') AS year_month,
           {sql.normalize_code("p.iata")} AS airport, {sql.airline_label("airline_name")} AS airline,
           {sql.is_cancelled("flight_status")} AS is_cancelled, departure_delay_min AS dep_delay,
           aircraft_id
    FROM gold_flights JOIN gold_dates USING (date_id)
    JOIN gold_airports p ON departure_airport_id = airport_id
    LEFT JOIN gold_airlines USING (airline_id)
    WHERE full_date IS NOT NULL AND {sql.normalize_code("p.iata")} IN {sql.HOME_AIRPORT_CODES})"""

_MOVEMENTS = f"""movements AS (
    SELECT *, {sql.normalize_code("dep_iata")} AS airport, false AS is_arrival FROM flights_cleaned
    UNION ALL SELECT *, {sql.normalize_code("arr_iata")}, true FROM flights_cleaned)"""

_GRAINS = f"""grains AS (
    SELECT *, 'day' AS grain, strftime(flight_date, '%Y-%m-%d') AS period FROM departures
    UNION ALL SELECT *, 'month', year_month FROM departures
    UNION ALL SELECT *, 'season', {_SEASON} FROM departures)"""

ANALYSIS_VIEW = f"""
WITH {DEPARTURES_CTE}
SELECT flight_date, flight_iata, dep_scheduled, airport, airline,
       coalesce(lower({sql.strip("flight_status")}), '') AS status, is_cancelled, year_month,
       dayname(flight_date) AS day_of_week, {_SEASON} AS season, dep_delay AS departure_delay_min
FROM departures"""


def _build_mart_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS total_departures, avg(dep_delay) AS average_departure_delay,
       count(*) FILTER (lower(flight_status) = 'cancelled') AS cancelled_flights,
       cancelled_flights / total_departures * 100 AS cancellation_rate
FROM flights_cleaned WHERE dep_iata IN {sql.HOME_AIRPORT_CODES} AND {key} IS NOT NULL GROUP BY {key}"""


KPI_BY_AIRPORT = _build_mart_sql("dep_iata")
KPI_BY_AIRLINE = _build_mart_sql("airline_name")

FLIGHTS_BY_MONTH = f"""
SELECT strftime(flight_date, '%Y-%m') AS year_month, count(*) AS total_departures
FROM flights_cleaned WHERE dep_iata IN {sql.HOME_AIRPORT_CODES} AND flight_date IS NOT NULL GROUP BY ALL"""

FLIGHTS_BY_SEASON_DAY = f"""
SELECT {_SEASON} AS season, dayname(flight_date) AS day_of_week, count(*) AS total_departures
FROM flights_cleaned WHERE dep_iata IN {sql.HOME_AIRPORT_CODES} AND flight_date IS NOT NULL GROUP BY ALL"""

_KPIS = f"""
SELECT count(*) AS total_departures, {_CANCELLED} AS total_cancellations,
       round_even({percent(f"100 * {_CANCELLED}", "count(*)")}, 0) / 100
           AS overall_cancellation_rate_pct,
       round_even({percent("sum(dep_delay)", "count(*)")}, 0) / 100 AS avg_departure_delay_min
FROM departures"""

KPI_SUMMARY = f"WITH {DEPARTURES_CTE} {_KPIS}"


def _build_report_sql(departures: str) -> str:
    return f"""
WITH {departures}, {HOME_AIRPORTS_CTE},
kpis AS (SELECT COLUMNS(*)::DOUBLE FROM ({_KPIS})),
airports AS (
    SELECT airport, count(flight_date) AS flights, avg(dep_delay) AS delay,
           {percent(_CANCELLED, "count(flight_date)")} AS rate
    FROM home LEFT JOIN departures USING (airport) GROUP BY airport),
airlines AS (SELECT airline, count(*) AS flights, {_RATE} AS rate FROM departures GROUP BY airline)
SELECT 'airport' AS section, airport AS label, flights::DOUBLE AS value FROM airports
UNION ALL SELECT 'airport_cancel_rate', airport, rate FROM airports
UNION ALL SELECT 'airport_delay', airport, delay FROM airports
UNION ALL SELECT 'month', year_month, count(*) FROM departures GROUP BY year_month
UNION ALL SELECT 'season', name, count(flight_date)
          FROM unnest(['Winter', 'Spring', 'Summer', 'Fall']) seasons (name)
          LEFT JOIN departures ON name = {_SEASON} GROUP BY name
UNION ALL SELECT 'weekday', name, count(flight_date) FROM unnest({_WEEKDAYS}) days (name)
          LEFT JOIN departures ON name = dayname(flight_date) GROUP BY name
UNION ALL (SELECT 'top_airlines', airline, flights FROM airlines
           ORDER BY flights DESC, airline LIMIT 10)
UNION ALL (SELECT 'airline_cancel_rate', airline, rate FROM airlines WHERE flights >= 2000
           ORDER BY rate DESC, airline LIMIT 10)
UNION ALL SELECT 'kpi', * FROM kpis UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))"""


TRAFFIC_REPORT_FROM_SILVER = _build_report_sql(DEPARTURES_CTE)
TRAFFIC_REPORT_FROM_GOLD = _build_report_sql(_STAR_DEPARTURES)

AIRPORT_COMPARISON = f"""
WITH {DEPARTURES_CTE}, {HOME_AIRPORTS_CTE}
SELECT airport, count(flight_date) AS departures, {_CANCELLED} AS cancelled,
       {percent("count(flight_date)", "(SELECT count(*) FROM departures)")} AS share_pct,
       {percent(_CANCELLED, "count(flight_date)")} AS cancellation_rate_pct,
       avg(dep_delay) AS avg_delay,
       (rank() OVER (ORDER BY count(flight_date) DESC))::INT AS volume_rank,
       (rank() OVER (ORDER BY cancelled DESC))::INT AS cancellation_rank
FROM home LEFT JOIN departures USING (airport) GROUP BY airport"""

OBSERVED_DELAY_BY_AIRPORT = f"""
WITH {DEPARTURES_CTE}
SELECT airport, count(*) AS departures,
       count(*) FILTER (dep_actual IS NOT NULL OR dep_delay <> 0) AS observed,
       avg(dep_delay) AS avg_delay_zero_filled,
       avg(dep_delay) FILTER (dep_actual IS NOT NULL OR dep_delay <> 0) AS avg_delay_observed
FROM departures GROUP BY airport"""

ARRIVALS_VS_DEPARTURES = f"""
WITH {_MOVEMENTS}
SELECT airport, count(*) FILTER (NOT is_arrival) AS departures,
       count(*) FILTER (is_arrival) AS arrivals,
       count(*) FILTER (NOT is_arrival AND {sql.is_cancelled("flight_status")})
           AS cancelled_departures,
       count(*) FILTER (is_arrival AND {sql.is_cancelled("flight_status")}) AS cancelled_arrivals,
       departures - arrivals AS net_departures
FROM movements WHERE airport <> '' GROUP BY airport"""

ROUTE_TRAFFIC = f"""
WITH {DEPARTURES_CTE}
SELECT airport, {sql.normalize_code("arr_iata")} AS destination, count(*) AS departures,
       {_CANCELLED} AS cancelled, count(DISTINCT airline_iata) AS airlines,
       avg(dep_delay) AS avg_delay,
       (rank() OVER (PARTITION BY airport ORDER BY count(*) DESC))::INT AS route_rank
FROM departures WHERE destination <> '' GROUP BY airport, destination"""

ACTIVITY_CUBE = f"""
WITH {DEPARTURES_CTE}
SELECT grouping(airline, airport, aircraft)::INT AS level, airline, airport, aircraft,
       count(*) AS flights, {_CANCELLED} AS cancelled
FROM (SELECT *, coalesce({sql.normalize_code("aircraft_registration")}, 'Unknown') AS aircraft
      FROM departures)
GROUP BY CUBE (airline, airport, aircraft) HAVING count(*) > 0"""

FLIGHT_CONCENTRATION_MAP = f"""
WITH {_MOVEMENTS}, {DIRECTORY},
cells AS (
    SELECT strftime(flight_date, '%Y-%m') AS year_month, {_SEASON} AS season,
           {sql.airline_label("airline_name")} AS airline,
           coalesce(aircraft_iata, 'Unknown') AS aircraft_type, airport, count(*) AS movements
    FROM movements WHERE flight_date IS NOT NULL AND airport <> '' GROUP BY ALL)
SELECT cells.*,
       100 * movements / sum(movements) OVER (PARTITION BY year_month, airline, aircraft_type)
           AS share_pct,
       latitude, longitude
FROM cells LEFT JOIN directory ON airport = code"""

TOP_AIRLINES_PER_AIRPORT = f"""
WITH {DEPARTURES_CTE}
SELECT airport,
       (row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, airline))::INT AS position,
       airline, count(*) AS departures,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY airport) AS share_pct
FROM departures GROUP BY airport, airline QUALIFY position <= 10"""

MOST_CANCELLED_AIRLINES = f"""
WITH {DEPARTURES_CTE}
SELECT airline, {_CANCELLED} AS cancelled, count(*) AS departures,
       (rank() OVER (ORDER BY cancelled DESC))::INT AS cancelled_rank,
       100 * cancelled / sum(cancelled) OVER () AS share_pct
FROM departures GROUP BY airline HAVING cancelled > 0"""

HIGHEST_LOWEST_CANCEL_RATES = f"""
WITH {DEPARTURES_CTE},
large AS (
    SELECT airline, count(*) AS departures, {_CANCELLED} AS cancelled,
           {_RATE} AS cancellation_rate_pct
    FROM departures GROUP BY airline HAVING count(*) >= 2000),
sides AS (
    SELECT 'highest' AS side,
           (row_number() OVER (ORDER BY cancellation_rate_pct DESC, airline))::INT AS position, *
    FROM large
    UNION ALL
    SELECT 'lowest', (row_number() OVER (ORDER BY cancellation_rate_pct, airline))::INT, *
    FROM large)
FROM sides WHERE position <= 10"""

AIRLINE_RATE_VS_OVERALL = f"""
WITH {DEPARTURES_CTE}
SELECT *, cancellation_rate_pct - overall_rate_pct AS difference_points
FROM (SELECT airline, count(*) AS departures,
             (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank,
             {_RATE} AS cancellation_rate_pct, (SELECT {_RATE} FROM departures) AS overall_rate_pct
      FROM departures GROUP BY airline)"""

_AT_EACH_AIRPORT = ", ".join(
    f"""count(*) FILTER (airport = '{code}') AS {code.lower()}_flights,
       100 * avg(is_cancelled::INT) FILTER (airport = '{code}') AS {code.lower()}_cancel_pct,
       avg(dep_delay) FILTER (airport = '{code}') AS {code.lower()}_avg_delay"""
    for code in ("JFK", "LGA", "ISP")
)

AIRLINE_AIRPORT_MATRIX = f"""
WITH {DEPARTURES_CTE} SELECT airline, {_AT_EACH_AIRPORT} FROM departures GROUP BY airline"""

AIRLINE_CANCELLATION_TREND = f"""
WITH {DEPARTURES_CTE}
SELECT airline, airport, year_month, count(*) AS departures, {_CANCELLED} AS cancelled,
       {_RATE} AS cancellation_rate_pct, (sum(cancelled) OVER so_far)::BIGINT AS cancelled_ytd,
       100 * sum(cancelled) OVER so_far / sum(count(*)) OVER so_far AS rate_ytd_pct
FROM departures GROUP BY airline, airport, year_month
WINDOW so_far AS (PARTITION BY airline, airport, left(year_month, 4) ORDER BY year_month)"""

TRAFFIC_MIX_SHIFT = f"""
WITH {DEPARTURES_CTE},
counts AS (
    SELECT airport, airline, year(flight_date) * 4 + quarter(flight_date) - 1 AS q, count(*) AS n
    FROM departures GROUP BY ALL),
pairs AS (
    SELECT airport, airline, q, coalesce(now.n, 0) AS departures,
           coalesce(earlier.n, 0) AS previous_departures
    FROM counts now
    FULL JOIN (SELECT airport, airline, q + 1 AS q, n FROM counts) earlier
        USING (airport, airline, q))
SELECT airport, airline, (q // 4) || '-Q' || (q % 4 + 1) AS quarter, departures,
       previous_departures, {percent("departures", "sum(departures) OVER everyone")} AS share_pct,
       {percent("previous_departures", "sum(previous_departures) OVER everyone")}
           AS previous_share_pct,
       CASE WHEN previous_departures = 0 THEN 'entered' WHEN departures = 0 THEN 'left'
            ELSE 'stayed' END AS movement
FROM pairs WHERE q > (SELECT min(q) FROM counts) AND q <= (SELECT max(q) FROM counts)
WINDOW everyone AS (PARTITION BY airport, q)"""

TRAFFIC_BY_DAY_MONTH_SEASON = f"""
WITH {DEPARTURES_CTE}, {_GRAINS}
SELECT grain, period, count(*) AS departures, {_CANCELLED} AS cancelled,
       count(DISTINCT flight_date) AS active_days, count(*) / active_days AS departures_per_day
FROM grains GROUP BY grain, period"""

PEAK_PERIODS = f"""
WITH {DEPARTURES_CTE}, {_GRAINS}
SELECT airport, grain, period, count(*) AS departures,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY airport, grain) AS share_pct
FROM grains GROUP BY airport, grain, period
QUALIFY rank() OVER (PARTITION BY airport, grain ORDER BY count(*) DESC) = 1"""

BUSIEST_WEEKDAYS = f"""
WITH {DEPARTURES_CTE},
counts AS (
    SELECT place AS airport, day_of_week,
           (SELECT count(*) FROM departures d
            WHERE place IN (d.airport, 'ALL') AND dayname(flight_date) = day_of_week) AS departures
    FROM unnest(['JFK', 'LGA', 'ISP', 'ALL']) places (place),
         unnest({_WEEKDAYS}) days (day_of_week))
SELECT *, (rank() OVER (PARTITION BY airport ORDER BY departures DESC))::INT AS day_rank,
       {percent("departures", "sum(departures) OVER (PARTITION BY airport)")} AS share_pct
FROM counts"""

WEEKDAY_VS_WEEKEND = f"""
WITH {DEPARTURES_CTE}
SELECT airport, isodow(flight_date) > 5 AS is_weekend, count(*) AS departures,
       count(DISTINCT flight_date) AS active_days, count(*) / active_days AS departures_per_day,
       {_RATE} AS cancellation_rate_pct
FROM departures GROUP BY airport, is_weekend"""

MONTHLY_GROWTH = f"""
WITH {DEPARTURES_CTE}, {HOME_AIRPORTS_CTE}, {MONTHS_CTE},
counts AS (
    SELECT airport, year_month, count(flight_date) AS departures
    FROM (SELECT airport, strftime(first_day, '%Y-%m') AS year_month FROM home, months)
    LEFT JOIN departures USING (airport, year_month) GROUP BY ALL),
lagged AS (
    SELECT *, lag(departures) OVER history AS previous_month,
           lag(departures, 12) OVER history AS previous_year
    FROM counts WINDOW history AS (PARTITION BY airport ORDER BY year_month))
SELECT *, {percent("departures - previous_month", "previous_month")} AS month_growth_pct,
       {percent("departures - previous_year", "previous_year")} AS year_growth_pct
FROM lagged"""

ACTIVITY_TREND = f"""
WITH {_MOVEMENTS}, {HOME_AIRPORTS_CTE},
departures AS (
    SELECT *, strftime(flight_date, '%Y-%m') AS year_month FROM movements
    WHERE flight_date IS NOT NULL AND airport IN {sql.HOME_AIRPORT_CODES}),
{MONTHS_CTE},
counts AS (
    SELECT airport, year_month, count(*) FILTER (NOT is_arrival) AS departures,
           count(*) FILTER (is_arrival) AS arrivals
    FROM (SELECT airport, strftime(first_day, '%Y-%m') AS year_month FROM home, months)
    LEFT JOIN departures USING (airport, year_month) GROUP BY ALL)
SELECT *, avg(departures) OVER recent AS departures_avg3, avg(arrivals) OVER recent AS arrivals_avg3
FROM counts WINDOW recent AS (PARTITION BY airport ORDER BY year_month ROWS 2 PRECEDING)"""

UNUSUAL_TRAFFIC_DAYS = f"""
WITH {DEPARTURES_CTE}, {HOME_AIRPORTS_CTE},
days AS (
    SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE
        AS flight_date
    FROM departures),
counts AS (
    SELECT airport, flight_date, count(year_month) AS departures
    FROM (FROM home, days) LEFT JOIN departures USING (airport, flight_date) GROUP BY ALL)
SELECT now.airport, now.flight_date, now.departures, median(past.departures) AS usual,
       abs(now.departures - usual) > usual / 2 AS is_unusual
FROM counts now JOIN counts past
     ON now.airport = past.airport AND now.flight_date - past.flight_date IN (7, 14, 21, 28)
GROUP BY now.airport, now.flight_date, now.departures HAVING count(*) = 4"""

CANCELLATIONS_OVER_TIME = f"""
WITH {DEPARTURES_CTE}
SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year'
            WHEN day IS NULL THEN 'month' ELSE 'day' END AS level,
       year, month, day, count(*) AS departures, {_CANCELLED} AS cancelled,
       {_RATE} AS cancellation_rate_pct
FROM (SELECT year(flight_date)::INT AS year, month(flight_date)::INT AS month,
             day(flight_date)::INT AS day, is_cancelled FROM departures)
GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0"""

_SELECTIONS = {
    "all": "true",
    "jfk_2022": "airport = 'JFK' AND year(flight_date) = 2022",
    "lga_isp_winter": "airport <> 'JFK' AND month(flight_date) IN (12, 1, 2)",
    "unknown_airline_march": "airline = 'Unknown' AND month(flight_date) = 3",
    "type_q_r": "left(iata_type, 1) IN ('Q', 'R')",
    "year_1990": "year(flight_date) = 1990",
}

DASHBOARD_FILTERED_KPIS = f"WITH {_STAR_DEPARTURES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS selection, count(*) AS total_flights,
       {_CANCELLED} AS total_cancellations, {_RATE} AS cancellation_rate_pct
FROM departures LEFT JOIN gold_aircraft USING (aircraft_id) WHERE {condition}"""
    for name, condition in _SELECTIONS.items()
)

_CHART_GROUPS = {
    "airport": ("airport", "NULL"),
    "airline": ("airline", "NULL"),
    "month": ("NULL", "year_month"),
    "season": ("NULL", _SEASON),
    "weekday": ("NULL", "dayname(flight_date)"),
    "airline_month": ("airline", "year_month"),
    "airline_quarter": (
        "airline",
        "strftime(flight_date, '%Y-Q') || quarter(flight_date)",
    ),
}

_SELECTED = " UNION ALL ".join(
    f"""SELECT '{name}' AS selection, departures.*
FROM departures LEFT JOIN gold_aircraft USING (aircraft_id) WHERE {condition}"""
    for name, condition in _SELECTIONS.items()
    if name != "year_1990"
)

DASHBOARD_FILTERED_CHARTS = f"WITH {_STAR_DEPARTURES}, chosen AS ({_SELECTED})" + " UNION ALL".join(
    f"""
SELECT selection, '{chart}' AS chart, ({label})::VARCHAR AS label, ({period})::VARCHAR AS period,
       count(*) AS flights, {_CANCELLED} AS cancelled_flights, {_RATE} AS cancellation_rate_pct,
       avg(dep_delay) AS avg_delay_min
FROM chosen GROUP BY 1, 2, 3, 4""" for chart, (label, period) in _CHART_GROUPS.items()
)

GOLD_CSV_EXPORT = f"FROM ({TRAFFIC_REPORT_FROM_GOLD})" + "".join(
    f"""
UNION ALL SELECT 'rows', '{name}', count(*) FROM {name}
UNION ALL SELECT 'nulls', '{name}', {" + ".join(f"count(*) - count({c})" for c in columns)}
FROM {name}"""
    for name, columns in (
        (table.aliases[0], table.schema.names) for table in STAR_TABLES
    )
)

FLIGHTS_BY_AIRLINE_AIRPORT_MONTH = f"""
WITH {_STAR_DEPARTURES}
SELECT 'airline' AS chart, airline AS label, count(*) AS flights FROM departures GROUP BY airline
UNION ALL SELECT 'airport', airport, count(*) FROM departures GROUP BY airport
UNION ALL SELECT 'month', year_month, count(*) FROM departures GROUP BY year_month"""

AIRLINE_MONTH_QUARTER = f"""
WITH {_STAR_DEPARTURES}
SELECT *, (sum(month_flights) OVER (PARTITION BY airline, year, quarter))::BIGINT AS quarter_flights
FROM (SELECT airline, year(flight_date)::INT AS year, quarter(flight_date)::INT AS quarter,
             month(flight_date)::INT AS month, count(*) AS month_flights
      FROM departures GROUP BY ALL)"""

# Exact values that the tests use to validate the sketch estimates.
SORTED_DELAYS = f"""
WITH {DEPARTURES_CTE}
SELECT airport, airline, list(dep_delay ORDER BY dep_delay) AS delays
FROM departures WHERE dep_actual IS NOT NULL GROUP BY ALL"""

EXACT_DISTINCT_ACTIVITY = f"""
WITH {DEPARTURES_CTE}
SELECT airport, coalesce(year_month, 'all') AS year_month, count(*) AS departures,
       count(DISTINCT aircraft_registration) AS aircraft,
       count(DISTINCT flight_iata) AS flight_codes, count(DISTINCT arr_iata) AS destinations
FROM departures GROUP BY airport, ROLLUP (departures.year_month)"""

ROUTE_MAP = f"""
WITH {DEPARTURES_CTE}, {DIRECTORY},
points AS (
    SELECT code, latitude, longitude, sin(radians(latitude)) AS z,
           cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y
    FROM directory),
routes AS (
    SELECT airport, {sql.normalize_code("arr_iata")} AS destination, count(*) AS departures,
           {_CANCELLED} AS cancelled
    FROM departures WHERE destination <> '' GROUP BY 1, 2)
SELECT routes.*, a.latitude AS from_latitude, a.longitude AS from_longitude,
       b.latitude AS to_latitude, b.longitude AS to_longitude,
       2 * 6371 * asin(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) / 2) AS distance_km
FROM routes LEFT JOIN points a ON airport = a.code LEFT JOIN points b ON destination = b.code"""

ON_TIME_PERFORMANCE = f"""
WITH {DEPARTURES_CTE},
outcomes AS (
    SELECT *, CASE WHEN is_cancelled THEN 'cancelled'
                   WHEN dep_actual IS NULL AND dep_delay = 0 THEN 'unreported'
                   WHEN dep_delay < 15 THEN 'on time' WHEN dep_delay < 60 THEN 'late'
                   WHEN dep_delay < 180 THEN 'later' ELSE 'latest' END AS outcome
    FROM departures)
SELECT airline, airport, year_month, count(*) AS departures, {_CANCELLED} AS cancelled,
       count(*) FILTER (outcome = 'on time') AS on_time,
       count(*) FILTER (outcome = 'late') AS late_15_to_59,
       count(*) FILTER (outcome = 'later') AS late_60_to_179,
       count(*) FILTER (outcome = 'latest') AS late_180_or_more,
       count(*) FILTER (outcome = 'unreported') AS unreported,
       {percent("on_time", "count(*) - unreported")} AS on_time_pct
FROM outcomes GROUP BY 1, 2, 3"""

PEAK_HOURS = f"""
WITH {DEPARTURES_CTE}, {DIRECTORY},
zones AS (
    SELECT code, timezone AS zone_name FROM directory
    WHERE timezone IN (SELECT name FROM pg_timezone_names())),
local AS (
    SELECT *, coalesce(zone_name, 'UTC') AS time_zone, timezone(time_zone, dep_scheduled) AS clock
    FROM departures LEFT JOIN zones ON airport = code WHERE dep_scheduled IS NOT NULL)
SELECT airport, time_zone, dayname(clock) AS day_of_week, hour(clock)::INT AS local_hour,
       count(*) AS departures, {_CANCELLED} AS cancelled, avg(dep_delay) AS avg_delay,
       (rank() OVER (PARTITION BY airport ORDER BY count(*) DESC))::INT AS hour_rank
FROM local GROUP BY 1, 2, 3, 4"""

CANCELLATION_EPISODES = f"""
WITH {DEPARTURES_CTE},
rates AS (SELECT airport, {_CANCELLED} / count(*) AS rate FROM departures GROUP BY 1),
disrupted AS (
    SELECT airport, flight_date, count(*) AS flights, {_CANCELLED} AS lost,
           rate * flights AS expected
    FROM departures JOIN rates USING (airport) GROUP BY airport, flight_date, rate
    HAVING lost >= 2.5 * expected AND sqrt(lost) - sqrt(expected) >= 1.5),
starts AS (
    SELECT airport, flight_date AS first_day FROM disrupted d
    ANTI JOIN disrupted e ON d.airport = e.airport AND d.flight_date = e.flight_date + 1)
SELECT d.airport, first_day, max(flight_date) AS last_day, sum(flights)::BIGINT AS departures,
       sum(lost)::BIGINT AS cancelled, sum(lost - expected) AS excess_cancellations,
       {percent("sum(lost)", "sum(flights)")} AS cancellation_rate_pct
FROM disrupted d ASOF JOIN starts s ON d.airport = s.airport AND flight_date >= first_day
GROUP BY 1, 2"""

AIRCRAFT_UTILIZATION = f"""
WITH once AS (
    SELECT {sql.normalize_code("aircraft_registration")} AS aircraft, flight_date,
           {sql.is_cancelled("flight_status")} AS is_cancelled,
           dep_actual IS NOT NULL OR arr_actual IS NOT NULL AS is_flown,
           (epoch_us(arr_actual) - epoch_us(dep_actual)) // 60000000 AS minutes
    FROM flights_cleaned
    QUALIFY row_number() OVER (
        PARTITION BY flight_date, flight_iata, dep_scheduled
        ORDER BY dep_actual DESC NULLS LAST, arr_actual DESC NULLS LAST, is_cancelled DESC,
                 aircraft DESC NULLS LAST) = 1)
SELECT aircraft, strftime(flight_date, '%Y-%m') AS year_month,
       count(*) FILTER (is_flown) AS flights, count(*) FILTER (NOT is_flown) AS unconfirmed,
       (count(DISTINCT flight_date) FILTER (is_flown))::INT AS active_days,
       count(*) FILTER (minutes BETWEEN 1 AND 1440) AS timed_flights,
       sum(minutes) FILTER (minutes BETWEEN 1 AND 1440) / 60 AS block_hours
FROM once WHERE aircraft <> '' AND flight_date IS NOT NULL AND NOT is_cancelled GROUP BY 1, 2"""
