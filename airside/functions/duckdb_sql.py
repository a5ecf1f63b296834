"""DuckDB equivalents of the shared expressions, used to build the SQL in tests."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)[T ]([01]\d|2[0-3])(:[0-5]\d)"
    r"(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?$"
)

HOME_AIRPORT_CODES = "('JFK', 'LGA', 'ISP')"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(expr: str) -> str:
    return f"nullif(nullif({strip(expr)}, 'None'), 'nan')"


def normalize_code(expr: str) -> str:
    return f"upper({strip(expr)})"


def airline_label(expr: str) -> str:
    return f"coalesce({strip(expr)}, 'Unknown')"


def is_cancelled(expr: str) -> str:
    return f"coalesce(lower({strip(expr)}) = 'cancelled', false)"


def parse_date(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({strip(expr)}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def parse_timestamp(expr: str) -> str:
    date, hour, minute, seconds, utc_offset = (
        f"nullif(regexp_extract({strip(expr)}, '{_TIMESTAMP_PATTERN}', {group}), '')"
        for group in range(1, 6)
    )
    return (
        f"TRY_CAST({date} || ' ' || {hour} || {minute} || coalesce({seconds}, ':00')"
        f" || coalesce({utc_offset}, 'Z') AS TIMESTAMPTZ)"
    )


def parse_minutes(expr: str) -> str:
    number = (
        rf"regexp_extract({strip(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return f"TRY_CAST(trunc(TRY_CAST({number} AS DOUBLE)) AS INT)"


def season(date: str) -> str:
    return (
        f"CASE WHEN month({date}) IN (12, 1, 2) THEN 'Winter' WHEN month({date}) <= 5 THEN 'Spring'"
        f" WHEN month({date}) <= 8 THEN 'Summer' ELSE 'Fall' END"
    )


def percent(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE * 100 / nullif({denominator}, 0))"


HOME_AIRPORTS_CTE = "home AS (SELECT unnest(['JFK', 'LGA', 'ISP']) AS airport)"

DEPARTURES_CTE = f"""departures AS (
    SELECT *, {normalize_code("dep_iata")} AS airport, {airline_label("airline_name")} AS airline,
           {is_cancelled("flight_status")} AS is_cancelled,
           strftime(flight_date, '%Y-%m') AS year_month
    FROM flights_cleaned
    WHERE flight_date IS NOT NULL AND {normalize_code("dep_iata")} IN {HOME_AIRPORT_CODES})"""

MONTHS_CTE = """months AS (
    SELECT unnest(generate_series(date_trunc('month', min(flight_date)), max(flight_date),
                                  INTERVAL 1 MONTH))::DATE AS first_day
    FROM departures)"""
