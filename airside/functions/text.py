"""Text normalization: whitespace, null sentinels, codes, airline labels and flight status.

The functions take a column name. They are written in Spark SQL because jobs apply them to dozens
of columns, and a SQL expression string needs one JVM call instead of a hundred.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space. Spark's default trim removes only spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that the feed's exporters write for missing values.
NULL_SENTINELS = ("None", "nan")

UNKNOWN = "Unknown"
CANCELLED = "cancelled"


def _is_unpadded_sql(name: str) -> str:
    """Build a fast-path predicate that matches most values but never a padded one.

    Matching values can skip trimming by a character set, which is slow.
    """
    trailing_bytes = bytes(sorted({char.encode()[-1] for char in WHITESPACE}))
    may_end_in_space = (
        f"contains(X'{trailing_bytes.hex()}', substring(binary({name}), -1))"
    )
    return f"{name} >= '!' AND {name} <= '~' AND NOT {may_end_in_space}"


def _trim_sql(name: str) -> str:
    return f"btrim({name}, '{WHITESPACE}')"


def _trim_if_padded_sql(name: str) -> str:
    return f"IF({_is_unpadded_sql(name)}, {name}, {_trim_sql(name)})"


def strip(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.expr(_trim_if_padded_sql(name))


def is_blank(name: str) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return F.expr(f"({name} < '!' OR {name} > '~') AND {_trim_sql(name)} = ''")


def clean(name: str) -> Column:
    """Trim and convert null sentinels to null, preserving empty strings and codes like ``NA``."""
    unpadded, trimmed = (
        f"IF({expr} IN {NULL_SENTINELS}, NULL, {expr})"
        for expr in (name, _trim_sql(name))
    )
    return F.expr(f"IF({_is_unpadded_sql(name)}, {unpadded}, {trimmed})")


def normalize_code(name: str, usual: Sequence[str] = ()) -> Column:
    """Trim and uppercase an airport, airline, flight or aircraft code.

    ``usual`` lists frequent, already normalized codes; matching rows need only a comparison.
    """
    normalized = F.expr(f"upper({_trim_if_padded_sql(name)})")
    return (
        F.when(F.col(name).isin(*usual), F.col(name)).otherwise(normalized)
        if usual
        else normalized
    )


def airline_label(name: str) -> Column:
    """Return the trimmed airline name for reports, or ``Unknown`` if null."""
    return F.expr(f"coalesce({_trim_if_padded_sql(name)}, '{UNKNOWN}')")


def normalize_status(name: str) -> Column:
    """Trim and lowercase a flight status."""
    return F.expr(f"lower({_trim_if_padded_sql(name)})")


def is_cancelled(name: str) -> Column:
    """Check whether a raw status normalizes to ``cancelled``; false for null."""
    is_long_enough = f"octet_length({name}) >= {len(CANCELLED)}"
    return F.expr(
        f"IF({is_long_enough}, lower({_trim_if_padded_sql(name)}) <=> '{CANCELLED}', false)"
    )


def null_if_empty(column: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def unknown_if_null(column: Column | str) -> Column:
    """Replace null with ``Unknown`` so missing values appear as their own group."""
    return F.coalesce(column, F.lit(UNKNOWN))


def normalize_name(name: str) -> str:
    """Trim and lowercase a table or column name, replacing spaces and dots with underscores."""
    return name.strip().lower().replace(" ", "_").replace(".", "_")
