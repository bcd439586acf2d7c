"""Reading the creation time of an order.

Orders carry ``order_created_at`` as free text. The trusted zone files an order
under the UTC day of that text, never under the folder it landed in. The text
is trimmed and read as year-month-day (one- or two-digit month and day, a real
calendar date), optionally followed by a space or ``T``, ``H:mm:ss``, an
optional fraction and an optional UTC offset, which is applied. Anything else
(empty, ``NaN``, ``dd/MM/yyyy``, impossible dates) reads as NULL and never
raises, also under ANSI mode.

Everything is plain Spark SQL expressions (one regular expression and one
datetime parse per value), so parsing stays on the JVM, and the result does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year, month, day [sep hour:minute:second [.fraction] [Z | +hh:mm]]; year 0000 is not a date
CREATION_PATTERN = (
    r"^(?!0000)(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?)?$"
)
_HAS_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})$"
# Spark datetime pattern for the same layout; the offset is always present after normalisation
_PARSE_FORMAT = "yyyy-M-d[[ ]['T']H:m:s[.SSSSSSSSS]]XXX"
_SPACES = " \t\n\r\u000b\u000c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(c), F.lit(_SPACES))


def creation_micros(c: Column | str) -> Column:
    """Microseconds since the epoch (UTC) of a creation-time string, or NULL when unreadable.

    The shape is checked with one regular expression; a string without an
    offset gets ``Z`` appended, so the single ``try_to_timestamp`` call always
    reads an explicit offset and never depends on the session time zone. The
    parser rejects impossible dates and times (NULL, no error).
    """
    s = strip_outer_space(c)
    explicit = F.when(s.rlike(_HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    text = F.when(s.rlike(CREATION_PATTERN), explicit)
    return F.unix_micros(F.try_to_timestamp(text, F.lit(_PARSE_FORMAT)))


def creation_time(c: Column | str) -> Column:
    """Creation time as a TIMESTAMP instant (UTC), or NULL when unreadable."""
    return F.timestamp_micros(creation_micros(c))


def creation_date(c: Column | str) -> Column:
    """UTC calendar DATE of the creation time, or NULL when unreadable."""
    micros = creation_micros(c)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def creation_day(c: Column | str) -> Column:
    """Creation day as ``yyyy-MM-dd`` text: the trusted zone's ``date_partition``."""
    return creation_date(c).cast("string")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar DATE of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


# DuckDB versions of the same reading, used by the reference SQL of the queries.
DUCKDB_CREATION_PATTERN = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?)?$"
)


def duckdb_creation_micros(col: str) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pat = DUCKDB_CREATION_PATTERN

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{pat}', {i})"

    day = (
        f"CASE WHEN TRY_CAST({g(1)} AS INT) >= 1 THEN TRY_CAST("
        f"lpad({g(1)}, 4, '0') || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(3)}, 2, '0') AS DATE) END"
    )
    hour = f"coalesce(TRY_CAST(nullif({g(4)}, '') AS BIGINT), 0)"
    minute = f"coalesce(TRY_CAST(nullif({g(5)}, '') AS BIGINT), 0)"
    second = f"coalesce(TRY_CAST(nullif({g(6)}, '') AS BIGINT), 0)"
    frac = f"coalesce(TRY_CAST(nullif(substr(rpad({g(7)}, 6, '0'), 1, 6), '000000') AS BIGINT), 0)"
    off = g(8)
    oh = f"coalesce(TRY_CAST(nullif(substr({off}, 2, 2), '') AS BIGINT), 0)"
    om = f"coalesce(TRY_CAST(nullif(substr({off}, 5, 2), '') AS BIGINT), 0)"
    sign = f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    local = f"(date_diff('day', DATE '1970-01-01', {day}) * 86400 + {hour} * 3600 + {minute} * 60 + {second})"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{pat}') AND {day} IS NOT NULL "
        f"AND {hour} < 24 AND {minute} < 60 AND {second} < 60 AND {oh} < 24 AND {om} < 60 "
        f"THEN ({local} - {sign} * ({oh} * 3600 + {om} * 60)) * 1000000 + {frac} END)"
    )


def duckdb_creation_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({duckdb_creation_micros(col)} / 86400000000) AS INTEGER))"


def duckdb_creation_day(col: str) -> str:
    return f"strftime({duckdb_creation_date(col)}, '%Y-%m-%d')"
