"""Matching keys for customer details, and small path helpers.

Customers type their details by hand, so the same person shows up as
"Ana  Souza" and "ana souza", or "+55 (11) 9876-5432" and "011 98765432".
The keys below remove those cosmetic differences so that only real changes
count as conflicts. All are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Name trimmed, inner white-space runs made one space, lower-cased (accents kept); blank is NULL."""
    collapsed = F.regexp_replace(F.regexp_replace(_col(c), r"(?U)\s+", " "), r"^ | $", "")
    lowered = F.lower(collapsed)
    return F.when(lowered != "", lowered)


def phone_key(c: Column | str) -> Column:
    """Digits of a phone number without the +55 country code and one trunk 0; NULL without digits."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    national = F.when((F.length(digits) > 11) & digits.startswith("55"), F.substring(digits, 3, 1 << 30)).otherwise(
        digits
    )
    no_trunk = F.when(national.startswith("0"), F.substring(national, 2, 1 << 30)).otherwise(national)
    return F.when(no_trunk != "", no_trunk)


def folder_day(c: Column | str = "source_file") -> Column:
    """The ``<day>`` of a raw-zone key ``raw/orders/<day>/<file>``; NULL for other keys."""
    day = F.regexp_extract(_col(c), r"(?:^|/)orders/([^/]+)/[^/]*$", 1)
    return F.when(day != "", day)


def duckdb_name_key(c: str) -> str:
    return f"nullif(lower(regexp_replace(regexp_replace({c}, '\\s+', ' ', 'g'), '^ | $', '', 'g')), '')"


def duckdb_phone_key(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    n = f"(CASE WHEN length({d}) > 11 AND starts_with({d}, '55') THEN substr({d}, 3) ELSE {d} END)"
    return f"nullif(CASE WHEN starts_with({n}, '0') THEN substr({n}, 2) ELSE {n} END, '')"


def duckdb_folder_day(c: str = "source_file") -> str:
    return f"nullif(regexp_extract({c}, '(?:^|/)orders/([^/]+)/[^/]*$', 1), '')"
