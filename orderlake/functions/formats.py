"""strftime format checks as Spark expressions.

Quality suites state date formats the Python way (``%Y-%m-%d``). Spark's own
patterns differ (``yyyy-MM-dd`` rejects ``2023-5-1``, which strptime accepts), so
a strftime format is compiled into an anchored regular expression with one
group per directive, plus range checks and a real-calendar-date check. The
whole value must match; nothing is trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# directive -> (regex of the field, smallest value, largest value)
_DIRECTIVES = {
    "Y": (r"(\d{4})", 1, 9999),
    "m": (r"(\d{1,2})", 1, 12),
    "d": (r"(\d{1,2})", 1, 31),
    "H": (r"(\d{1,2})", 0, 23),
    "M": (r"(\d{1,2})", 0, 59),
    "S": (r"(\d{1,2})", 0, 61),
}


def compile_strftime(fmt: str) -> tuple[str, list[str]]:
    """Regex of a strftime format and the directive behind each of its groups."""
    parts: list[str] = []
    order: list[str] = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%":
            if i + 1 >= len(fmt):
                raise ValueError(f"format ends with a bare '%': {fmt!r}")
            d = fmt[i + 1]
            if d == "%":
                parts.append("%")
            elif d in _DIRECTIVES:
                parts.append(_DIRECTIVES[d][0])
                order.append(d)
            else:
                raise ValueError(f"unsupported strftime directive %{d} in {fmt!r}")
            i += 2
        elif ch.isalnum() or ch in " -:/,":
            parts.append(ch)
            i += 1
        else:
            parts.append(re.escape(ch))
            i += 1
    return "^" + "".join(parts) + r"\z", order


def matches_strftime(c: Column | str, fmt: str) -> Column:
    """TRUE when the whole string parses under ``fmt`` as strptime would, FALSE otherwise, NULL for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    pattern, order = compile_strftime(fmt)
    ok = col.rlike(pattern)
    fields = {}
    for idx, d in enumerate(order, start=1):
        value = F.regexp_extract(col, pattern, idx).try_cast("int")
        lo, hi = _DIRECTIVES[d][1], _DIRECTIVES[d][2]
        ok = ok & value.between(lo, hi)
        fields[d] = F.regexp_extract(col, pattern, idx)
    if "d" in fields:
        # the day must exist in its month (and year, when the format has one)
        year = fields.get("Y", F.lit("2000"))
        month = fields.get("m", F.lit("1"))
        ok = ok & F.try_to_date(F.concat_ws("-", year, month, fields["d"]), "yyyy-M-d").isNotNull()
    return F.when(col.isNotNull(), F.coalesce(ok, F.lit(False)))


def duckdb_matches_strftime(col: str, fmt: str) -> str:
    """DuckDB expression with the same meaning as :func:`matches_strftime`."""
    pattern, order = compile_strftime(fmt)
    pattern = pattern.replace(r"\z", "$")
    conds = [f"regexp_full_match({col}, '{pattern}')"]
    fields = {}
    for idx, d in enumerate(order, start=1):
        g = f"regexp_extract({col}, '{pattern}', {idx})"
        fields[d] = g
        lo, hi = _DIRECTIVES[d][1], _DIRECTIVES[d][2]
        conds.append(f"coalesce(TRY_CAST({g} AS INT) BETWEEN {lo} AND {hi}, false)")
    if "d" in fields:
        year = fields.get("Y", "'2000'")
        month = fields.get("m", "'1'")
        conds.append(
            f"TRY_CAST(lpad({year}, 4, '0') || '-' || lpad({month}, 2, '0') || '-' || lpad({fields['d']}, 2, '0') AS DATE)"
            " IS NOT NULL"
        )
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE coalesce({' AND '.join(conds)}, false) END)"


# The exact layout the raw zone promises for order_created_at.
EXACT_CREATED_AT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def conforms_exact_layout(c: Column | str) -> Column:
    """TRUE when the value is exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and time; FALSE for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    g = [F.regexp_extract(col, EXACT_CREATED_AT, i) for i in range(1, 7)]
    real_date = F.try_to_date(F.concat_ws("-", g[0], g[1], g[2]), "yyyy-MM-dd").isNotNull()
    ok = (
        col.rlike(EXACT_CREATED_AT)
        & (g[0].try_cast("int") >= 1)
        & real_date
        & (g[3].try_cast("int") <= 23)
        & (g[4].try_cast("int") <= 59)
        & (g[5].try_cast("int") <= 59)
    )
    return F.coalesce(ok, F.lit(False))
