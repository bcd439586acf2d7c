"""Table-level data-quality checks, evaluated as Spark aggregates.

A check is a rule about a whole batch (no NULL ids, no repeated id, every day
string in a date format, a row count within bounds). A suite is an ordered
list of checks. :func:`validate` evaluates a suite in **one pass** over the
data: the batch is grouped once by the column of its uniqueness check while
the other counters are summed alongside, and a second, tiny aggregation
finishes all counts. Partial aggregation happens map-side, so what is shuffled
is one small row per distinct id and task, never the records.

:func:`enforce` turns the report into a gate: every check is evaluated before
any result is looked at, and the first failing enforced check (in suite order)
raises :class:`QualityGateError` naming its column and rule. Jobs call it
before writing, so a rejected batch leaves the previous output untouched.

Semantics: uniqueness and format checks skip NULLs; every row of a repeated
value counts as unexpected; row bounds are inclusive; on an empty batch the
value checks pass and a row-count check with a positive minimum fails.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.formats import compile_strftime, duckdb_matches_strftime, matches_strftime
from orderlake.functions.timeparse import duckdb_creation_day

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """One rule of a suite. Build it with :func:`not_null`, :func:`unique`, ... ."""

    name: str
    column: str | None = None
    fmt: str | None = None
    min_rows: int | None = None
    max_rows: int | None = None
    enforced: bool = True

    def rule(self) -> str:
        if self.name == "not_null":
            return f"column {self.column} must not be null"
        if self.name == "unique":
            return f"column {self.column} must be unique"
        if self.name == "date_format":
            return f"column {self.column} must match the strftime format {self.fmt}"
        return f"row count must be between {self.min_rows} and {self.max_rows}"


def not_null(column: str, enforced: bool = True) -> Check:
    return Check("not_null", column=column, enforced=enforced)


def unique(column: str, enforced: bool = True) -> Check:
    return Check("unique", column=column, enforced=enforced)


def matches_format(column: str, fmt: str, enforced: bool = True) -> Check:
    compile_strftime(fmt)  # reject unsupported directives up front
    return Check("date_format", column=column, fmt=fmt, enforced=enforced)


def row_count_between(min_rows: int, max_rows: int, enforced: bool = True) -> Check:
    return Check("row_count", min_rows=min_rows, max_rows=max_rows, enforced=enforced)


def orders_suite(
    min_rows: int = 200, max_rows: int = 7000, day_column: str = "date_partition", enforce_row_count: bool = True
) -> list[Check]:
    """The trusted zone's gate for orders: id present and unique, day well formed, batch size in bounds."""
    return [
        not_null("order_id"),
        unique("order_id"),
        matches_format(day_column, "%Y-%m-%d"),
        row_count_between(min_rows, max_rows, enforced=enforce_row_count),
    ]


def notebook_orders_suite() -> list[Check]:
    """The exploratory variant: a 400 to 600 row count is reported but not enforced."""
    return orders_suite(min_rows=400, max_rows=600, enforce_row_count=False)


def customers_suite() -> list[Check]:
    """The business zone's gate: one row per customer id. After the distinct step this asserts
    that an id determines its name and phone."""
    return [not_null("customer_id"), unique("customer_id")]


class QualityGateError(ValueError):
    """Raised when an enforced check fails; ``report`` holds every check's result as dicts."""

    def __init__(self, check: Check, index: int, result: dict, report: list[dict]):
        detail = f"{result.get('unexpected_count')} unexpected of {result.get('row_count')} rows"
        if check.name == "row_count":
            detail = f"{result.get('row_count')} rows"
        super().__init__(f"quality check {index} ({check.name}) failed: {check.rule()}; {detail}")
        self.check = check
        self.index = index
        self.report = report


def _flag(check: Check) -> Column | None:
    """Row-level 'unexpected' flag for checks that are decided per row."""
    if check.name == "not_null":
        return F.col(check.column).isNull()
    if check.name == "date_format":
        return F.coalesce(~matches_strftime(F.col(check.column), check.fmt), F.lit(False))
    return None


def suite_counts(df: DataFrame, checks: list[Check], by: list[str] | None = None) -> DataFrame:
    """Wide counts of a suite in one pass: ``row_count`` and ``c<i>_unexpected`` (and
    ``c<i>_repeated`` for uniqueness) per check index ``i`` from 1, per ``by`` group."""
    by = list(by or [])
    unique_checks = [(i, c) for i, c in enumerate(checks, 1) if c.name == "unique"]
    row_checks = [(i, c) for i, c in enumerate(checks, 1) if _flag(c) is not None]
    flags = [F.when(_flag(c), 1).otherwise(0).alias(f"f{i}") for i, c in row_checks]

    def aggregate(key_column: str | None, key_index: int | None) -> DataFrame:
        base = df.select(*[F.col(b) for b in by], *([F.col(key_column).alias("_key")] if key_column else []), *flags)
        if key_column is None:
            grouped = base.groupBy(*by).agg(
                F.count("*").alias("row_count"), *[F.sum(f"f{i}").alias(f"f{i}") for i, _ in row_checks]
            )
            return grouped.select(
                *by,
                F.col("row_count"),
                *[F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("long").alias(f"c{i}_unexpected") for i, _ in row_checks],
            )
        per_value = base.groupBy(*by, "_key").agg(
            F.count("*").alias("n"), *[F.sum(f"f{i}").alias(f"f{i}") for i, _ in row_checks]
        )
        repeated = F.col("_key").isNotNull() & (F.col("n") > 1)
        out = per_value.groupBy(*by).agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(repeated, F.col("n")).otherwise(0)).alias(f"c{key_index}_unexpected"),
            F.count_if(repeated).alias(f"c{key_index}_repeated"),
            *[F.sum(f"f{i}").alias(f"c{i}_unexpected") for i, _ in row_checks],
        )
        return out.select(
            *by,
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.col(f"c{key_index}_unexpected"), F.lit(0)).cast("long").alias(f"c{key_index}_unexpected"),
            F.coalesce(F.col(f"c{key_index}_repeated"), F.lit(0)).cast("long").alias(f"c{key_index}_repeated"),
            *[F.coalesce(F.col(f"c{i}_unexpected"), F.lit(0)).cast("long").alias(f"c{i}_unexpected") for i, _ in row_checks],
        )

    if not unique_checks:
        counts = aggregate(None, None)
    else:
        first_i, first_c = unique_checks[0]
        counts = aggregate(first_c.column, first_i)
        for i, c in unique_checks[1:]:
            # each further uniqueness check needs its own grouping; join the small per-group results
            extra = aggregate(c.column, i).select(*by, f"c{i}_unexpected", f"c{i}_repeated")
            if by:
                cond = [counts[b].eqNullSafe(extra[b]) for b in by]
                counts = counts.join(extra, cond, "left").drop(*[extra[b] for b in by])
            else:
                counts = counts.withColumn("_one", F.lit(1)).join(extra.withColumn("_one", F.lit(1)), "_one").drop("_one")
    return counts


def _success(i: int, check: Check) -> Column:
    if check.name == "row_count":
        return F.col("row_count").between(check.min_rows, check.max_rows)
    return F.col(f"c{i}_unexpected") == 0


def with_outcome(counts: DataFrame, checks: list[Check]) -> DataFrame:
    """Add ``s<i>`` success flags, ``passed`` (all enforced checks succeed) and
    ``first_failed_index`` / ``first_failed_check`` (first failing enforced check)."""
    out = counts.select("*", *[_success(i, c).alias(f"s{i}") for i, c in enumerate(checks, 1)])
    enforced = [(i, c) for i, c in enumerate(checks, 1) if c.enforced]
    passed = F.lit(True)
    for i, _ in enforced:
        passed = passed & F.col(f"s{i}")
    first_idx = F.coalesce(*[F.when(~F.col(f"s{i}"), F.lit(i)) for i, _ in enforced], F.lit(None).cast("int"))
    first_name = F.coalesce(*[F.when(~F.col(f"s{i}"), F.lit(c.name)) for i, c in enforced], F.lit(None).cast("string"))
    return out.select("*", passed.alias("passed"), first_idx.alias("first_failed_index"), first_name.alias("first_failed_check"))


REPORT_COLUMNS = [
    "check_index",
    "check_name",
    "column_name",
    "enforced",
    "success",
    "row_count",
    "unexpected_count",
    "repeated_values",
    "format",
    "min_rows",
    "max_rows",
    "suite_passed",
    "first_failure",
]


def validate(df: DataFrame, checks: list[Check], by: list[str] | None = None) -> DataFrame:
    """One report row per check (and per ``by`` group), all from a single read of ``df``.

    Columns: the ``by`` columns, then check_index, check_name, column_name,
    enforced, success, row_count, unexpected_count (NULL for row counts),
    repeated_values (distinct repeated values, uniqueness only), format,
    min_rows, max_rows, suite_passed and first_failure.
    """
    by = list(by or [])
    counts = with_outcome(suite_counts(df, checks, by), checks)
    structs = []
    for i, c in enumerate(checks, 1):
        unexpected = F.lit(None).cast("long") if c.name == "row_count" else F.col(f"c{i}_unexpected")
        repeated = F.col(f"c{i}_repeated") if c.name == "unique" else F.lit(None).cast("long")
        structs.append(
            F.struct(
                F.lit(i).alias("check_index"),
                F.lit(c.name).alias("check_name"),
                F.lit(c.column).cast("string").alias("column_name"),
                F.lit(c.enforced).alias("enforced"),
                F.col(f"s{i}").alias("success"),
                F.col("row_count").alias("row_count"),
                unexpected.alias("unexpected_count"),
                repeated.alias("repeated_values"),
                F.lit(c.fmt).cast("string").alias("format"),
                F.lit(c.min_rows).cast("long").alias("min_rows"),
                F.lit(c.max_rows).cast("long").alias("max_rows"),
                F.col("passed").alias("suite_passed"),
                F.coalesce(F.col("first_failed_index") == i, F.lit(False)).alias("first_failure"),
            )
        )
    return counts.select(*by, F.inline(F.array(*structs)))


def enforce(df: DataFrame, checks: list[Check]) -> list[dict]:
    """Evaluate every check, then raise :class:`QualityGateError` for the first failing enforced one.

    Returns the report as a list of dicts (one per check) when the batch passes.
    Only the report, one small row per check, reaches the driver.
    """
    report = [r.asDict() for r in validate(df, checks).orderBy("check_index").collect()]
    return raise_on_failure(report, checks)


def raise_on_failure(report: list[dict], checks: list[Check]) -> list[dict]:
    for row in report:
        idx = row["check_index"]
        check = checks[idx - 1]
        if check.enforced and not row["success"]:
            raise QualityGateError(check, idx, row, report)
        if row["success"]:
            log.info("check %d passed: %s %s", idx, row["check_name"], row["column_name"] or "")
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same result as the job built on the operators above,
# over the input tables registered as views under their names; tests compare the two.

_DAY = duckdb_creation_day("order_created_at")
_CREATED_AT_OK = duckdb_matches_strftime("order_created_at", "%Y-%m-%d %H:%M:%S")
_DAY_OK = duckdb_matches_strftime("date_partition", "%Y-%m-%d")

CHECK_NOT_NULL_SQL = """
SELECT 'not_null' AS check_name, 'order_id' AS column_name,
       count(*) FILTER (WHERE order_id IS NULL) = 0 AS success,
       count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count
FROM order_landing
"""

CHECK_UNIQUE_SQL = """
WITH g AS (SELECT order_id, count(*) AS n FROM order_landing WHERE order_id IS NOT NULL GROUP BY 1)
SELECT 'unique' AS check_name, 'order_id' AS column_name,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS success,
       (SELECT count(*) FROM order_landing) AS row_count,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS unexpected_count,
       count(*) FILTER (WHERE n > 1) AS repeated_values
FROM g
"""

CHECK_DATE_FORMAT_SQL = f"""
SELECT 'date_format' AS check_name, 'order_created_at' AS column_name, '%Y-%m-%d %H:%M:%S' AS format,
       count(*) FILTER (WHERE NOT {_CREATED_AT_OK}) = 0 AS success,
       count(*) AS row_count, count(*) FILTER (WHERE NOT {_CREATED_AT_OK}) AS unexpected_count
FROM order_landing
"""

CHECK_ROW_COUNT_SQL = """
SELECT 'row_count' AS check_name, CAST(200 AS BIGINT) AS min_rows, CAST(7000 AS BIGINT) AS max_rows,
       count(*) BETWEEN 200 AND 7000 AS success, count(*) AS row_count
FROM order_landing
"""


def _suite_counts_sql(group: str | None) -> str:
    """Per-group counters of the orders suite over order_landing with its creation day."""
    key = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    on = f"ON a.{group} IS NOT DISTINCT FROM u.{group}" if group else "ON true"
    return f"""
WITH s AS (SELECT *, {_DAY} AS date_partition FROM order_landing),
a AS (SELECT {key}count(*) AS row_count,
             count(*) FILTER (WHERE order_id IS NULL) AS c1,
             count(*) FILTER (WHERE NOT {_DAY_OK}) AS c3
      FROM s {by}),
ids AS (SELECT {key}order_id, count(*) AS n FROM s WHERE order_id IS NOT NULL GROUP BY {key}order_id),
u AS (SELECT {key}CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS c2 FROM ids {by})
SELECT a.*, coalesce(u.c2, 0) AS c2 FROM a LEFT JOIN u {on}
"""


QUALITY_SUITE_SQL = f"""
WITH c AS ({_suite_counts_sql(None)}),
r AS (
  SELECT 1 AS check_index, 'not_null' AS check_name, 'order_id' AS column_name, true AS enforced,
         c1 = 0 AS success, row_count, c1 AS unexpected_count FROM c
  UNION ALL SELECT 2, 'unique', 'order_id', true, c2 = 0, row_count, c2 FROM c
  UNION ALL SELECT 3, 'date_format', 'date_partition', true, c3 = 0, row_count, c3 FROM c
  UNION ALL SELECT 4, 'row_count', NULL, false, row_count BETWEEN 400 AND 600, row_count, NULL FROM c)
SELECT CAST(check_index AS INTEGER) AS check_index, check_name, column_name, enforced, success, row_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       bool_and(success) FILTER (WHERE enforced) OVER () AS suite_passed
FROM r
"""

QUALITY_SUITE_BY_DAY_SQL = f"""
WITH c AS ({_suite_counts_sql("date_partition")})
SELECT date_partition, CAST(check_index AS INTEGER) AS check_index, check_name, success, row_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count
FROM (
  SELECT date_partition, 1 AS check_index, 'not_null' AS check_name, c1 = 0 AS success, row_count, c1 AS unexpected_count FROM c
  UNION ALL SELECT date_partition, 2, 'unique', c2 = 0, row_count, c2 FROM c
  UNION ALL SELECT date_partition, 3, 'date_format', c3 = 0, row_count, c3 FROM c
  UNION ALL SELECT date_partition, 4, 'row_count', row_count BETWEEN 200 AND 7000, row_count, NULL FROM c)
"""

GATE_EACH_BATCH_SQL = f"""
WITH c AS ({_suite_counts_sql("source_file")})
SELECT source_file, row_count, c1 AS null_ids, c2 AS repeated_id_rows, c3 AS bad_day_rows,
       c1 = 0 AND c2 = 0 AND c3 = 0 AND row_count BETWEEN 200 AND 7000 AS passed,
       CASE WHEN c1 > 0 THEN 'not_null' WHEN c2 > 0 THEN 'unique' WHEN c3 > 0 THEN 'date_format'
            WHEN row_count NOT BETWEEN 200 AND 7000 THEN 'row_count' END AS first_failed_check
FROM c
"""

RAW_TO_TRUSTED_REPORT_SQL = f"""
WITH c AS ({_suite_counts_sql(None)}),
r AS (
  SELECT 1 AS check_index, 'not_null' AS check_name, 'order_id' AS column_name, c1 = 0 AS success,
         row_count, c1 AS unexpected_count FROM c
  UNION ALL SELECT 2, 'unique', 'order_id', c2 = 0, row_count, c2 FROM c
  UNION ALL SELECT 3, 'date_format', 'date_partition', c3 = 0, row_count, c3 FROM c
  UNION ALL SELECT 4, 'row_count', NULL, row_count BETWEEN 200 AND 7000, row_count, NULL FROM c)
SELECT CAST(check_index AS INTEGER) AS check_index, check_name, column_name, success, row_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       coalesce(check_index = min(check_index) FILTER (WHERE NOT success) OVER (), false) AS first_failure
FROM r
"""

TRUSTED_TO_BUSINESS_REPORT_SQL = """
WITH t AS (SELECT DISTINCT customer_info.customer_id AS customer_id, customer_info.customer_name AS n,
                           customer_info.customer_phone_number AS p FROM order_landing),
ids AS (SELECT customer_id, count(*) AS k FROM t WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT (SELECT count(*) FROM t) AS row_count,
             (SELECT count(*) FROM t WHERE customer_id IS NULL) AS c1,
             (SELECT CAST(coalesce(sum(k) FILTER (WHERE k > 1), 0) AS BIGINT) FROM ids) AS c2),
r AS (
  SELECT 1 AS check_index, 'not_null' AS check_name, c1 = 0 AS success, row_count, c1 AS unexpected_count FROM c
  UNION ALL SELECT 2, 'unique', c2 = 0, row_count, c2 FROM c)
SELECT CAST(check_index AS INTEGER) AS check_index, check_name, 'customer_id' AS column_name, success, row_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       coalesce(check_index = min(check_index) FILTER (WHERE NOT success) OVER (), false) AS first_failure
FROM r
"""
