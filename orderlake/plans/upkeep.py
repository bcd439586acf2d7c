"""Changes to zones that already hold data: erasing a customer, releasing quarantined orders.

Only the partitions that change are rewritten. Every job can be stopped at any
point and run again: what was done already is found to be done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.keys import duckdb_folder_day
from orderlake.functions.timeparse import creation_day, duckdb_creation_day
from orderlake.plans.replacement import finish_replacements, has_value, replace_partitions
from orderlake.schemas import RECORD_FIELDS
from orderlake.sources.tables import materialize

#: What an order holds about its customer.
PERSONAL_FIELDS = ("customer_info", "payment_info", "delivery_address")
_REPORT = "zone string, partition_value string, rows_before long, rows_changed long"


def _without_members(document: str, members: tuple[str, ...]) -> Column:
    """A JSON object with some members set to null; all others keep their values, known or not."""
    fields = F.try_variant_get(F.parse_json(document), "$", "map<string,variant>")
    return F.to_json(F.transform_values(fields, lambda name, value: F.when(name.isin(*members), F.parse_json(F.lit("null"))).otherwise(value)))


def _changed_partitions(rows: DataFrame, column: str | None, matches: Column) -> list:
    """(partition, rows, matching rows) of the partitions with a matching row."""
    value = F.col(column).cast("string") if column else F.lit(None).cast("string")
    counts = rows.groupBy(value.alias("value")).agg(F.count("*").alias("rows"), F.count_if(matches).alias("found"))
    return counts.filter(F.col("found") > 0).collect()


def erase_customer(
    spark: SparkSession,
    customer_id: str,
    raw_path: str,
    trusted_path: str,
    business_path: str,
    raw_column: str = "day",
    trusted_column: str = "date_partition",
    raw_compression: str | None = None,
) -> DataFrame:
    """Remove what the zones hold about one customer, keeping the orders.

    In the raw zone (JSON, one record a line) and the trusted zone the customer's
    orders stay, but name no customer, payment or address any more. The customer's
    row leaves the business table. Ids compare exactly.

    Returns one row per changed partition: zone, partition_value (null for the
    business table), rows_before and rows_changed. A second run returns no rows.
    Fields that the declared schema does not know are kept, and records of
    other customers stay as they are, to the byte in the raw zone. Changed raw
    partitions are written with ``raw_compression`` ("gzip", or none).
    """
    for zone in (raw_path, trusted_path, business_path):
        finish_replacements(spark, zone)
    report = []

    raw = spark.read.text(raw_path)
    matches = F.get_json_object("value", "$.customer_info.customer_id") == customer_id
    cleared = F.when(matches, _without_members("value", PERSONAL_FIELDS)).otherwise(F.col("value"))
    report += _rewrite("raw", raw, raw_path, raw_column, matches, raw.withColumn("value", cleared), "text", raw_compression)

    trusted = spark.read.parquet(trusted_path)
    matches = F.col("customer_info.customer_id") == customer_id
    nulls = {name: F.when(~F.coalesce(matches, F.lit(False)), F.col(name)) for name in PERSONAL_FIELDS}
    report += _rewrite("trusted", trusted, trusted_path, trusted_column, matches, trusted.withColumns(nulls))

    business = spark.read.parquet(business_path)
    matches = F.col("customer_id") == customer_id
    report += _rewrite("business", business, business_path, None, matches, business.filter(~F.coalesce(matches, F.lit(False))))
    return spark.createDataFrame(report, _REPORT)


def _rewrite(zone: str, rows: DataFrame, path: str, column: str | None, matches: Column, new: DataFrame, file_format: str = "parquet", compression: str | None = None) -> list[tuple]:
    """Replace the partitions that hold a match by their ``new`` rows; returns the report on them."""
    changed = _changed_partitions(rows, column, matches)
    if changed:
        values = [row["value"] for row in changed]
        rows = new.filter(has_value(column, values)) if column else new
        replace_partitions(rows, path, column, values, file_format, compression=compression, grouped=True)
    return [(zone, row["value"], row["rows"], row["found"]) for row in changed]


def releasable_orders(held: DataFrame, resends: DataFrame) -> DataFrame:
    """Quarantined orders whose last resend settles their problem, with the record to admit.

    ``held`` has the quarantined rows with their ``status``; of these, orders with
    conflicting records or an unreadable creation time can be released. The resends
    that count are those that landed last, after all rows held; they must agree in
    content and have a readable creation day. One row per order: order_id, reason,
    held_rows, and from the resend source_file, landed_at, date_partition and
    ``record``, a struct of the record fields.
    """
    orders = (
        held.filter(F.col("status").isin("conflicting_order_id", "unreadable_created_at") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("status").alias("reason"), F.count("*").alias("held_rows"), F.max("landed_at").alias("held_until"))
    )
    record = F.struct(*RECORD_FIELDS)
    # copies collapse first; of each order the rows that landed last have the greatest (time, ...)
    sent = resends.filter("order_id is not null").groupBy("order_id", "landed_at").agg(
        F.min("source_file").alias("source_file"), F.min(record).alias("record"), F.max(record).alias("other")
    )
    last = sent.groupBy("order_id").agg(F.max(F.struct("landed_at", "source_file", "record", "other")).alias("last"))
    day = creation_day("last.record.order_created_at")
    released = orders.join(last, "order_id").filter(
        (F.col("last.landed_at") > F.col("held_until")) & F.col("last.record").eqNullSafe(F.col("last.other")) & day.isNotNull()
    )
    return released.select("order_id", "reason", "held_rows", "last.source_file", "last.landed_at", day.alias("date_partition"), "last.record")


def release_quarantined(spark: SparkSession, resends: DataFrame, trusted_path: str, quarantine_path: str, work: str) -> DataFrame:
    """Admit quarantined orders that a resend has settled to the trusted zone, once each.

    The quarantine is partitioned by ``status``, the trusted zone by
    ``date_partition``. Orders are added to the trusted zone first and leave the
    quarantine after. A run that stops in between is made good by the next one,
    which adds only those not there yet. ``work`` is a new folder for the list of
    released orders, which is returned.
    """
    finish_replacements(spark, quarantine_path)
    held = spark.read.parquet(quarantine_path)
    released = materialize(releasable_orders(held, resends), f"{work}/released")

    trusted = spark.read.parquet(trusted_path)
    there = trusted.select("order_id").join(released.select("order_id"), "order_id", "left_semi").distinct()
    admitted = released.select("record.*", "source_file", "landed_at", "date_partition").join(there, "order_id", "left_anti")
    # written down before the zone that it was compared with changes
    admitted = materialize(admitted.select(*RECORD_FIELDS, "source_file", "landed_at", "date_partition"), f"{work}/admitted")
    admitted.hint("rebalance", "date_partition").write.mode("append").partitionBy("date_partition").parquet(trusted_path)

    reasons = [row["reason"] for row in released.select("reason").distinct().collect()]
    if reasons:
        kept = held.filter(F.col("status").isin(reasons)).join(released.select("order_id"), "order_id", "left_anti")
        replace_partitions(kept.select(held.columns), quarantine_path, "status", reasons)
    return released


# ---------------------------------------------------------------- reference SQL (DuckDB)


def erasure_sql(customer_id: str) -> str:
    """The report on erasing a customer from zones that hold all landed orders and the customer snapshot."""
    found = f"count(*) FILTER (WHERE customer_info.customer_id = '{customer_id}')"
    return f"""
SELECT 'raw' AS zone, {duckdb_folder_day("source_file")} AS partition_value, count(*) AS rows_before, {found} AS rows_changed
FROM order_landing GROUP BY 2 HAVING {found} > 0
UNION ALL
SELECT 'trusted', {duckdb_creation_day("order_created_at")}, count(*), {found} FROM order_landing GROUP BY 2 HAVING {found} > 0
UNION ALL
SELECT 'business', NULL, count(*), count(*) FILTER (WHERE customer_id = '{customer_id}') FROM customer_snapshot
HAVING count(*) FILTER (WHERE customer_id = '{customer_id}') > 0
"""


_CONTENT = "(" + ", ".join(RECORD_FIELDS) + ")"

RELEASED_ORDERS_SQL = f"""
WITH held AS (
  SELECT order_id, count(*) AS held_rows, max(landed_at) AS until, count(DISTINCT {_CONTENT}) AS contents,
         max({duckdb_creation_day("order_created_at")}) AS day
  FROM order_landing WHERE order_id IS NOT NULL GROUP BY 1),
later AS (
  SELECT r.*, h.held_rows, h.contents, max(r.landed_at) OVER (PARTITION BY r.order_id) AS newest
  FROM order_resends r JOIN held h ON r.order_id = h.order_id AND r.landed_at > h.until
  WHERE h.contents > 1 OR h.day IS NULL)
SELECT order_id, CASE WHEN any_value(contents) > 1 THEN 'conflicting_order_id' ELSE 'unreadable_created_at' END AS reason,
       any_value(held_rows) AS held_rows, min(source_file) AS source_file, any_value(landed_at) AS landed_at,
       any_value(order_total) AS order_total, max({duckdb_creation_day("order_created_at")}) AS date_partition
FROM later WHERE landed_at = newest
GROUP BY order_id HAVING count(DISTINCT {_CONTENT}) = 1 AND max({duckdb_creation_day("order_created_at")}) IS NOT NULL
"""
