"""Zone-to-zone jobs: raw to trusted, trusted to business, partial rebuilds, quarantine, landing.

Each job reads its input lazily, evaluates the quality gate from one pass
over it, and only then writes. The gate's verdict reaches the driver as one
small row per check; the records never do. Writes replace whole tables (or
only the named day partitions), so a rerun with the same input gives the same
output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timeparse import creation_day, duckdb_creation_day
from orderlake.operators.customers import distinct_customers
from orderlake.operators.orders import quarantine_status, with_date_partition
from orderlake.operators.quality import (
    Check,
    QualityGateError,
    customers_suite,
    orders_suite,
    raise_on_failure,
    validate,
)
from orderlake.plans.replacement import finish_replacements, replace_partitions
from orderlake.schemas import RECORD_FIELDS
from orderlake.sources.tables import name_bare_folders, new_run_folder, read_json, read_parquet, write_parquet


@dataclass
class GateResult:
    """Outcome of a gated job: the check report (one dict per check) and whether it was written."""

    report: list[dict]
    written: bool
    error: QualityGateError | None = None


def _evaluate(df: DataFrame, checks: list[Check]) -> list[dict]:
    return [r.asDict() for r in validate(df, checks).orderBy("check_index").collect()]


def refine_orders(
    raw: DataFrame,
    trusted_path: str,
    min_rows: int = 200,
    max_rows: int = 7000,
    raise_on_reject: bool = True,
) -> GateResult:
    """Raw orders to the trusted zone: add ``date_partition``, gate, write one folder per day.

    The day comes from the record's creation time, never from its folder. All
    four checks of the orders suite are evaluated before any is acted on; on a
    failure nothing is written and the previous trusted output stays as it was.
    The write keeps every row and column.
    """
    staged = with_date_partition(raw)
    checks = orders_suite(min_rows, max_rows)
    report = _evaluate(staged, checks)
    try:
        raise_on_failure(report, checks)
    except QualityGateError as err:
        if raise_on_reject:
            raise
        return GateResult(report, False, err)
    write_parquet(staged, trusted_path, partition_by=["date_partition"])
    return GateResult(report, True)


def refine_folder(
    spark: SparkSession, raw_path: str, trusted_path: str, business_path: str, min_rows: int = 200, max_rows: int = 7000
) -> None:
    """Raw JSON orders to the trusted zone, and from there to the business customer table.

    Reads every JSON file in the day folders under ``raw_path`` and keeps the
    file's name as ``source_file``. A failed check raises ``QualityGateError``
    and leaves the data of its zone as it was.
    """
    raw = read_json(spark, raw_path, recursive=True).withColumn("source_file", F.col("_metadata.file_path"))
    refine_orders(raw, trusted_path, min_rows, max_rows)
    build_customers(spark, trusted_path, business_path)


def read_trusted(spark: SparkSession, trusted_path: str) -> DataFrame:
    """Trusted orders with ``date_partition`` as ``yyyy-MM-dd`` text (partition discovery reads it as a date)."""
    df = read_parquet(spark, trusted_path)
    return df.withColumn("date_partition", F.col("date_partition").cast("string"))


def build_customers(
    spark: SparkSession, trusted_path: str, business_path: str, raise_on_reject: bool = True
) -> GateResult:
    """Trusted orders to the business customer table.

    Lifts the three customer leaves, removes repeated tuples, gates on the id
    being present and unique (so an id with two phones blocks the table), then
    overwrites the unpartitioned table. Only the customer columns are read
    from the trusted files.
    """
    customers = distinct_customers(read_trusted(spark, trusted_path))
    checks = customers_suite()
    report = _evaluate(customers, checks)
    try:
        raise_on_failure(report, checks)
    except QualityGateError as err:
        if raise_on_reject:
            raise
        return GateResult(report, False, err)
    write_parquet(customers, business_path)
    return GateResult(report, True)


def write_trusted(orders: DataFrame, trusted_path: str, rebalance: bool = True) -> DataFrame:
    """Write every row with its ``date_partition`` as the trusted zone, without a gate; returns the staged rows."""
    staged = with_date_partition(orders)
    write_parquet(staged, trusted_path, partition_by=["date_partition"], rebalance=rebalance)
    return staged


def reprocess_days(orders: DataFrame, trusted_path: str, days: list[str]) -> DataFrame:
    """Rebuild only the given day partitions of the trusted zone from all landed rows.

    Rows are chosen by creation day, whatever folder or landing time they came
    from. The partition filter is a literal list, and the overwrite is
    dynamic, so every other existing day folder is left as it is. A day that
    has no rows any more is overwritten by an empty partition.
    """
    staged = with_date_partition(orders).filter(F.col("date_partition").isin(*days))
    (
        staged.hint("rebalance", "date_partition")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_partition")
        .parquet(trusted_path)
    )
    held = {row["date_partition"] for row in staged.select("date_partition").distinct().collect()}
    for day in sorted(set(days) - held):
        empty = staged.drop("date_partition").limit(0)
        empty.write.mode("overwrite").parquet(f"{trusted_path.rstrip('/')}/date_partition={day}")
    return staged


def split_quarantine(orders: DataFrame, trusted_path: str, quarantine_path: str, rebalance: bool = True) -> DataFrame:
    """Write valid rows to the trusted zone by day and every other row, with its status, to quarantine.

    Returns the status of every input row; together the two outputs hold each
    input row exactly once. Without ``rebalance`` valid rows are not moved, and
    each task writes a file for every day it meets.
    """
    # only rows whose id repeats are staged with their status; all others have it as soon as they are read
    status = quarantine_status(orders, staging=f"{quarantine_path.rstrip('/')}_staging")
    valid = status.filter(F.col("status") == "valid").drop("status")
    rejected = status.filter(F.col("status") != "valid")
    write_parquet(valid, trusted_path, partition_by=["date_partition"], rebalance=rebalance)
    write_parquet(rejected, quarantine_path, partition_by=["status"])
    return status


def order_documents(orders: DataFrame) -> DataFrame:
    """Each order as one JSON document: the seven record fields in record order, NULLs written out,
    accents and leading zeros as they are."""
    doc = F.to_json(F.struct(*[F.col(f) for f in RECORD_FIELDS]), {"ignoreNullFields": "false"})
    return orders.withColumn("document", doc)


def whole_documents(orders: DataFrame) -> DataFrame:
    """Each landed row with all its columns as one JSON document ``value``, NULLs written out, to the microsecond."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return orders.withColumn("value", F.to_json(F.struct(*orders.columns), options))


def landing_manifest(orders: DataFrame) -> DataFrame:
    """Raw-zone key and document of every order with a readable creation day.

    Keys are ``raw/orders/<day>/<day>-<n>.json`` with ``n`` numbering the
    day's orders from 0 by id (NULL last), then document, written with at
    least two digits. The documents are moved once, to sorted ranges of about
    equal size; many copies of one order may fill several ranges. They are stored
    with their place in the range, from which the number follows by the sizes of
    the day's ranges before. The result is read from there, grouped by day.
    """
    docs = order_documents(orders).withColumn("day", creation_day(F.col("order_created_at"))).filter(
        F.col("day").isNotNull()
    )
    order = [F.col("day").asc(), F.col("order_id").asc_nulls_last(), F.col("document").asc()]
    ranges = docs.select("order_id", "day", "document", F.monotonically_increasing_id().alias("copy")).repartitionByRange(*order, "copy")
    # counts up within a range; the range's number stands in the bits from 33 on
    placed = ranges.drop("copy").sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    stored = f"{new_run_folder(orders.sparkSession, 'landing-ranges')}/orders"
    placed.write.mode("errorifexists").option("compression", "zstd").parquet(stored)
    placed = orders.sparkSession.read.parquet(stored).withColumn("range", F.shiftright("place", 33))
    sizes = placed.groupBy("day", "range").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("day").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("day", "range", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"))
    numbered = placed.join(F.broadcast(starts), ["day", "range"]).withColumn("n", F.col("place") + F.col("shift"))
    return numbered.select(
        "order_id",
        "day",
        F.format_string("raw/orders/%s/%s-%02d.json", F.col("day"), F.col("day"), F.col("n")).alias("object_key"),
        "document",
    )


def land_json(
    docs: DataFrame,
    raw_root: str,
    day_col: str = "day",
    max_records_per_file: int = 100_000,
    compression: str | None = None,
    grouped: bool = False,
) -> None:
    """Write documents as UTF-8 JSON lines, one bare folder ``<day>`` per day, under ``raw_root``.

    The data is rebalanced on the day first, so a busy day is split over
    several tasks and files instead of one. Documents read from files that are
    ``grouped`` by about the same day are written as they come, without a shuffle.
    With the ``compression`` "gzip" files take about a seventh of the space, and
    Spark and other readers of JSON unpack them by themselves. Spark names the folders
    ``<column>=<day>``; they are renamed once all files are complete. Documents
    without a day, or with one that Spark would take for a hidden folder, go to
    the folder ``undated``.
    """
    named = docs.select(F.when(F.col(day_col).rlike("^[^_.]"), F.col(day_col)).otherwise("undated").alias(day_col), "document")
    (
        (named if grouped else named.hint("rebalance", day_col))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("compression", compression or "none")
        .partitionBy(day_col)
        .text(raw_root)
    )
    name_bare_folders(docs.sparkSession, raw_root, day_col)


def compact_raw_zone(
    spark: SparkSession, raw_path: str, day_col: str = "day", max_records_per_file: int = 100_000, compression: str | None = None
) -> None:
    """Rewrite the many small JSON files of each day folder as few large ones.

    Every line stays as it is, to the byte, and in its folder. A folder's files are
    replaced once all new ones are complete; a run that stops in between is
    finished by the next. The new files are gzipped with the ``compression`` "gzip".
    """
    finish_replacements(spark, raw_path)
    lines = spark.read.text(raw_path)
    days = [row[0] for row in lines.select(F.col(day_col).cast("string")).distinct().collect()]
    replace_partitions(lines, raw_path, day_col, days, "text", max_records_per_file, compression)


def publish_table(spark: SparkSession, df: DataFrame, table_root: str, table_name: str | None = None) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``table_root`` and return it read back.

    Each publication writes a complete new version folder first. With a
    ``table_name`` the catalog table is then pointed at that folder in one
    metadata change, so readers of the table see the old version or the new
    one, never a half-written table; earlier versions stay on storage. Writing
    the same input again gives an identical version.
    """
    import uuid

    version = f"{table_root.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(version)
    if table_name is not None:
        if spark.catalog.tableExists(table_name):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{version}'")
            spark.catalog.refreshTable(table_name)
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            spark.sql(f"CREATE TABLE {table_name} ({cols}) USING parquet LOCATION '{version}'")
        return spark.table(table_name)
    return spark.read.parquet(version)


def partition_files(spark: SparkSession, table_path: str, partition_column: str = "date_partition") -> DataFrame:
    """Files, rows and bytes per partition of a written Parquet table, to see where compaction pays off.

    Read from the files' own metadata columns; only the partition column is
    scanned, and per-file sizes are combined per partition by an aggregate.
    """
    df = spark.read.parquet(table_path)
    per_file = df.groupBy(
        F.col(partition_column).cast("string").alias("partition_value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).agg(F.count("*").alias("rows"))
    return per_file.groupBy("partition_value").agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.sum("file_size").alias("bytes"),
        F.min("rows").alias("min_file_rows"),
        F.max("rows").alias("max_file_rows"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The landing manifest of the readable orders over the order_landing view: keys
# numbered per creation day by order id (NULL last), then document.

LANDING_MANIFEST_SQL = f"""
WITH d AS (
  SELECT order_id, {duckdb_creation_day("order_created_at")} AS day,
         to_json(struct_pack(order_id := order_id, order_total := order_total, product_info := product_info,
                             customer_info := customer_info, payment_info := payment_info,
                             delivery_address := delivery_address, order_created_at := order_created_at)) AS document
  FROM order_landing)
SELECT order_id, day,
       printf('raw/orders/%s/%s-%02d.json', day, day,
              row_number() OVER (PARTITION BY day ORDER BY order_id ASC NULLS LAST, document ASC) - 1) AS object_key,
       CAST(document AS VARCHAR) AS document
FROM d WHERE day IS NOT NULL
"""
