"""Runnable jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<root>/<table>.parquet``
(``order_landing``, ``order_files``, ``customer_snapshot``,
``product_catalog``, ``registered_fields``, ``registered_partitions``).
Jobs that write zones put them in a fresh folder under the session's
``spark.checkpoint.dir`` (shared storage on a cluster) and return what they
read back or report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timeparse import creation_day
from orderlake.functions.keys import folder_day
from orderlake.operators import approx, baskets, customers, landing, masking, orders, records, reports
from orderlake.operators.clusters import identity_clusters
from orderlake.operators.generate import generate_orders
from orderlake.operators.quality import (
    matches_format,
    not_null,
    notebook_orders_suite,
    orders_suite,
    row_count_between,
    unique,
    validate,
    with_outcome,
    suite_counts,
)
from orderlake.plans import catalog, merging, upkeep, zones
from orderlake.sources import documents
from orderlake.sources.tables import materialize, new_run_folder, order_files, order_landing, read_table, write_parquet

# ---------------------------------------------------------------- customers


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (id, name, phone) customer tuples behind the landed orders."""
    return customers.distinct_customers(order_landing(spark, root))


def project_struct(spark: SparkSession, root: str) -> DataFrame:
    """``customer_info`` of every landed order, duplicates kept."""
    return customers.project_customer_struct(order_landing(spark, root))


def customer_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 customer ids with the most distinct phones (then names), ranked."""
    profile = customers.attribute_cardinality(order_landing(spark, root))
    ranked = customers.rank_conflicts(profile, "dist_phone", "customer_id", 20)
    return ranked.select("rank", "customer_id", "dist_customer_name", "dist_phone")


def customer_conflict_details(spark: SparkSession, root: str) -> DataFrame:
    """Each (name, phone) variant of customer ids that would block the business gate."""
    return customers.conflict_details(order_landing(spark, root))


def customer_conflicts_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Customer profile over normalized names and phones."""
    return customers.normalized_profile(order_landing(spark, root))


def shared_phone_customers(spark: SparkSession, root: str) -> DataFrame:
    """Phone keys shared by several customer ids."""
    return customers.shared_phones(order_landing(spark, root))


def customer_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, unchanged and absent customers against the stored business table."""
    return customers.change_status(order_landing(spark, root), read_table(spark, root, "customer_snapshot"))


def customer_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the month's customers into the stored table and publish the merged table."""
    merged = customers.upsert_customers(order_landing(spark, root), read_table(spark, root, "customer_snapshot"))
    business = new_run_folder(spark, "business-customers")
    db = catalog.new_database(spark)
    return zones.publish_table(spark, merged, business, f"{db}.business_customers_merged")


def customer_merge_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored against merged details of every customer the upsert updates."""
    return customers.merge_audit(order_landing(spark, root), read_table(spark, root, "customer_snapshot"))


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned customer history from the stored snapshot and the orders."""
    return customers.customer_history(
        order_landing(spark, root), read_table(spark, root, "customer_snapshot"), run_folder=new_run_folder(spark, "history")
    )


def customer_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: distinct orders, spend and first and last creation day."""
    return customers.order_stats(order_landing(spark, root))


def new_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Active and first-time customers per creation day."""
    return customers.new_customers_by_day(order_landing(spark, root), read_table(spark, root, "customer_snapshot"))


def top_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the most distinct orders."""
    return customers.top_customers(order_landing(spark, root), 10)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked through shared phones or cards, as connected clusters."""
    return identity_clusters(order_landing(spark, root))


# ---------------------------------------------------------------- raw documents


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Order records of every landed document, unreadable files marked corrupt."""
    return documents.scan_documents(order_files(spark, root), keep=["file_path"])


def json_array_scan(spark: SparkSession, root: str) -> DataFrame:
    """One order per element of documents holding a top-level array."""
    return documents.scan_arrays(order_files(spark, root))


def malformed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable landed files, copied to a quarantine folder."""
    classified = documents.classify_bodies(order_files(spark, root))
    bad = classified.filter(F.col("reason").isNotNull())
    out = new_run_folder(spark, "quarantine-files")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "file_path", "landed_at", F.length("body").cast("int").alias("body_chars"), "reason"
    )


def repeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Files whose content repeats byte for byte under another path."""
    return documents.repeated_bodies(order_files(spark, root))


def merge_landing_areas(spark: SparkSession, root: str) -> DataFrame:
    """Both landing areas, parsed orders and raw documents, as one trusted table under the evolved schema."""
    base = new_run_folder(spark, "merged")
    merging.merge_areas(order_landing(spark, root), order_files(spark, root), f"{base}/trusted/orders", f"{base}/quarantine/files")
    return zones.read_trusted(spark, f"{base}/trusted/orders").select(
        "source_file", "order_id", "date_partition", "order_total", "channel", "customer_info.email"
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields added, removed or retyped in landed documents against the registered raw schema."""
    found = documents.found_schema(order_files(spark, root))
    return catalog.schema_drift(found, read_table(spark, root, "registered_fields"))


def schema_evolve(spark: SparkSession, root: str) -> DataFrame:
    """The registered raw schema merged with the fields of newly landed documents.

    The documents' records are landed as JSON lines by day and the raw table is
    re-registered over them with the merged schema, so old records read with
    NULL in the new fields.
    """
    files = order_files(spark, root)
    registered = read_table(spark, root, "registered_fields")
    base = new_run_folder(spark, "raw-evolved")
    # the raw bodies are read once: records land as compact JSON lines, and the found
    # schema is taken from those lines (one object per line, broken bodies already gone)
    zones.land_json(documents.record_lines(files).withColumnRenamed("value", "document"), f"{base}/raw/orders")
    lines = spark.read.text(f"{base}/raw/orders", recursiveFileLookup=True).select(F.col("value").alias("body"))
    merged = catalog.merged_fields(documents.found_schema(lines), registered)
    merged.write.mode("errorifexists").parquet(f"{base}/merged_fields")
    merged = spark.read.parquet(f"{base}/merged_fields")
    schema = catalog.evolved_schema(merged, registered)
    db = catalog.new_database(spark)
    catalog.register_json_table(spark, db, "raw_orders", f"{base}/raw/orders", schema, partition_column="day")
    return merged


# ---------------------------------------------------------------- orders


def derive_date_partition(spark: SparkSession, root: str) -> DataFrame:
    """Every landed order with its trusted day from the creation time."""
    return order_landing(spark, root).select(
        "order_id", "source_file", "order_created_at", creation_day("order_created_at").alias("date_partition")
    )


def dedupe_resent_orders(spark: SparkSession, root: str) -> DataFrame:
    """The earliest landed copy of each order id; kept rows are written to the trusted zone."""
    base = new_run_folder(spark, "dedupe")
    kept = materialize(orders.dedupe_orders(order_landing(spark, root)), f"{base}/kept")
    zones.write_trusted(kept.drop("copies"), f"{base}/trusted/orders")
    customer, product = F.col("customer_info.customer_id"), F.col("product_info.product_id")
    return kept.select(
        "order_id", "source_file", "landed_at", "order_created_at", "order_total", customer, product, "copies"
    )


def repeated_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids occurring more than once, classified by kind of repeat."""
    return orders.repeated_order_ids(order_landing(spark, root))


def double_checkout_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders probably placed twice: same customer and product within ten minutes under another id."""
    return landing.double_checkouts(order_landing(spark, root))


def reconcile_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file against the sender's account of it."""
    return landing.reconcile_files(order_landing(spark, root), read_table(spark, root, "landing_manifest"))


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """The totals paid for each catalog product, with the first day of each."""
    return reports.price_changes(order_landing(spark, root), read_table(spark, root, "product_catalog"))


def misfiled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders in a raw folder of another day than their creation day."""
    return orders.misfiled_orders(order_landing(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows per creation day and landing delay in days."""
    return orders.late_arrivals(order_landing(spark, root))


def landing_sla_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per raw folder day and hour, and the share landing over 24 hours after creation."""
    return orders.landing_latency_by_hour(order_landing(spark, root), 24)


def reconcile_zones(spark: SparkSession, root: str) -> DataFrame:
    """Rows and totals by raw folder day against creation day."""
    return orders.reconcile_zones(order_landing(spark, root))


def quarantine_invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows to the trusted zone, all others to quarantine with a reason."""
    base = new_run_folder(spark, "quarantine-split")
    status = zones.split_quarantine(order_landing(spark, root), f"{base}/trusted/orders", f"{base}/quarantine/orders", rebalance=False)
    return status.select("order_id", "source_file", "landed_at", "date_partition", "status")


REPROCESS_DAYS = ["2023-05-10", "2023-05-11", "2023-05-12"]


def reprocess_days(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild three day partitions of a trusted zone from all landed rows."""
    landed = order_landing(spark, root)
    trusted = f"{new_run_folder(spark, 'trusted-reprocess')}/orders"
    zones.write_trusted(landed, trusted)
    zones.reprocess_days(landed, trusted, REPROCESS_DAYS)
    return (
        zones.read_trusted(spark, trusted)
        .filter(F.col("date_partition").isin(*REPROCESS_DAYS))
        .select("order_id", "source_file", "landed_at", "date_partition")
    )


def trusted_partition_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the trusted zone from every landed row and report files, rows and bytes per day."""
    trusted = f"{new_run_folder(spark, 'trusted')}/orders"
    zones.write_trusted(order_landing(spark, root), trusted)
    return zones.partition_files(spark, trusted)


def compact_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Fill a raw zone with small JSON files, compact each day folder, and report what the folders hold."""
    raw = f"{new_run_folder(spark, 'raw')}/orders"
    landed = order_landing(spark, root).withColumn("folder_day", folder_day("source_file"))
    documents_by_day = zones.whole_documents(landed.drop("folder_day")).select(folder_day("source_file").alias("day"), "value")
    documents_by_day.write.partitionBy("day").text(raw, compression="gzip")
    zones.compact_raw_zone(spark, raw, compression="gzip")
    return landed.groupBy("folder_day").agg(F.count_distinct("source_file").alias("source_files"), F.count("*").alias("row_count"))


def flatten_orders(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders with every leaf as a top-level column."""
    return records.flatten_record(order_landing(spark, root), keep=["source_file", "landed_at"]).select(
        "order_id", "order_total", *FLAT_LEAVES, "order_created_at", "source_file", "landed_at"
    )


FLAT_LEAVES = [
    "product_id", "product_description", "customer_id", "customer_name", "customer_phone_number",
    "payment_type", "card_number", "provider", "expire", "security_code",
    "zip_code", "country", "state", "city", "street", "number",
]


# ---------------------------------------------------------------- quality


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return orders.with_date_partition(order_landing(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null check of order_id."""
    report = validate(order_landing(spark, root), [not_null("order_id")])
    return report.select("check_name", "column_name", "success", "row_count", "unexpected_count")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness check of order_id."""
    report = validate(order_landing(spark, root), [unique("order_id")])
    return report.select("check_name", "column_name", "success", "row_count", "unexpected_count", "repeated_values")


def check_date_format(spark: SparkSession, root: str) -> DataFrame:
    """strftime format check of order_created_at."""
    report = validate(order_landing(spark, root), [matches_format("order_created_at", "%Y-%m-%d %H:%M:%S")])
    return report.select("check_name", "column_name", "format", "success", "row_count", "unexpected_count")


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count check with bounds 200 and 7,000."""
    report = validate(order_landing(spark, root), [row_count_between(200, 7000)])
    return report.select("check_name", "min_rows", "max_rows", "success", "row_count")


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The notebook's orders suite in one pass, the row count reported but not enforced."""
    report = validate(_staged(spark, root), notebook_orders_suite())
    return report.select(
        "check_index", "check_name", "column_name", "enforced", "success", "row_count", "unexpected_count", "suite_passed"
    )


def quality_suite_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The orders suite per creation-day partition."""
    report = validate(_staged(spark, root), orders_suite(200, 7000), by=["date_partition"])
    return report.select("date_partition", "check_index", "check_name", "success", "row_count", "unexpected_count")


def gate_each_landing_batch(spark: SparkSession, root: str) -> DataFrame:
    """The orders gate per landed file, with the first failing check."""
    checks = orders_suite(200, 7000)
    counts = with_outcome(suite_counts(_staged(spark, root), checks, by=["source_file"]), checks)
    return counts.select(
        "source_file",
        "row_count",
        F.col("c1_unexpected").alias("null_ids"),
        F.col("c2_unexpected").alias("repeated_id_rows"),
        F.col("c3_unexpected").alias("bad_day_rows"),
        "passed",
        "first_failed_check",
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and blanks of every leaf of the order record."""
    return reports.null_profile(order_landing(spark, root))


def date_format_violations(spark: SparkSession, root: str) -> DataFrame:
    """Creation-time strings outside the exact layout, with frequency and readability."""
    return reports.date_format_violations(order_landing(spark, root))


# ---------------------------------------------------------------- reporting


def daily_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, ids, customers, revenue and average ticket per creation day."""
    return reports.daily_summary(order_landing(spark, root))


def revenue_by_product_day(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per product and creation day, with catalog descriptions."""
    return reports.revenue_by_product_day(order_landing(spark, root), read_table(spark, root, "product_catalog"))


def orders_by_state_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per delivery state and creation day."""
    return reports.orders_by_state_day(order_landing(spark, root))


def payment_provider_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and share per payment type and provider."""
    return reports.payment_mix(order_landing(spark, root))


def order_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose total differs from their product's list price."""
    return reports.total_mismatches(order_landing(spark, root), read_table(spark, root, "product_catalog"))


def unknown_product_orders(spark: SparkSession, root: str) -> DataFrame:
    """Product ids missing from the catalog."""
    return reports.unknown_products(order_landing(spark, root), read_table(spark, root, "product_catalog"))


def product_id_description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog products described differently by orders."""
    return reports.description_conflicts(order_landing(spark, root), read_table(spark, root, "product_catalog"))


# ---------------------------------------------------------------- approximate


def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per creation day."""
    return approx.distinct_customers_by_day(order_landing(spark, root))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile totals per creation day."""
    return approx.order_total_quantiles(order_landing(spark, root))


def approx_top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding at least 1% of all order rows."""
    return approx.heavy_customers(order_landing(spark, root), 0.01)


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of every leaf of the order record."""
    return approx.column_cardinality(order_landing(spark, root))


# ---------------------------------------------------------------- zones and catalog


def raw_to_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Gate the landed batch on the orders suite and write the trusted zone when it passes."""
    trusted = f"{new_run_folder(spark, 'trusted')}/orders"
    result = zones.refine_orders(order_landing(spark, root), trusted, 200, 7000, raise_on_reject=False)
    return _report_frame(spark, result.report, ["check_index", "check_name", "column_name", "success", "row_count", "unexpected_count", "first_failure"])


def trusted_to_business(spark: SparkSession, root: str) -> DataFrame:
    """Build the business customer table from a trusted zone of every landed row, gated."""
    base = new_run_folder(spark, "zones")
    zones.write_trusted(order_landing(spark, root), f"{base}/trusted/orders")
    result = zones.build_customers(spark, f"{base}/trusted/orders", f"{base}/business/customers", raise_on_reject=False)
    return _report_frame(spark, result.report, ["check_index", "check_name", "column_name", "success", "row_count", "unexpected_count", "first_failure"])


def _report_frame(spark: SparkSession, report: list[dict], columns: list[str]) -> DataFrame:
    schema = (
        "check_index int, check_name string, column_name string, success boolean, "
        "row_count bigint, unexpected_count bigint, first_failure boolean"
    )
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in report], schema)


def query_registered_tables(spark: SparkSession, root: str) -> DataFrame:
    """One day of the registered trusted orders table, queried by name in SQL."""
    base = new_run_folder(spark, "zones")
    path = f"{base}/trusted/orders"
    staged = zones.write_trusted(order_landing(spark, root), path)
    db = catalog.new_database(spark)
    name = catalog.register_parquet_table(spark, db, "trusted_orders", path, staged.schema, ["date_partition"])
    return spark.sql(
        f"SELECT order_id, customer_info.customer_id AS customer_id, order_total, order_created_at "
        f"FROM {name} WHERE date_partition = '2023-05-15'"
    )


def register_zone_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register raw, trusted and business zones and count rows per table and partition by name."""
    landed = order_landing(spark, root)
    base = new_run_folder(spark, "zones")
    raw_root, trusted_path, business_path = f"{base}/raw/orders", f"{base}/trusted/orders", f"{base}/business/customers"
    staged = zones.write_trusted(landed, trusted_path)
    # read back grouped by creation day, which is near the folder day: the raw zone needs no shuffle of its own
    raw_docs = zones.order_documents(zones.read_trusted(spark, trusted_path)).withColumn("day", folder_day("source_file"))
    zones.land_json(raw_docs, raw_root, compression="gzip", grouped=True)
    customers.distinct_customers(landed).write.mode("overwrite").parquet(business_path)
    db = catalog.new_database(spark)
    raw = catalog.register_json_table(spark, db, "raw_orders", raw_root, partition_column="day")
    trusted = catalog.register_parquet_table(spark, db, "trusted_orders", trusted_path, staged.schema, ["date_partition"])
    business = catalog.register_parquet_table(spark, db, "business_customers", business_path)
    # one statement per table, exported next to the zones so the catalog can be rebuilt elsewhere
    statements = [(name, catalog.table_ddl(spark, name)) for name in (raw, trusted, business)]
    spark.createDataFrame(statements, "table_name string, ddl string").write.mode("errorifexists").json(f"{base}/ddl")
    return (
        catalog.partition_counts(spark, raw, "day")
        .unionByName(catalog.partition_counts(spark, trusted, "date_partition"))
        .unionByName(catalog.partition_counts(spark, business, None))
    )


def missing_partition_report(spark: SparkSession, root: str) -> DataFrame:
    """Registered partitions whose day has no data."""
    return catalog.missing_partitions(read_table(spark, root, "registered_partitions"), order_landing(spark, root))


def export_table_ddl(spark: SparkSession, root: str) -> DataFrame:
    """A CREATE TABLE statement per registered zone table."""
    return catalog.registered_ddl(read_table(spark, root, "registered_fields"))


# ---------------------------------------------------------------- changes to filled zones


#: The reseller account behind a tenth of all orders.
RESELLER = "5f0c9a7e-3b21-4d6e-8a44-c0ffee5a1e00"


def erase_customer(spark: SparkSession, root: str) -> DataFrame:
    """Fill the three zones, erase one customer from them and report the changed partitions."""
    landed = order_landing(spark, root)
    base = new_run_folder(spark, "erasure")
    # both zones are filled as the rows come, without a shuffle; the more files of a day are no burden to a rewrite
    documents_by_day = zones.whole_documents(landed).select(folder_day("source_file").alias("day"), "value")
    documents_by_day.write.partitionBy("day").text(f"{base}/raw/orders", compression="gzip")
    zones.write_trusted(landed, f"{base}/trusted/orders", rebalance=False)
    read_table(spark, root, "customer_snapshot").write.parquet(f"{base}/business/customers")
    return upkeep.erase_customer(
        spark, RESELLER, f"{base}/raw/orders", f"{base}/trusted/orders", f"{base}/business/customers", raw_compression="gzip"
    )


def quarantine_release(spark: SparkSession, root: str) -> DataFrame:
    """Split the landed orders into trusted and quarantined ones, then admit those that a resend settled."""
    base = new_run_folder(spark, "release")
    trusted, quarantine = f"{base}/trusted/orders", f"{base}/quarantine/orders"
    zones.split_quarantine(order_landing(spark, root), trusted, quarantine, rebalance=False)
    released = upkeep.release_quarantined(spark, read_table(spark, root, "order_resends"), trusted, quarantine, base)
    return released.select("order_id", "reason", "held_rows", "source_file", "landed_at", "record.order_total", "date_partition")


def publish_masked_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders without personal data, written to a zone of their own by creation day.

    The key behind the customer tokens is the setting ``spark.orderlake.secret.masking``
    (Spark hides settings with "secret" in their name from its logs). Without it
    a key that everybody knows is used, which is fit for trials only.
    """
    key = spark.conf.get("spark.orderlake.secret.masking", "for trials only")
    published = f"{new_run_folder(spark, 'published')}/orders"
    masked = masking.masked_orders(order_landing(spark, root), key)
    write_parquet(masked, published, partition_by=["date_partition"])
    return zones.read_trusted(spark, published).select(masked.columns)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How many customers bought both products of every pair."""
    return baskets.bought_together(baskets.purchases(order_landing(spark, root), read_table(spark, root, "product_catalog")))


# ---------------------------------------------------------------- generation and landing


def generate_month(spark: SparkSession, root: str) -> DataFrame:
    """A stand-in month: 200 orders a day for 31 days from the catalog."""
    return generate_orders(spark, read_table(spark, root, "product_catalog"), "2023-05-01", 31, 200, seed=42)


def land_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Land readable orders as JSON by creation day; return each order's key and document."""
    manifest = zones.landing_manifest(order_landing(spark, root))
    zones.land_json(manifest, f"{new_run_folder(spark, 'raw-landed')}/raw/orders", compression="gzip", grouped=True)
    return manifest
