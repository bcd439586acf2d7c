"""Each query against its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from compare import diff
from orderlake import jobs
from orderlake.operators import baskets, customers, orders, quality, reports
from orderlake.plans import catalog, merging, upkeep, zones
from orderlake.sources import documents

PAIRS = {
    "distinct_customers": (jobs.distinct_customers, customers.DISTINCT_CUSTOMERS_SQL),
    "project_struct": (jobs.project_struct, customers.PROJECT_STRUCT_SQL),
    "customer_conflict_details": (jobs.customer_conflict_details, customers.CONFLICT_DETAILS_SQL),
    "customer_conflicts_normalized": (jobs.customer_conflicts_normalized, customers.NORMALIZED_PROFILE_SQL),
    "shared_phone_customers": (jobs.shared_phone_customers, customers.SHARED_PHONES_SQL),
    "customer_change_detection": (jobs.customer_change_detection, customers.CHANGE_STATUS_SQL),
    "customer_upsert_merge": (jobs.customer_upsert_merge, customers.UPSERT_CUSTOMERS_SQL),
    "customer_history_scd2": (jobs.customer_history_scd2, customers.CUSTOMER_HISTORY_SQL),
    "customer_order_stats": (jobs.customer_order_stats, customers.ORDER_STATS_SQL),
    "new_customers_by_day": (jobs.new_customers_by_day, customers.NEW_CUSTOMERS_BY_DAY_SQL),
    "top_customers_by_orders": (jobs.top_customers_by_orders, customers.TOP_CUSTOMERS_SQL),
    "customer_profile_report": (jobs.customer_profile_report, customers.PROFILE_REPORT_SQL),
    "derive_date_partition": (jobs.derive_date_partition, orders.DERIVE_DATE_PARTITION_SQL),
    "dedupe_resent_orders": (jobs.dedupe_resent_orders, orders.DEDUPE_ORDERS_SQL),
    "repeated_order_ids": (jobs.repeated_order_ids, orders.REPEATED_ORDER_IDS_SQL),
    "misfiled_orders": (jobs.misfiled_orders, orders.MISFILED_ORDERS_SQL),
    "late_arrivals": (jobs.late_arrivals, orders.LATE_ARRIVALS_SQL),
    "reconcile_zones": (jobs.reconcile_zones, orders.RECONCILE_ZONES_SQL),
    "quarantine_invalid_orders": (jobs.quarantine_invalid_orders, orders.QUARANTINE_STATUS_SQL),
    "reprocess_days": (jobs.reprocess_days, orders.REPROCESS_DAYS_SQL),
    "compact_raw_zone": (jobs.compact_raw_zone, orders.COMPACT_RAW_ZONE_SQL),
    "flatten_orders": (jobs.flatten_orders, orders.FLATTEN_ORDERS_SQL),
    "query_registered_tables": (jobs.query_registered_tables, orders.QUERY_TRUSTED_DAY_SQL),
    "daily_order_summary": (jobs.daily_order_summary, reports.DAILY_SUMMARY_SQL),
    "revenue_by_product_day": (jobs.revenue_by_product_day, reports.REVENUE_BY_PRODUCT_DAY_SQL),
    "orders_by_state_day": (jobs.orders_by_state_day, reports.ORDERS_BY_STATE_DAY_SQL),
    "payment_provider_mix": (jobs.payment_provider_mix, reports.PAYMENT_MIX_SQL),
    "order_total_mismatch": (jobs.order_total_mismatch, reports.TOTAL_MISMATCHES_SQL),
    "unknown_product_orders": (jobs.unknown_product_orders, reports.UNKNOWN_PRODUCTS_SQL),
    "product_id_description_conflicts": (jobs.product_id_description_conflicts, reports.DESCRIPTION_CONFLICTS_SQL),
    "null_profile": (jobs.null_profile, reports.NULL_PROFILE_SQL),
    "date_format_violations": (jobs.date_format_violations, reports.DATE_FORMAT_VIOLATIONS_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_date_format": (jobs.check_date_format, quality.CHECK_DATE_FORMAT_SQL),
    "check_row_count": (jobs.check_row_count, quality.CHECK_ROW_COUNT_SQL),
    "quality_suite": (jobs.quality_suite, quality.QUALITY_SUITE_SQL),
    "quality_suite_by_day": (jobs.quality_suite_by_day, quality.QUALITY_SUITE_BY_DAY_SQL),
    "gate_each_landing_batch": (jobs.gate_each_landing_batch, quality.GATE_EACH_BATCH_SQL),
    "raw_to_trusted": (jobs.raw_to_trusted, quality.RAW_TO_TRUSTED_REPORT_SQL),
    "trusted_to_business": (jobs.trusted_to_business, quality.TRUSTED_TO_BUSINESS_REPORT_SQL),
    "products_bought_together": (jobs.products_bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "quarantine_release": (jobs.quarantine_release, upkeep.RELEASED_ORDERS_SQL),
    "erase_customer": (jobs.erase_customer, upkeep.erasure_sql(jobs.RESELLER)),
    "merge_landing_areas": (jobs.merge_landing_areas, merging.MERGED_AREAS_SQL),
    "json_scan": (jobs.json_scan, documents.SCAN_DOCUMENTS_SQL),
    "json_array_scan": (jobs.json_array_scan, documents.SCAN_ARRAYS_SQL),
    "malformed_documents": (jobs.malformed_documents, documents.MALFORMED_DOCUMENTS_SQL),
    "repeated_documents": (jobs.repeated_documents, documents.REPEATED_BODIES_SQL),
    "schema_drift_report": (jobs.schema_drift_report, catalog.SCHEMA_DRIFT_SQL),
    "schema_evolve": (jobs.schema_evolve, catalog.SCHEMA_EVOLVE_SQL),
    "missing_partition_report": (jobs.missing_partition_report, catalog.MISSING_PARTITIONS_SQL),
    "register_zone_tables": (jobs.register_zone_tables, catalog.REGISTERED_COUNTS_SQL),
    "land_orders_by_day": (jobs.land_orders_by_day, zones.LANDING_MANIFEST_SQL),
    "customer_merge_audit": (jobs.customer_merge_audit, customers.MERGE_AUDIT_SQL),
    "landing_sla_by_hour": (jobs.landing_sla_by_hour, orders.LANDING_LATENCY_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = PAIRS[name]
    assert diff(job(spark, sf001), sql, sf001) is None


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    job, sql = PAIRS[name]
    assert diff(job(spark, odd), sql, odd) is None
