"""Reporting aggregates over landed orders: daily sales, products, regions, payments, profiling.

"Counting repeated records once" means grouping on the seven record fields
first; Spark combines identical records map-side before the shuffle. The
product catalog joins are plain equi-joins: the optimizer broadcasts the
catalog only while its measured size stays under the broadcast threshold and
falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.formats import conforms_exact_layout
from orderlake.functions.timeparse import (
    creation_date,
    creation_micros,
    duckdb_creation_date,
    duckdb_creation_micros,
)
from orderlake.operators.orders import distinct_records
from orderlake.schemas import ORDER_LEAVES, RECORD_FIELDS


def _readable_records(orders: DataFrame) -> DataFrame:
    return distinct_records(orders).withColumn("day", creation_date("order_created_at")).filter(F.col("day").isNotNull())


def daily_summary(orders: DataFrame) -> DataFrame:
    """Per creation day: distinct records, order ids, customers, revenue (centavos) and average ticket."""
    recs = _readable_records(orders)
    return recs.groupBy("day").agg(
        F.count("*").alias("orders"),
        F.count_distinct("order_id").alias("order_ids"),
        F.count_distinct(F.col("customer_info.customer_id")).alias("customers"),
        F.sum("order_total").alias("revenue"),
        (F.sum("order_total") / F.count("order_total")).cast("double").alias("avg_ticket"),
    )


def revenue_by_product_day(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and revenue per (creation day, product id), described from the catalog; products the
    catalog lacks are kept with NULL description and category."""
    recs = _readable_records(orders).filter(F.col("product_info.product_id").isNotNull())
    per = recs.groupBy("day", F.col("product_info.product_id").alias("product_id")).agg(
        F.count("*").alias("units"), F.sum("order_total").alias("revenue")
    )
    cat = catalog.select(
        "product_id", F.col("product_description").alias("catalog_description"), "category"
    )
    return per.join(cat, "product_id", "left").select("day", "product_id", "units", "revenue", "catalog_description", "category")


def orders_by_state_day(orders: DataFrame) -> DataFrame:
    """Distinct records and revenue per (creation day, delivery state as written)."""
    recs = _readable_records(orders)
    return recs.groupBy("day", F.col("delivery_address.state").alias("state")).agg(
        F.count("*").alias("orders"), F.sum("order_total").alias("revenue")
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Distinct records, revenue and share of records per (payment type, provider)."""
    recs = distinct_records(orders)
    per = recs.groupBy(
        F.col("payment_info.payment_type").alias("payment_type"), F.col("payment_info.provider").alias("provider")
    ).agg(F.count("*").alias("orders"), F.sum("order_total").alias("revenue"))
    # a handful of (type, provider) groups: the grand total over them is cheap
    total = F.sum("orders").over(Window.partitionBy())
    return per.select("payment_type", "provider", "orders", "revenue", (F.col("orders") / total).cast("double").alias("order_share"))


def total_mismatches(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct records whose total differs from the catalog price of their product.

    Most totals match, so the price is compared before repeated records are removed.
    """
    prices = catalog.select("product_index", F.col("product_id").alias("sold_id"), "price")
    differing = orders.select(*RECORD_FIELDS).join(
        prices, (F.col("product_info.product_id") == F.col("sold_id")) & (F.col("order_total") != F.col("price"))
    )
    return differing.distinct().select(
        "order_id", F.col("sold_id").alias("product_id"), "order_total", "price", (F.col("order_total") - F.col("price")).alias("diff")
    )


def price_changes(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every total seen for a catalog product, with its first creation day and its number of distinct records."""
    sold = orders.filter(F.col("order_total").isNotNull()).join(
        catalog.select(F.col("product_id").alias("sold_id")), F.col("product_info.product_id") == F.col("sold_id"), "left_semi"
    )
    totals = (
        distinct_records(sold)
        .groupBy(F.col("product_info.product_id").alias("product_id"), "order_total")
        .agg(F.min(creation_date("order_created_at")).alias("first_day"), F.count("*").alias("orders"))
    )
    products = catalog.select("product_index", "product_id", F.col("price").alias("list_price"))
    return products.join(totals, "product_id").select(
        "product_index", "product_id", "list_price", "order_total", "first_day", "orders"
    )


def unknown_products(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids of orders that the catalog lacks, with rows, descriptions and first landing."""
    rows = orders.select(
        F.col("product_info.product_id").alias("product_id"),
        F.col("product_info.product_description").alias("d"),
        "landed_at",
    ).filter(F.col("product_id").isNotNull())
    unknown = rows.join(catalog.select("product_id"), "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("d").alias("descriptions"),
        F.min("landed_at").alias("first_landed_at"),
    )


def description_conflicts(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """(product id, order description) pairs where orders describe a catalog product differently."""
    rows = orders.select(
        F.col("product_info.product_id").alias("product_id"),
        F.col("product_info.product_description").alias("order_description"),
    ).filter(F.col("product_id").isNotNull() & F.col("order_description").isNotNull())
    pairs = rows.groupBy("product_id", "order_description").agg(F.count("*").alias("rows"))
    cat = catalog.select("product_id", F.col("product_description").alias("catalog_description"))
    return (
        pairs.join(cat, "product_id", "inner")
        .filter(F.col("order_description") != F.col("catalog_description"))
        .select("product_id", "order_description", "catalog_description", "rows")
    )


def _leaf(path: str):
    return F.col(path)


def null_profile(orders: DataFrame) -> DataFrame:
    """Nulls and blank strings of every leaf of the record, from one aggregate over the table."""
    aggs = [F.count("*").alias("row_count")]
    for i, (path, dtype) in enumerate(ORDER_LEAVES):
        c = _leaf(path)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(dtype, T.StringType):
            aggs.append(F.count_if(F.regexp_replace(c, r"(?U)\s", "") == "").alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
    wide = orders.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(path).alias("field_path"),
                F.col("row_count").alias("row_count"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"b{i}").alias("blank_count"),
            )
            for i, (path, _) in enumerate(ORDER_LEAVES)
        ]
    )
    return wide.select(F.inline(rows))


def date_format_violations(orders: DataFrame) -> DataFrame:
    """Distinct creation-time strings outside the exact ``yyyy-MM-dd HH:mm:ss`` layout (NULL
    included), with frequency and whether a creation day can still be read."""
    bad = orders.select("order_created_at").filter(~conforms_exact_layout(F.col("order_created_at")))
    counted = bad.groupBy(F.col("order_created_at").alias("value")).agg(F.count("*").alias("row_count"))
    return counted.select("value", "row_count", F.coalesce(creation_micros("value").isNotNull(), F.lit(False)).alias("readable"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same result as the operator above it over the
# input tables registered as views under their names; tests compare the two.

_DATE = duckdb_creation_date("order_created_at")
_RECORD = "order_id, order_total, product_info, customer_info, payment_info, delivery_address, order_created_at"
_READABLE_RECORDS = f"(SELECT * FROM (SELECT DISTINCT {_RECORD}, {_DATE} AS day FROM order_landing) WHERE day IS NOT NULL)"

DAILY_SUMMARY_SQL = f"""
SELECT day, count(*) AS orders, count(DISTINCT order_id) AS order_ids,
       count(DISTINCT customer_info.customer_id) AS customers,
       CAST(sum(order_total) AS BIGINT) AS revenue,
       sum(order_total) / count(order_total) AS avg_ticket
FROM {_READABLE_RECORDS} GROUP BY day
"""

REVENUE_BY_PRODUCT_DAY_SQL = f"""
WITH p AS (
  SELECT day, product_info.product_id AS product_id, count(*) AS units, CAST(sum(order_total) AS BIGINT) AS revenue
  FROM {_READABLE_RECORDS} WHERE product_info.product_id IS NOT NULL GROUP BY 1, 2)
SELECT p.day, p.product_id, p.units, p.revenue, c.product_description AS catalog_description, c.category
FROM p LEFT JOIN product_catalog c ON c.product_id = p.product_id
"""

ORDERS_BY_STATE_DAY_SQL = f"""
SELECT day, delivery_address.state AS state, count(*) AS orders, CAST(sum(order_total) AS BIGINT) AS revenue
FROM {_READABLE_RECORDS} GROUP BY 1, 2
"""

PAYMENT_MIX_SQL = f"""
WITH r AS (SELECT DISTINCT {_RECORD} FROM order_landing),
g AS (SELECT payment_info.payment_type AS payment_type, payment_info.provider AS provider,
             count(*) AS orders, CAST(sum(order_total) AS BIGINT) AS revenue FROM r GROUP BY 1, 2)
SELECT payment_type, provider, orders, revenue, orders / sum(orders) OVER () AS order_share FROM g
"""

TOTAL_MISMATCHES_SQL = f"""
SELECT r.order_id, r.product_info.product_id AS product_id, r.order_total, c.price,
       r.order_total - c.price AS diff
FROM (SELECT DISTINCT {_RECORD} FROM order_landing WHERE order_total IS NOT NULL) r
JOIN product_catalog c ON c.product_id = r.product_info.product_id
WHERE r.order_total <> c.price
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT product_info.product_id AS product_id, count(*) AS rows,
       count(DISTINCT product_info.product_description) AS descriptions, min(landed_at) AS first_landed_at
FROM order_landing
WHERE product_info.product_id IS NOT NULL
  AND product_info.product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY 1
"""

DESCRIPTION_CONFLICTS_SQL = """
SELECT o.product_info.product_id AS product_id, o.product_info.product_description AS order_description,
       c.product_description AS catalog_description, count(*) AS rows
FROM order_landing o JOIN product_catalog c ON c.product_id = o.product_info.product_id
WHERE o.product_info.product_description IS NOT NULL
  AND o.product_info.product_description <> c.product_description
GROUP BY 1, 2, 3
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{path}' AS field_path, count(*) AS row_count, count(*) FILTER (WHERE {path} IS NULL) AS null_count, "
    + (
        f"count(*) FILTER (WHERE trim({path}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS blank_count"
        if isinstance(dtype, T.StringType)
        else "CAST(0 AS BIGINT) AS blank_count"
    )
    + " FROM order_landing"
    for path, dtype in ORDER_LEAVES
)

DATE_FORMAT_VIOLATIONS_SQL = f"""
WITH v AS (
  SELECT order_created_at AS value,
         coalesce(regexp_full_match(order_created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                  AND TRY_CAST(substr(order_created_at, 1, 4) AS INT) >= 1
                  AND TRY_CAST(substr(order_created_at, 1, 10) AS DATE) IS NOT NULL
                  AND TRY_CAST(substr(order_created_at, 12, 2) AS INT) <= 23
                  AND TRY_CAST(substr(order_created_at, 15, 2) AS INT) <= 59
                  AND TRY_CAST(substr(order_created_at, 18, 2) AS INT) <= 59, false) AS ok
  FROM order_landing)
SELECT value, count(*) AS row_count, coalesce({duckdb_creation_micros("value")} IS NOT NULL, false) AS readable
FROM v WHERE NOT ok GROUP BY value
"""
