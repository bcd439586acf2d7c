"""Customer operators: the business table, its consistency profile, and change tracking.

Input is the landed order records (nested ``customer_info``). Every operator
is a declarative DataFrame plan: distinct and grouped aggregates are
partially aggregated map-side, so a customer with a huge number of orders
shuffles only a handful of pre-combined rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.keys import duckdb_name_key, duckdb_phone_key, name_key, phone_key
from orderlake.functions.timeparse import creation_date, creation_micros, duckdb_creation_date, duckdb_creation_micros
from orderlake.operators.sequences import number_and_next, previous_values
from orderlake.sources.tables import materialize

CUSTOMER_FIELDS = ["customer_id", "customer_name", "customer_phone_number"]


def customer_columns(orders: DataFrame) -> list[Column]:
    """The three customer leaves lifted to top-level columns (NULL when ``customer_info`` is NULL)."""
    return [F.col(f"customer_info.{c}").alias(c) for c in CUSTOMER_FIELDS]


def distinct_customers(orders: DataFrame) -> DataFrame:
    """Distinct (id, name, phone) tuples; duplicates are removed on the whole tuple, nulls equal.

    One id with two phones stays as two rows; the business gate then rejects it.
    """
    return orders.select(*customer_columns(orders)).distinct()


def project_customer_struct(orders: DataFrame) -> DataFrame:
    """``customer_info`` whole, one row per order, duplicates kept."""
    return orders.select("customer_info")


def attribute_cardinality(
    orders: DataFrame,
    key: str = "customer_info.customer_id",
    attributes: dict[str, str] | None = None,
) -> DataFrame:
    """Per ``key`` value (NULL keys form one group): exact distinct non-null values of each attribute.

    ``attributes`` maps output column names to (dotted) source paths; by
    default the customer's names and phones.
    """
    attributes = attributes or {
        "dist_customer_name": "customer_info.customer_name",
        "dist_phone": "customer_info.customer_phone_number",
    }
    return orders.groupBy(F.col(key).alias(key.split(".")[-1])).agg(
        *[F.count_distinct(F.col(path)).alias(name) for name, path in attributes.items()]
    )


def rank_conflicts(profile: DataFrame, by: str = "dist_phone", key: str = "customer_id", limit: int | None = 20) -> DataFrame:
    """Most inconsistent customers first: ``by`` descending, then ``key`` ascending with NULL last.

    With a limit this plans as a distributed top-k (each task keeps its best
    ``limit`` rows), so only ``limit`` rows per task reach the final merge.
    """
    order = [F.col(by).desc(), F.col(key).asc_nulls_last()]
    ranked = profile.orderBy(*order)
    if limit is not None:
        ranked = ranked.limit(limit)
        # the ranked result holds at most ``limit`` rows, so numbering it in one window is cheap
        return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *profile.columns)
    return ranked


def conflict_details(orders: DataFrame) -> DataFrame:
    """Every (name, phone) variant of the customer ids that have more than one, with counts.

    Rows are first combined per exact (id, name, phone), which collapses a
    heavy customer to a few rows; the per-id variant count is a window over
    those few rows, so the input is read once.
    """
    triples = (
        orders.filter(F.col("customer_info.customer_id").isNotNull())
        .select(*customer_columns(orders), "landed_at")
        .groupBy(*CUSTOMER_FIELDS)
        .agg(F.count("*").alias("row_count"), F.min("landed_at").alias("first_landed_at"))
    )
    variants = F.count("*").over(Window.partitionBy("customer_id"))
    return (
        triples.withColumn("_variants", variants)
        .filter(F.col("_variants") >= 2)
        .select(*CUSTOMER_FIELDS, "row_count", "first_landed_at")
    )


def normalized_profile(orders: DataFrame) -> DataFrame:
    """Per customer id (NULL ids as one group): distinct normalized names and phones, and rows."""
    return orders.groupBy(F.col("customer_info.customer_id").alias("customer_id")).agg(
        F.count_distinct(name_key(F.col("customer_info.customer_name"))).alias("dist_name"),
        F.count_distinct(phone_key(F.col("customer_info.customer_phone_number"))).alias("dist_phone"),
        F.count("*").alias("rows"),
    )


def shared_phones(orders: DataFrame) -> DataFrame:
    """Normalized phone keys used by two or more customer ids, with the ids and rows behind them."""
    keyed = orders.select(
        F.col("customer_info.customer_id").alias("customer_id"),
        phone_key(F.col("customer_info.customer_phone_number")).alias("phone_key"),
    ).filter(F.col("customer_id").isNotNull() & F.col("phone_key").isNotNull())
    per_pair = keyed.groupBy("phone_key", "customer_id").agg(F.count("*").alias("n"))
    return (
        per_pair.groupBy("phone_key")
        .agg(F.count("*").alias("customer_ids"), F.sum("n").alias("rows"))
        .filter(F.col("customer_ids") >= 2)
    )


def _snapshot_keys(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "customer_id",
        name_key(F.col("customer_name")).alias("s_name"),
        phone_key(F.col("customer_phone_number")).alias("s_phone"),
    )


def change_status(orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Classify every customer id of the orders or the stored table.

    'new' (not stored), 'absent' (stored, no orders), 'unchanged' (every
    incoming (name key, phone key) pair equals the stored keys), 'changed_name',
    'changed_phone' or 'changed_both'; ``variants`` counts the incoming pairs.
    The distinct incoming pairs are outer-joined with the stored keys and
    folded per id by one aggregate, so each input is read once.
    """
    pairs = (
        orders.filter(F.col("customer_info.customer_id").isNotNull())
        .select(
            F.col("customer_info.customer_id").alias("customer_id"),
            name_key(F.col("customer_info.customer_name")).alias("n"),
            phone_key(F.col("customer_info.customer_phone_number")).alias("p"),
        )
        .distinct()
        .withColumn("_incoming", F.lit(True))
    )
    stored = _snapshot_keys(snapshot).withColumn("_stored", F.lit(True))
    folded = pairs.join(stored, "customer_id", "full").groupBy("customer_id").agg(
        F.count("_incoming").alias("variants"),
        F.max(F.coalesce(F.col("_stored"), F.lit(False))).alias("stored"),
        F.max(F.when(F.col("_incoming") & ~F.col("n").eqNullSafe(F.col("s_name")), 1).otherwise(0)).alias("name_diff"),
        F.max(F.when(F.col("_incoming") & ~F.col("p").eqNullSafe(F.col("s_phone")), 1).otherwise(0)).alias("phone_diff"),
    )
    status = (
        F.when(~F.col("stored"), "new")
        .when(F.col("variants") == 0, "absent")
        .when((F.col("name_diff") == 0) & (F.col("phone_diff") == 0), "unchanged")
        .when(F.col("phone_diff") == 0, "changed_name")
        .when(F.col("name_diff") == 0, "changed_phone")
        .otherwise("changed_both")
    )
    return folded.select("customer_id", status.alias("status"), F.col("variants").cast("long").alias("variants"))


def latest_details(orders: DataFrame) -> DataFrame:
    """Per customer id, the name and phone of its latest readable order.

    Latest is the greatest creation time, then landing time, then (name, phone)
    in code-point order with NULL lowest. A max over a struct is an ordinary
    aggregate, so the heavy customer costs one partial row per task.
    """
    ct = creation_micros(F.col("order_created_at"))
    rows = orders.select(
        F.col("customer_info.customer_id").alias("customer_id"),
        F.struct(
            ct.alias("ct"),
            F.col("landed_at"),
            F.col("customer_info.customer_name").alias("customer_name"),
            F.col("customer_info.customer_phone_number").alias("customer_phone_number"),
        ).alias("s"),
    ).filter(F.col("customer_id").isNotNull() & F.col("s.ct").isNotNull())
    latest = rows.groupBy("customer_id").agg(F.max("s").alias("s"))
    return latest.select(
        "customer_id",
        F.col("s.customer_name").alias("customer_name"),
        F.col("s.customer_phone_number").alias("customer_phone_number"),
        F.timestamp_micros(F.col("s.ct")).alias("changed_at"),
    )


def _merged(orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stored and incoming details per customer id, with the merged values and the action."""
    inc = latest_details(orders).select(
        "customer_id",
        F.col("customer_name").alias("i_name"),
        F.col("customer_phone_number").alias("i_phone"),
        "changed_at",
    )
    stored = snapshot.select(
        "customer_id",
        F.col("customer_name").alias("s_name"),
        F.col("customer_phone_number").alias("s_phone"),
        F.col("updated_at").alias("s_updated"),
        F.lit(True).alias("stored"),
    )
    j = stored.join(inc, "customer_id", "full")
    merged_name = F.coalesce("i_name", "s_name")
    merged_phone = F.coalesce("i_phone", "s_phone")
    changed = ~merged_name.eqNullSafe(F.col("s_name")) | ~merged_phone.eqNullSafe(F.col("s_phone"))
    is_new = F.col("stored").isNull()
    has_incoming = F.col("changed_at").isNotNull()
    action = F.when(is_new, "inserted").when(has_incoming & changed, "updated").otherwise("unchanged")
    touched = is_new | (has_incoming & changed)
    return j.select(
        "customer_id",
        "s_name",
        "s_phone",
        F.when(touched, merged_name).otherwise(F.col("s_name")).alias("customer_name"),
        F.when(touched, merged_phone).otherwise(F.col("s_phone")).alias("customer_phone_number"),
        F.when(touched, F.col("changed_at")).otherwise(F.col("s_updated")).alias("updated_at"),
        action.alias("action"),
    )


def upsert_customers(orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge the month's latest customer details into the stored table.

    An incoming NULL keeps the stored value; a changed id is 'updated' with
    ``updated_at`` set to its latest creation time, a new id 'inserted', every
    other stored row 'unchanged'. Deterministic, so a rerun gives the same table.
    """
    return _merged(orders, snapshot).select(
        "customer_id", "customer_name", "customer_phone_number", "updated_at", "action"
    )


def merge_audit(orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For each customer the upsert would update, the stored and the merged name and phone side
    by side, with which of the two changed."""
    updated = _merged(orders, snapshot).filter(F.col("action") == "updated")
    return updated.select(
        "customer_id",
        F.col("s_name").alias("stored_name"),
        F.col("customer_name").alias("new_name"),
        F.col("s_phone").alias("stored_phone"),
        F.col("customer_phone_number").alias("new_phone"),
        (~F.col("customer_name").eqNullSafe(F.col("s_name"))).alias("name_changed"),
        (~F.col("customer_phone_number").eqNullSafe(F.col("s_phone"))).alias("phone_changed"),
        F.col("updated_at").alias("changed_at"),
    )


def customer_history(
    orders: DataFrame, snapshot: DataFrame, bucket_seconds: int = 3600, run_folder: str | None = None
) -> DataFrame:
    """Versioned customer history (type 2): the stored row first, then a new version whenever
    an order's (name, phone) differs from the current version.

    Events are ordered per id by creation time, landing time, file, name and
    phone. The comparison with the previous event is done per (id, time
    bucket) and stitched across buckets (see :mod:`orderlake.operators.sequences`),
    so a customer with a third of all orders is still spread over many tasks.
    """
    ct = creation_micros(F.col("order_created_at"))
    events = orders.select(
        F.col("customer_info.customer_id").alias("customer_id"),
        ct.alias("t"),
        F.lit(1).alias("src"),
        F.col("landed_at"),
        F.col("source_file"),
        F.col("customer_info.customer_name").alias("customer_name"),
        F.col("customer_info.customer_phone_number").alias("customer_phone_number"),
    ).filter(F.col("customer_id").isNotNull() & F.col("t").isNotNull())
    # an exact repeat of an event can never open a version: collapse copies map-side first
    events = events.distinct()
    base = snapshot.select(
        "customer_id",
        F.unix_micros("updated_at").alias("t"),
        F.lit(0).alias("src"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("string").alias("source_file"),
        "customer_name",
        "customer_phone_number",
    )
    # the stored row always opens the history, so it gets the lowest bucket
    allev = events.unionByName(base).withColumn(
        "bucket",
        F.when(F.col("src") == 0, F.lit(-(1 << 62))).otherwise(F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000))),
    )
    if run_folder is not None:
        # the narrow event table feeds several windows and joins; written once, the inputs are read once
        allev = materialize(allev, f"{run_folder}/events")
    order = [
        F.col("src").asc(),
        F.col("t").asc(),
        F.col("landed_at").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
        F.col("customer_name").asc_nulls_first(),
        F.col("customer_phone_number").asc_nulls_first(),
    ]
    with_prev = previous_values(allev, ["customer_id"], "bucket", order, ["customer_name", "customer_phone_number"])
    starts = with_prev.filter(
        ~F.col("prev_exists")
        | ~F.col("customer_name").eqNullSafe(F.col("prev_customer_name"))
        | ~F.col("customer_phone_number").eqNullSafe(F.col("prev_customer_phone_number"))
    )
    with_next = number_and_next(starts, ["customer_id"], "bucket", order, "t", "version")
    return with_next.select(
        "customer_id",
        F.col("version").cast("int").alias("version"),
        "customer_name",
        "customer_phone_number",
        F.timestamp_micros("t").alias("valid_from"),
        F.timestamp_micros("next_t").alias("valid_to"),
        F.col("next_t").isNull().alias("is_current"),
    )


def order_stats(orders: DataFrame) -> DataFrame:
    """Per customer id: distinct order records, distinct ids, spend over distinct records, and the
    first and last creation day. Re-deliveries and resends count once."""
    from orderlake.operators.orders import distinct_records

    recs = distinct_records(orders.filter(F.col("customer_info.customer_id").isNotNull()))
    return recs.groupBy(F.col("customer_info.customer_id").alias("customer_id")).agg(
        F.count("*").alias("orders"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
        F.sum("order_total").alias("total_spend"),
        F.min(creation_date("order_created_at")).alias("first_day"),
        F.max(creation_date("order_created_at")).alias("last_day"),
    )


def new_customers_by_day(orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per creation day: distinct ordering customers, and those ordering for the first time ever
    (earliest day this month and not in the stored table).

    Each id has at most one row per day after the distinct step, so its first
    day is a window over a handful of rows; the orders are read once.
    """
    active = (
        orders.select(F.col("customer_info.customer_id").alias("customer_id"), creation_date("order_created_at").alias("day"))
        .filter(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("customer_id")))
    )
    known = snapshot.select("customer_id", F.lit(True).alias("_known"))
    flagged = active.join(known, "customer_id", "left")
    is_new = (F.col("first_day") == F.col("day")) & F.col("_known").isNull()
    return flagged.groupBy("day").agg(
        F.count("*").alias("active_customers"), F.count_if(is_new).alias("new_customers")
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most distinct order ids, ranked (ties by id).

    Distinct (customer, order) pairs are combined map-side first, so the hot
    account's many rows shrink before the shuffle; the top-k keeps ``k`` rows
    per task.
    """
    pairs = (
        orders.select(F.col("customer_info.customer_id").alias("customer_id"), "order_id")
        .filter(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .distinct()
    )
    counts = pairs.groupBy("customer_id").agg(F.count("*").alias("orders"))
    order = [F.col("orders").desc(), F.col("customer_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "orders")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same result as the operator above it over the
# input tables registered as views under their names; tests compare the two.

_NAME_KEY = duckdb_name_key("customer_info.customer_name")
_PHONE_KEY = duckdb_phone_key("customer_info.customer_phone_number")
_CREATION_DATE = duckdb_creation_date("order_created_at")
_RECORD = "order_id, order_total, product_info, customer_info, payment_info, delivery_address, order_created_at"

DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT customer_info.customer_id AS customer_id,
       customer_info.customer_name AS customer_name,
       customer_info.customer_phone_number AS customer_phone_number
FROM order_landing
"""

PROJECT_STRUCT_SQL = "SELECT customer_info FROM order_landing"

CONFLICT_DETAILS_SQL = """
WITH t AS (
  SELECT customer_info.customer_id AS customer_id, customer_info.customer_name AS customer_name,
         customer_info.customer_phone_number AS customer_phone_number,
         count(*) AS row_count, min(landed_at) AS first_landed_at
  FROM order_landing WHERE customer_info.customer_id IS NOT NULL GROUP BY ALL)
SELECT * FROM t
WHERE customer_id IN (SELECT customer_id FROM t GROUP BY customer_id HAVING count(*) >= 2)
"""

NORMALIZED_PROFILE_SQL = f"""
SELECT customer_info.customer_id AS customer_id,
       count(DISTINCT {_NAME_KEY}) AS dist_name,
       count(DISTINCT {_PHONE_KEY}) AS dist_phone,
       count(*) AS rows
FROM order_landing GROUP BY 1
"""

SHARED_PHONES_SQL = f"""
WITH k AS (
  SELECT customer_info.customer_id AS cid, {_PHONE_KEY} AS phone_key
  FROM order_landing
  WHERE customer_info.customer_id IS NOT NULL AND customer_info.customer_phone_number IS NOT NULL)
SELECT phone_key, count(DISTINCT cid) AS customer_ids, count(*) AS rows
FROM k WHERE phone_key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT cid) >= 2
"""

CHANGE_STATUS_SQL = f"""
WITH inc AS (
  SELECT DISTINCT customer_info.customer_id AS customer_id, {_NAME_KEY} AS n, {_PHONE_KEY} AS p
  FROM order_landing WHERE customer_info.customer_id IS NOT NULL),
s AS (
  SELECT customer_id, {duckdb_name_key("customer_name")} AS sn, {duckdb_phone_key("customer_phone_number")} AS sp
  FROM customer_snapshot),
c AS (
  SELECT inc.customer_id, count(*) AS variants,
         max(CASE WHEN n IS DISTINCT FROM sn THEN 1 ELSE 0 END) AS nd,
         max(CASE WHEN p IS DISTINCT FROM sp THEN 1 ELSE 0 END) AS pd
  FROM inc LEFT JOIN s ON s.customer_id = inc.customer_id GROUP BY 1)
SELECT coalesce(c.customer_id, s.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NULL THEN 'new' WHEN c.customer_id IS NULL THEN 'absent'
            WHEN nd = 0 AND pd = 0 THEN 'unchanged' WHEN pd = 0 THEN 'changed_name'
            WHEN nd = 0 THEN 'changed_phone' ELSE 'changed_both' END AS status,
       CAST(coalesce(variants, 0) AS BIGINT) AS variants
FROM c FULL OUTER JOIN s ON c.customer_id = s.customer_id
"""

UPSERT_CUSTOMERS_SQL = f"""
WITH ev AS (
  SELECT customer_info.customer_id AS customer_id, customer_info.customer_name AS n,
         customer_info.customer_phone_number AS p, {duckdb_creation_micros("order_created_at")} AS t, landed_at
  FROM order_landing WHERE customer_info.customer_id IS NOT NULL),
inc AS (
  SELECT customer_id, n, p, make_timestamp(t) AS changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY t DESC, landed_at DESC, n DESC NULLS LAST, p DESC NULLS LAST) AS rn
    FROM ev WHERE t IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT coalesce(s.customer_id, inc.customer_id) AS customer_id, s.customer_name AS sn,
         s.customer_phone_number AS sp, s.updated_at AS su, s.customer_id IS NOT NULL AS stored,
         inc.n, inc.p, inc.changed_at
  FROM customer_snapshot s FULL OUTER JOIN inc ON s.customer_id = inc.customer_id),
m AS (
  SELECT *, coalesce(n, sn) AS mn, coalesce(p, sp) AS mp,
         NOT stored OR (changed_at IS NOT NULL AND (coalesce(n, sn) IS DISTINCT FROM sn
                                                   OR coalesce(p, sp) IS DISTINCT FROM sp)) AS touched
  FROM j)
SELECT customer_id,
       CASE WHEN touched THEN mn ELSE sn END AS customer_name,
       CASE WHEN touched THEN mp ELSE sp END AS customer_phone_number,
       CASE WHEN touched THEN changed_at ELSE timezone('UTC', su) END AS updated_at,
       CASE WHEN NOT stored THEN 'inserted' WHEN touched THEN 'updated' ELSE 'unchanged' END AS action
FROM m
"""

CUSTOMER_HISTORY_SQL = f"""
WITH ev AS (
  SELECT customer_id, customer_name, customer_phone_number, t, src, la, sf FROM (
    SELECT customer_info.customer_id AS customer_id, customer_info.customer_name AS customer_name,
           customer_info.customer_phone_number AS customer_phone_number,
           {duckdb_creation_micros("order_created_at")} AS t, 1 AS src, landed_at AS la, source_file AS sf
    FROM order_landing WHERE customer_info.customer_id IS NOT NULL)
  WHERE t IS NOT NULL
  UNION ALL
  SELECT customer_id, customer_name, customer_phone_number, epoch_us(updated_at), 0, NULL, NULL
  FROM customer_snapshot),
o AS (
  SELECT *, lag(customer_name) OVER w AS pn, lag(customer_phone_number) OVER w AS pp,
         row_number() OVER w AS pos
  FROM ev
  WINDOW w AS (PARTITION BY customer_id ORDER BY src, t, la NULLS FIRST, sf NULLS FIRST,
                customer_name NULLS FIRST, customer_phone_number NULLS FIRST)),
s AS (
  SELECT * FROM o
  WHERE pos = 1 OR customer_name IS DISTINCT FROM pn OR customer_phone_number IS DISTINCT FROM pp)
SELECT customer_id,
       CAST(row_number() OVER w2 AS INTEGER) AS version,
       customer_name, customer_phone_number,
       make_timestamp(t) AS valid_from,
       make_timestamp(lead(t) OVER w2) AS valid_to,
       lead(t) OVER w2 IS NULL AS is_current
FROM s
WINDOW w2 AS (PARTITION BY customer_id ORDER BY src, t, la NULLS FIRST, sf NULLS FIRST,
              customer_name NULLS FIRST, customer_phone_number NULLS FIRST)
"""

ORDER_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT {_RECORD} FROM order_landing WHERE customer_info.customer_id IS NOT NULL)
SELECT customer_info.customer_id AS customer_id, count(*) AS orders,
       count(DISTINCT order_id) AS distinct_order_ids, CAST(sum(order_total) AS BIGINT) AS total_spend,
       min({_CREATION_DATE}) AS first_day, max({_CREATION_DATE}) AS last_day
FROM r GROUP BY 1
"""

NEW_CUSTOMERS_BY_DAY_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_info.customer_id AS cid, {_CREATION_DATE} AS day
  FROM order_landing WHERE customer_info.customer_id IS NOT NULL),
b AS (SELECT * FROM a WHERE day IS NOT NULL),
f AS (SELECT cid, min(day) AS fd FROM b GROUP BY cid)
SELECT b.day, count(*) AS active_customers,
       count(*) FILTER (WHERE f.fd = b.day AND s.customer_id IS NULL) AS new_customers
FROM b JOIN f ON f.cid = b.cid LEFT JOIN customer_snapshot s ON s.customer_id = b.cid
GROUP BY b.day
"""

TOP_CUSTOMERS_SQL = """
WITH c AS (
  SELECT customer_info.customer_id AS customer_id, count(DISTINCT order_id) AS orders
  FROM order_landing WHERE customer_info.customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank, customer_id, orders
  FROM c) WHERE rank <= 10
"""

PROFILE_REPORT_SQL = """
WITH p AS (
  SELECT customer_info.customer_id AS customer_id,
         count(DISTINCT customer_info.customer_name) AS dist_customer_name,
         count(DISTINCT customer_info.customer_phone_number) AS dist_phone
  FROM order_landing GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY dist_phone DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
         customer_id, dist_customer_name, dist_phone
  FROM p) WHERE rank <= 20
"""

MERGE_AUDIT_SQL = f"""
WITH m AS ({UPSERT_CUSTOMERS_SQL})
SELECT m.customer_id, s.customer_name AS stored_name, m.customer_name AS new_name,
       s.customer_phone_number AS stored_phone, m.customer_phone_number AS new_phone,
       m.customer_name IS DISTINCT FROM s.customer_name AS name_changed,
       m.customer_phone_number IS DISTINCT FROM s.customer_phone_number AS phone_changed,
       m.updated_at AS changed_at
FROM m JOIN customer_snapshot s ON s.customer_id = m.customer_id
WHERE m.action = 'updated'
"""
