"""Order-level operators: the trusted day, repeated ids, misfiled and late orders, quarantine.

The raw zone receives re-deliveries (a record twice in one file), resends (the
same order in a later file) and conflicting records that reuse another order's
id. These operators tell them apart with aggregates over the record content,
never with a per-row scan on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.keys import duckdb_folder_day, folder_day
from orderlake.functions.timeparse import (
    creation_date,
    creation_day,
    creation_micros,
    duckdb_creation_micros,
    duckdb_creation_date,
    duckdb_creation_day,
    utc_date,
)
from orderlake.schemas import RECORD_FIELDS
from orderlake.sources.tables import materialize


def with_date_partition(orders: DataFrame, time_col: str = "order_created_at", name: str = "date_partition") -> DataFrame:
    """Append the trusted day (``yyyy-MM-dd`` UTC day of the creation time); NULL when unreadable."""
    return orders.withColumn(name, creation_day(F.col(time_col)))


def distinct_records(orders: DataFrame) -> DataFrame:
    """One row per distinct record content (the seven record fields); landing columns are dropped."""
    return orders.select(*RECORD_FIELDS).distinct()


def _with_slot(hashed: DataFrame) -> DataFrame:
    """Append the one of 2^24 slots that the hash ``_key`` falls into."""
    return hashed.withColumn("_slot", F.pmod(F.col("_key"), F.lit(1 << 24)))


def repeat_marks(orders: DataFrame) -> DataFrame:
    """The slots of order ids that occur more than once, as bits of 64-bit words.

    Only hashes are shuffled, and the result has 2^18 rows at most.
    """
    hashes = orders.filter(F.col("order_id").isNotNull()).select(F.xxhash64("order_id").alias("_key"))
    return (
        _with_slot(hashes.groupBy("_key").count().filter("count > 1"))
        .groupBy(F.expr("_slot div 64").alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_slot % 64)))").alias("_marks"))
    )


def split_by_repeats(orders: DataFrame, marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows whose order id occurs once, or is NULL, and all others.

    Ids are told apart by a hash, so some that occur once are among the others; all
    rows of an id are on the same side. Every task gets the ``repeat_marks`` of the
    orders, which are found here unless given: the first rows can then go their way
    without a search for copies.
    """
    marks = repeat_marks(orders) if marks is None else marks
    slotted = _with_slot(orders.withColumn("_key", F.xxhash64("order_id"))).withColumn("_word", F.expr("_slot div 64"))
    marked = slotted.join(F.broadcast(marks), "_word", "left")
    again = F.col("order_id").isNotNull() & F.expr("coalesce(shiftright(_marks, int(_slot % 64)) & 1L, 0L) = 1L")
    return marked.filter(~again).select(orders.columns), marked.filter(again).select(orders.columns)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """The earliest landed copy of each non-null order id, with every column and the number of ``copies``.

    Earliest is by landing time, then file, then creation text and total (NULL
    last), then customer and product id (NULL first). It is a min over a
    struct, a plain aggregate, so repeated ids never gather their rows in one
    task. Orders that landed once skip it.
    """
    once, repeated = split_by_repeats(orders.filter(F.col("order_id").isNotNull()))
    keyed = repeated.select(
        "order_id",
        F.struct(
            F.col("landed_at"),
            F.col("source_file"),
            F.col("order_created_at").isNull().alias("_ct_null"),
            F.col("order_created_at"),
            F.col("order_total").isNull().alias("_tot_null"),
            F.col("order_total"),
            F.col("customer_info.customer_id").alias("customer_id"),
            F.col("product_info.product_id").alias("product_id"),
            F.struct(*orders.columns).alias("row"),
        ).alias("s"),
    )
    best = keyed.groupBy("order_id").agg(F.min("s").alias("s"), F.count("*").alias("copies"))
    return once.withColumn("copies", F.lit(1).cast("long")).unionByName(best.select("s.row.*", "copies"))


def repeated_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids found in two or more rows, classified 'conflict', 'resend' or 'exact'.

    Rows are first combined per (id, content, file, landing time), so exact
    re-deliveries collapse before the per-id aggregate.
    """
    content = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    per_copy = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", content.alias("content"), "source_file", "landed_at")
        .agg(F.count("*").alias("n"))
    )
    per_id = per_copy.groupBy("order_id").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct("content").alias("distinct_contents"),
        F.count_distinct("source_file").alias("distinct_files"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    kind = (
        F.when(F.col("distinct_contents") > 1, "conflict")
        .when((F.col("distinct_files") > 1) | (F.col("_first") != F.col("_last")), "resend")
        .otherwise("exact")
    )
    return per_id.filter(F.col("row_count") >= 2).select(
        "order_id", F.col("row_count").cast("long"), "distinct_contents", "distinct_files", kind.alias("kind")
    )


def misfiled_orders(orders: DataFrame) -> DataFrame:
    """Rows filed in a raw folder whose day differs from their creation day, with the day difference."""
    rows = orders.select(
        "order_id",
        "source_file",
        folder_day("source_file").alias("folder_day"),
        creation_day("order_created_at").alias("date_partition"),
    ).filter(F.col("date_partition").isNotNull() & (F.col("folder_day") != F.col("date_partition")))
    days_off = F.datediff(F.try_to_date("folder_day", "yyyy-MM-dd"), F.to_date("date_partition")).cast("int")
    return rows.select("order_id", "source_file", "folder_day", "date_partition", days_off.alias("days_off"))


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Rows per (creation day, whole days between creation day and UTC landing day), with the share
    of the creation day's rows."""
    rows = orders.select(
        creation_date("order_created_at").alias("d"), utc_date("landed_at").alias("landed_day")
    ).filter(F.col("d").isNotNull())
    counts = rows.groupBy("d", F.datediff("landed_day", "d").cast("int").alias("lag_days")).agg(
        F.count("*").alias("row_count")
    )
    # one row per (day, lag) pair: the per-day total over these few rows is cheap
    total = F.sum("row_count").over(Window.partitionBy("d"))
    return counts.select(
        F.col("d").cast("string").alias("date_partition"),
        "lag_days",
        "row_count",
        (F.col("row_count") / total).cast("double").alias("share"),
    )


def landing_latency_by_hour(orders: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Rows landed per (raw folder day, UTC landing hour), and how many of the rows with a readable
    creation time landed more than ``limit_hours`` after it, with their share."""
    hour_us = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("landed_at") / hour_us).cast("long") * hour_us)
    created = creation_micros("order_created_at")
    late = (F.unix_micros("landed_at") - created) > F.lit(limit_hours * 3_600_000_000)
    rows = orders.select(folder_day("source_file").alias("folder_day"), hour.alias("landing_hour"), created.isNotNull().alias("readable"), late.alias("late"))
    per = rows.groupBy("folder_day", "landing_hour").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("readable")).alias("readable_rows"),
        F.count_if(F.col("late")).alias("late_rows"),
    )
    return per.select(
        "folder_day",
        "landing_hour",
        "rows",
        "late_rows",
        F.when(F.col("readable_rows") > 0, F.col("late_rows") / F.col("readable_rows")).cast("double").alias("late_share"),
    )


def reconcile_zones(orders: DataFrame) -> DataFrame:
    """Rows and totals per day by raw folder against the same by creation day, in one pass.

    Every row contributes to its folder day and to its creation day; both
    contributions are emitted from the same scan and summed by one aggregate.
    """
    sides = F.array(
        F.struct(folder_day("source_file").alias("day"), F.lit(1).alias("raw"), F.lit(0).alias("trusted")),
        F.struct(creation_day("order_created_at").alias("day"), F.lit(0).alias("raw"), F.lit(1).alias("trusted")),
    )
    exploded = orders.select(F.col("order_total"), F.explode(sides).alias("s"))
    per_day = exploded.groupBy(F.col("s.day").alias("day")).agg(
        F.sum("s.raw").alias("raw_rows"),
        F.sum(F.when(F.col("s.raw") == 1, F.col("order_total"))).alias("raw_total"),
        F.sum("s.trusted").alias("trusted_rows"),
        F.sum(F.when(F.col("s.trusted") == 1, F.col("order_total"))).alias("trusted_total"),
    )
    return per_day.select(
        "day",
        F.col("raw_rows").cast("long"),
        F.col("raw_total").cast("long"),
        F.col("trusted_rows").cast("long"),
        F.col("trusted_total").cast("long"),
    )


def quarantine_status(orders: DataFrame, staging: str | None = None) -> DataFrame:
    """Every row with its ``date_partition`` and ``status``: the first of 'null_order_id',
    'conflicting_order_id', 'unreadable_created_at', 'repeated_row' and 'valid' that applies.

    Rows whose id occurs once, or is NULL, have their status by themselves. The
    others are first grouped per exact row value (record, file and landing
    time) with a copy count, which collapses re-deliveries map-side. Per-id
    facts are an aggregate over those groups (an id conflicts when its
    smallest and largest content differ; its earliest (landing time, file)
    group yields the one 'valid' copy), joined back on the id. Aggregates are
    combined map-side and adaptive execution splits a skewed join key, so an id
    with very many distinct copies is not one task. Finally each group
    is expanded back into its copies: one output row per input row.

    The result may be used several times without searching for copies again if
    ``staging`` names a new folder in shared storage: what the search found is kept there.
    """
    cols = orders.columns
    marks = repeat_marks(orders)
    if staging:
        marks = materialize(marks, f"{staging}/marks")
    once, repeated = split_by_repeats(orders, marks)
    alone = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("date_partition").isNull(), "unreadable_created_at")
        .otherwise("valid")
    )
    once = with_date_partition(once).withColumn("status", alone)
    groups = repeated.groupBy(*cols).agg(F.count("*").alias("_copies"))
    content = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    per_id = groups.groupBy("order_id").agg(
        (F.min(content) != F.max(content)).alias("_conflict"),
        F.min(F.struct("landed_at", "source_file")).alias("_first"),
    )
    stats = groups.join(per_id, "order_id")
    is_first_group = F.struct("landed_at", "source_file") == F.col("_first")
    expanded = stats.select(
        "*",
        creation_day("order_created_at").alias("date_partition"),
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
    )
    # with a single content per id, the earliest (landing time, file) names exactly one group
    status = (
        F.when(F.col("_conflict"), "conflicting_order_id")
        .when(F.col("date_partition").isNull(), "unreadable_created_at")
        .when(is_first_group & (F.col("_copy") == 1), "valid")
        .otherwise("repeated_row")
    )
    compared = expanded.select(*cols, "date_partition", status.alias("status"))
    return once.unionByName(materialize(compared, f"{staging}/repeated") if staging else compared)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same result as the operator above it over the
# input tables registered as views under their names; tests compare the two.

_DAY = duckdb_creation_day("order_created_at")
_DATE = duckdb_creation_date("order_created_at")
_FOLDER = duckdb_folder_day("source_file")
_RECORD = "order_id, order_total, product_info, customer_info, payment_info, delivery_address, order_created_at"

DERIVE_DATE_PARTITION_SQL = f"""
SELECT order_id, source_file, order_created_at, {_DAY} AS date_partition FROM order_landing
"""

DEDUPE_ORDERS_SQL = """
SELECT order_id, source_file, landed_at, order_created_at, order_total, customer_id, product_id, copies
FROM (
  SELECT order_id, source_file, landed_at, order_created_at, order_total,
         customer_info.customer_id AS customer_id, product_info.product_id AS product_id,
         count(*) OVER (PARTITION BY order_id) AS copies,
         row_number() OVER (PARTITION BY order_id ORDER BY landed_at, source_file,
             order_created_at NULLS LAST, order_total NULLS LAST,
             customer_info.customer_id NULLS FIRST, product_info.product_id NULLS FIRST) AS rn
  FROM order_landing WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

REPEATED_ORDER_IDS_SQL = f"""
WITH c AS (SELECT order_id, count(*) AS distinct_contents
           FROM (SELECT DISTINCT {_RECORD} FROM order_landing WHERE order_id IS NOT NULL) GROUP BY 1),
r AS (SELECT order_id, count(*) AS row_count, count(DISTINCT source_file) AS distinct_files,
             count(DISTINCT landed_at) AS landings
      FROM order_landing WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT r.order_id, r.row_count, c.distinct_contents, r.distinct_files,
       CASE WHEN c.distinct_contents > 1 THEN 'conflict'
            WHEN r.distinct_files > 1 OR r.landings > 1 THEN 'resend' ELSE 'exact' END AS kind
FROM r JOIN c ON c.order_id = r.order_id
"""

MISFILED_ORDERS_SQL = f"""
SELECT order_id, source_file, folder_day, date_partition,
       CAST(date_diff('day', CAST(date_partition AS DATE), TRY_CAST(folder_day AS DATE)) AS INTEGER) AS days_off
FROM (SELECT order_id, source_file, {_FOLDER} AS folder_day, {_DAY} AS date_partition FROM order_landing)
WHERE date_partition IS NOT NULL AND folder_day <> date_partition
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT {_DATE} AS d, CAST(timezone('UTC', landed_at) AS DATE) AS ld FROM order_landing),
g AS (SELECT d, CAST(date_diff('day', d, ld) AS INTEGER) AS lag_days, count(*) AS row_count
      FROM r WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT strftime(d, '%Y-%m-%d') AS date_partition, lag_days, row_count,
       row_count / sum(row_count) OVER (PARTITION BY d) AS share
FROM g
"""

RECONCILE_ZONES_SQL = f"""
WITH r AS (SELECT {_FOLDER} AS fday, {_DAY} AS cday, order_total FROM order_landing),
raw AS (SELECT fday AS day, count(*) AS n, sum(order_total) AS total FROM r GROUP BY 1),
tr AS (SELECT cday AS day, count(*) AS n, sum(order_total) AS total FROM r GROUP BY 1)
SELECT coalesce(raw.day, tr.day) AS day,
       CAST(coalesce(raw.n, 0) AS BIGINT) AS raw_rows, CAST(raw.total AS BIGINT) AS raw_total,
       CAST(coalesce(tr.n, 0) AS BIGINT) AS trusted_rows, CAST(tr.total AS BIGINT) AS trusted_total
FROM raw FULL OUTER JOIN tr ON raw.day IS NOT DISTINCT FROM tr.day
"""

QUARANTINE_STATUS_SQL = f"""
WITH g AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n_id,
         row_number() OVER (PARTITION BY order_id ORDER BY landed_at, source_file) AS rn,
         {_DAY} AS date_partition
  FROM order_landing),
c AS (SELECT order_id, count(*) AS contents
      FROM (SELECT DISTINCT {_RECORD} FROM order_landing WHERE order_id IS NOT NULL) GROUP BY 1)
SELECT g.order_id, source_file, landed_at, date_partition,
       CASE WHEN g.order_id IS NULL THEN 'null_order_id'
            WHEN c.contents > 1 THEN 'conflicting_order_id'
            WHEN date_partition IS NULL THEN 'unreadable_created_at'
            WHEN rn = 1 THEN 'valid' ELSE 'repeated_row' END AS status
FROM g LEFT JOIN c ON c.order_id = g.order_id
"""

REPROCESS_DAYS_SQL = f"""
SELECT order_id, source_file, landed_at, date_partition
FROM (SELECT *, {_DAY} AS date_partition FROM order_landing)
WHERE date_partition IN ('2023-05-10', '2023-05-11', '2023-05-12')
"""

COMPACT_RAW_ZONE_SQL = f"""
SELECT {_FOLDER} AS folder_day, count(DISTINCT source_file) AS source_files, count(*) AS row_count
FROM order_landing GROUP BY 1
"""

FLATTEN_ORDERS_SQL = """
SELECT order_id, order_total,
       product_info.product_id AS product_id, product_info.product_description AS product_description,
       customer_info.customer_id AS customer_id, customer_info.customer_name AS customer_name,
       customer_info.customer_phone_number AS customer_phone_number,
       payment_info.payment_type AS payment_type, payment_info.card_number AS card_number,
       payment_info.provider AS provider, payment_info.expire AS expire,
       payment_info.security_code AS security_code,
       delivery_address.zip_code AS zip_code, delivery_address.country AS country,
       delivery_address.state AS state, delivery_address.city AS city,
       delivery_address.street AS street, delivery_address.number AS number,
       order_created_at, source_file, landed_at
FROM order_landing
"""

QUERY_TRUSTED_DAY_SQL = f"""
SELECT order_id, customer_info.customer_id AS customer_id, order_total, order_created_at
FROM order_landing WHERE {_DAY} = '2023-05-15'
"""

LANDING_LATENCY_SQL = f"""
WITH r AS (
  SELECT {_FOLDER} AS folder_day, date_trunc('hour', timezone('UTC', landed_at)) AS landing_hour,
         {duckdb_creation_micros("order_created_at")} AS t, epoch_us(landed_at) AS l
  FROM order_landing),
g AS (
  SELECT folder_day, landing_hour, count(*) AS rows, count(t) AS readable_rows,
         count(*) FILTER (WHERE l - t > 86400000000) AS late_rows
  FROM r GROUP BY 1, 2)
SELECT folder_day, landing_hour, rows, late_rows,
       CASE WHEN readable_rows > 0 THEN late_rows / readable_rows END AS late_share
FROM g
"""
