"""Checks on what has landed: files against the sender's account, and orders placed twice by accident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.timeparse import creation_micros
from orderlake.schemas import RECORD_FIELDS


def reconcile_files(orders: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file that was sent or landed, with a ``status`` that says how the two agree.

    A record delivered twice in one file was sent once, so equal records of a
    file count once.
    """
    landed = (
        orders.select("source_file", *RECORD_FIELDS)
        .distinct()
        .groupBy("source_file")
        .agg(F.count("*").alias("landed"), F.coalesce(F.sum("order_total"), F.lit(0)).alias("total"))
    )
    both = manifest.select("source_file", "records_sent", "total_sent").join(landed, "source_file", "full")
    status = (
        F.when(F.col("landed").isNull(), "file_missing")
        .when(F.col("records_sent").isNull(), "file_unannounced")
        .when(F.col("landed") < F.col("records_sent"), "records_missing")
        .when(F.col("landed") > F.col("records_sent"), "records_extra")
        .when(F.col("total") != F.col("total_sent"), "total_differs")
        .otherwise("complete")
    )
    return both.select(
        "source_file",
        "records_sent",
        F.coalesce("landed", F.lit(0)).cast("long").alias("records_landed"),
        "total_sent",
        F.coalesce("total", F.lit(0)).cast("long").alias("total_landed"),
        status.alias("status"),
    )


def double_checkouts(orders: DataFrame, minutes: int = 10) -> DataFrame:
    """Purchases of a product that the same customer bought under another order id shortly before.

    Every purchase is compared within its own span of ``minutes`` and the one
    before, to which earlier purchases are copied, so that a customer with very
    many orders is spread over many groups.
    """
    span = minutes * 60_000_000
    text = F.col("order_created_at")
    purchases = (
        orders.select(
            "order_id",
            F.col("customer_info.customer_id").alias("customer_id"),
            F.col("product_info.product_id").alias("product_id"),
            F.when(text.contains(":"), creation_micros(text)).alias("micros"),  # a bare date has no time of day
        )
        .dropna()
        .distinct()
    )
    own = F.floor(F.col("micros") / span)
    copied = purchases.withColumn("span", F.explode(F.array(own, own + 1)))
    order = Window.partitionBy("customer_id", "product_id", "span").orderBy("micros", "order_id")
    before = F.struct(F.lag("order_id").over(order).alias("order_id"), F.lag("micros").over(order).alias("micros"))
    # what stands before a run of rows with one id is the last purchase under another id
    runs = copied.withColumn("before", F.when(F.lag("order_id").over(order) != F.col("order_id"), before))
    previous = F.last("before", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    apart = F.col("micros") - F.col("previous.micros")
    return (
        runs.withColumn("previous", previous)
        .filter((F.col("span") == own) & (apart <= span))
        .select(
            "order_id",
            "customer_id",
            "product_id",
            F.timestamp_micros("micros").alias("created_at"),
            F.col("previous.order_id").alias("previous_order_id"),
            F.floor(apart / 1_000_000).cast("long").alias("seconds_apart"),
        )
    )
