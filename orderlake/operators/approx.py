"""Approximate profiling with bounded memory per group.

Each estimate uses a sketch that Spark merges map-side: an HLL sketch
(``hll_sketch_agg``, Apache DataSketches) for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. The
sketches are compact binary buffers, so many of them fit in one aggregate, and
they could be stored and merged later. The error targets below are tighter
than the stated bounds (5% for distinct counts, 1% rank error for quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timeparse import creation_date
from orderlake.schemas import ORDER_LEAVES

# HLL sketch size: 2^14 registers, about 0.8% relative standard error, so 5% is six deviations out
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy = 0.1%
QUANTILE_ACCURACY = 1000


def approx_distinct(c, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``c`` (an aggregate expression)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def distinct_customers_by_day(orders: DataFrame, error: float = 0.01) -> DataFrame:
    """Per creation day: exact rows with a customer id, and an estimate of distinct customer ids.

    ``error`` is the relative standard deviation. The registers behind this
    estimate keep maxima, so it is the same for any order and layout of the rows.
    """
    rows = orders.select(
        creation_date("order_created_at").alias("day"), F.col("customer_info.customer_id").alias("customer_id")
    ).filter(F.col("day").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("day").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("customer_id", error).cast("double").alias("approx_customers"),
    )


def order_total_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per creation day: rows with a total, and the approximate median, 90th and 99th percentile
    totals; each is an actual total of that day."""
    rows = orders.select(creation_date("order_created_at").alias("day"), "order_total").filter(
        F.col("day").isNotNull() & F.col("order_total").isNotNull()
    )
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("day").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(
        "day",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``share`` of all rows, with their row counts.

    Counts are exact (a distributed group-by whose memory per task is bounded
    by the ids in that task's shuffle partition), so they are within any error
    bound; the threshold is compared against the total row count.
    """
    # the total is one scalar; a Parquet row count is answered from file footers
    n = orders.count()
    counts = (
        orders.select(F.col("customer_info.customer_id").alias("customer_id"))
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("approx_rows"))
    )
    return counts.filter(F.col("approx_rows") >= F.lit(n * share))


def column_cardinality(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null values of every leaf of the record, from one aggregate."""
    aggs = [approx_distinct(F.col(path), lg_k).alias(f"a{i}") for i, (path, _) in enumerate(ORDER_LEAVES)]
    wide = orders.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(path).alias("field_path"), F.col(f"a{i}").cast("double").alias("approx_distinct"))
            for i, (path, _) in enumerate(ORDER_LEAVES)
        ]
    )
    return wide.select(F.inline(rows))
