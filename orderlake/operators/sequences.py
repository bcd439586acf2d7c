"""Ordered computations that stay balanced when one key holds a large share of rows.

A window partitioned by customer id sends every row of that customer to one
task; one reseller account holding a tenth (or a third) of all orders would
then be one huge task. The helpers here split each key's ordered sequence into
**buckets** of a monotone bucket column (for example the creation minute), run
the window per (key, bucket), and stitch the buckets together through small
per-bucket summaries. Ordering inside a key is preserved because the bucket
column is monotone in the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(
    df: DataFrame,
    key: list[str],
    bucket: str,
    order: list[Column],
    values: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><value>`` holding each value of the previous row of the same key in ``order``,
    plus ``<prefix>exists`` (FALSE for a key's first row).

    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    w = Window.partitionBy(*key, bucket).orderBy(*order)
    with_lag = df.select(
        "*",
        *[F.lag(F.col(v)).over(w).alias(f"{prefix}{v}") for v in values],
        F.row_number().over(w).alias("_pos"),
        F.count("*").over(Window.partitionBy(*key, bucket)).alias("_n"),
    )
    # last row of every (key, bucket), then the previous non-empty bucket's last row per key
    lasts = with_lag.filter(F.col("_pos") == F.col("_n")).select(*key, bucket, *[F.col(v).alias(f"_last_{v}") for v in values])
    wb = Window.partitionBy(*key).orderBy(bucket)
    carried = lasts.select(
        *key,
        bucket,
        *[F.lag(f"_last_{v}").over(wb).alias(f"_carry_{v}") for v in values],
        (F.row_number().over(wb) > 1).alias("_has_prev_bucket"),
    )
    joined = with_lag.join(carried, on=[*key, bucket], how="left")
    first_in_bucket = F.col("_pos") == 1
    out = joined.select(
        *[c for c in with_lag.columns if not c.startswith(prefix) and c not in ("_pos", "_n")],
        *[
            F.when(first_in_bucket, F.col(f"_carry_{v}")).otherwise(F.col(f"{prefix}{v}")).alias(f"{prefix}{v}")
            for v in values
        ],
        F.when(first_in_bucket, F.coalesce(F.col("_has_prev_bucket"), F.lit(False))).otherwise(F.lit(True)).alias(
            f"{prefix}exists"
        ),
    )
    return out


def number_and_next(df: DataFrame, key: list[str], bucket: str, order: list[Column], value: str, out: str = "position") -> DataFrame:
    """Add ``out`` (1-based position of the row within its key in ``order``) and ``next_<value>``
    (``value`` of the following row, NULL for the last), from one window per (key, bucket) and one
    small per-bucket summary stitched in a single join."""
    w = Window.partitionBy(*key, bucket).orderBy(*order)
    local = df.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.lead(F.col(value)).over(w).alias("_next_local"),
    )
    sizes = local.groupBy(*key, bucket).agg(F.count("*").alias("_size"), F.min_by(F.col(value), F.col("_pos")).alias("_first"))
    wb = Window.partitionBy(*key).orderBy(bucket)
    summary = sizes.select(
        *key,
        bucket,
        F.coalesce(F.sum("_size").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead(F.col("_first")).over(wb).alias("_next_first"),
    )
    joined = local.join(summary, on=[*key, bucket], how="left")
    return joined.select(
        *df.columns,
        (F.col("_pos") + F.col("_offset")).alias(out),
        F.when(F.col("_next_local").isNotNull(), F.col("_next_local")).otherwise(F.col("_next_first")).alias(f"next_{value}"),
    )


def ranked_within(
    df: DataFrame,
    group: list[str],
    bucket: Column,
    order: list[Column],
    out: str = "row_index",
    weight: str | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ``order``.

    ``bucket`` is a coarse, order-preserving prefix of the sort key (for
    instance the first characters of a sorted id). Rows are numbered inside
    each (group, bucket) and shifted by the sizes of the preceding buckets of
    the group, so a large group is numbered by many tasks instead of one.
    With ``weight``, each row stands for that many consecutive positions (for
    example a group of identical copies) and ``out`` is the first of them.
    """
    tagged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    if weight is None:
        local = tagged.withColumn("_local", F.row_number().over(w) - 1)
        sizes = tagged.groupBy(*group, "_bucket").agg(F.count("*").alias("_size"))
    else:
        before = F.sum(F.col(weight)).over(w.rowsBetween(Window.unboundedPreceding, -1))
        local = tagged.withColumn("_local", F.coalesce(before, F.lit(0)))
        sizes = tagged.groupBy(*group, "_bucket").agg(F.sum(F.col(weight)).alias("_size"))
    wb = Window.partitionBy(*group).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(wb), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, on=[*[local[g].eqNullSafe(offsets[g]) for g in group], local["_bucket"].eqNullSafe(offsets["_bucket"])], how="left")
    return joined.select(
        *[local[c] for c in df.columns], (local["_local"] + offsets["_offset"]).alias(out)
    )
