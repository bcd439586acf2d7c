"""Flat and nested forms of the order record.

Exports and SQL users want one wide row per record; the raw zone stores the
nested document. Both directions are plain projections (no shuffle), so nested
field pruning still reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ORDER_SCHEMA, STRUCT_FIELDS


def flatten_record(orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every leaf of the record as a top-level column named after the leaf, in record order,
    followed by the ``keep`` columns. A NULL struct gives NULL in each of its leaves."""
    cols = []
    for field in ORDER_SCHEMA.fields:
        if field.name in STRUCT_FIELDS:
            cols.extend(F.col(f"{field.name}.{leaf}").alias(leaf) for leaf in STRUCT_FIELDS[field.name].names)
        else:
            cols.append(F.col(field.name))
    return orders.select(*cols, *(keep or []))


def nest_record(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The inverse of :func:`flatten_record`: group leaf columns back into the four structs.

    A struct whose leaves are all NULL stays a struct with NULL leaves; the
    flat form cannot tell it from a NULL struct.
    """
    cols = []
    for field in ORDER_SCHEMA.fields:
        if field.name in STRUCT_FIELDS:
            cols.append(F.struct(*[F.col(leaf) for leaf in STRUCT_FIELDS[field.name].names]).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType))
    return flat.select(*cols, *(keep or []))


def select_fields(df: DataFrame, paths: list[str]) -> DataFrame:
    """Lift (possibly dotted) field paths to top-level columns named after their last part."""
    return df.select(*[F.col(p).alias(p.split(".")[-1]) for p in paths])


def attach_products(orders: DataFrame, catalog: DataFrame, on: str = "product_index") -> DataFrame:
    """Give each order the id, description and price of its catalog product (inner equi-join).

    The catalog is small next to the orders; adaptive execution broadcasts it
    while its measured size is under the broadcast threshold.
    """
    products = catalog.select(on, "product_id", "product_description", "price")
    return orders.join(products, on, "inner")
