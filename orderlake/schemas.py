"""Declared schemas of the order record and the zone tables.

The raw zone never declares a schema of its own; reading JSON with this schema
skips the inference pass over every file and keeps digit strings (postcodes,
security codes) as text, so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_description", T.StringType()),
    ]
)

CUSTOMER_INFO = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_phone_number", T.StringType()),
    ]
)

PAYMENT_INFO = T.StructType(
    [
        T.StructField("payment_type", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("expire", T.StringType()),
        T.StructField("security_code", T.StringType()),
    ]
)

DELIVERY_ADDRESS = T.StructType(
    [
        T.StructField("zip_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("number", T.StringType()),
    ]
)

# The order document, in record order.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_total", T.LongType()),
        T.StructField("product_info", PRODUCT_INFO),
        T.StructField("customer_info", CUSTOMER_INFO),
        T.StructField("payment_info", PAYMENT_INFO),
        T.StructField("delivery_address", DELIVERY_ADDRESS),
        T.StructField("order_created_at", T.StringType()),
    ]
)

# The seven record fields; "content" of an order means exactly these.
RECORD_FIELDS = [f.name for f in ORDER_SCHEMA.fields]

STRUCT_FIELDS = {
    f.name: f.dataType for f in ORDER_SCHEMA.fields if isinstance(f.dataType, T.StructType)
}


def leaf_paths(schema: T.StructType = ORDER_SCHEMA, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted path and type of every leaf of a (nested) struct schema, in schema order."""
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path + "."))
        else:
            out.append((path, field.dataType))
    return out


# The 19 leaves of the order record.
ORDER_LEAVES = leaf_paths()

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_phone_number"]

# Landing metadata carried next to every raw record.
LANDING_SCHEMA = T.StructType(
    ORDER_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
