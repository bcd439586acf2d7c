"""Orders for analysts: no personal or card data, but customers can still be told apart."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timeparse import creation_day


def keyed_token(value: Column, key: str) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal: equal for equal texts, unknowable without the key."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")

    def digest(constant: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ constant for byte in block)), message), 256)

    return digest(0x5C, F.unhex(digest(0x36, value.cast("binary"))))


def masked_card(number: Column) -> Column:
    """All characters but the last four as ``*``, and those too where there are no more than four."""
    length = F.char_length(number)
    shown = F.when(length > 4, F.right(number, F.lit(4))).otherwise("")
    return F.concat(F.repeat(F.lit("*"), length - F.char_length(shown)), shown)


def masked_orders(orders: DataFrame, key: str) -> DataFrame:
    """One row per order row without names, phones, codes, or addresses below the state.

    ``customer_token`` stands for the customer id; without ``key`` it cannot be
    worked out from the id. Another key gives other tokens.
    """
    return orders.select(
        "order_id",
        creation_day("order_created_at").alias("date_partition"),
        "order_total",
        "product_info.product_id",
        keyed_token(F.col("customer_info.customer_id"), key).alias("customer_token"),
        "payment_info.payment_type",
        "payment_info.provider",
        masked_card(F.col("payment_info.card_number")).alias("card_masked"),
        "delivery_address.state",
    )
