"""Small landed-order rows built in tests. All names, ids, phones and cards are made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderlake.schemas import LANDING_SCHEMA

UTC = dt.timezone.utc


def order(
    order_id="o-1",
    total=1000,
    product=("p-1", "Cadeira Azul"),
    customer=("c-1", "Ana Souza", "+55 11 91234-5678"),
    payment=("credit_card", "0000111122223333", "Visa", "01/30", "012"),
    address=("01234567", "Brazil", "São Paulo", "São Paulo", "Rua A", "1"),
    created="2023-05-01 10:00:00",
    source="raw/orders/2023-05-01/2023-05-01-00.json",
    landed=dt.datetime(2023, 5, 2, 1, 0, tzinfo=UTC),
):
    """One landed row as a tuple in landing-schema order; pass None for a whole struct to null it."""
    return (
        order_id,
        total,
        tuple(product) if product is not None else None,
        tuple(customer) if customer is not None else None,
        tuple(payment) if payment is not None else None,
        tuple(address) if address is not None else None,
        created,
        source,
        landed,
    )


def landing_df(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)
