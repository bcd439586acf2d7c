"""Quality checks and gates: counts on dirty rows, bounds, failure order, rejected batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import landing_df, order
from orderlake.operators.quality import (
    QualityGateError,
    customers_suite,
    enforce,
    matches_format,
    not_null,
    orders_suite,
    row_count_between,
    unique,
    validate,
)


def _report(df, checks, **kw):
    return {r["check_index"]: r.asDict() for r in validate(df, checks, **kw).collect()}


def test_counts_on_dirty_rows(spark):
    rows = [
        order("o-1"),
        order("o-1"),  # exact repeat
        order("o-2", created="2023-02-30 10:00:00"),
        order(None),
        order(None),
        order(""),  # an empty id is a value, not a null
    ]
    df = landing_df(spark, rows)
    rep = _report(df, [not_null("order_id"), unique("order_id"), matches_format("order_created_at", "%Y-%m-%d %H:%M:%S")])
    assert rep[1]["unexpected_count"] == 2 and not rep[1]["success"]
    assert rep[2]["unexpected_count"] == 2 and rep[2]["repeated_values"] == 1
    assert rep[3]["unexpected_count"] == 1
    assert all(r["row_count"] == 6 for r in rep.values())
    assert rep[1]["first_failure"] and not rep[2]["first_failure"]


@pytest.mark.parametrize("n,ok", [(0, False), (199, False), (200, True), (7000, True), (7001, False)])
def test_row_bounds_are_inclusive(spark, n, ok):
    df = spark.range(n)
    rep = _report(df, [row_count_between(200, 7000)])
    assert rep[1]["success"] is ok and rep[1]["row_count"] == n
    assert rep[1]["unexpected_count"] is None


def test_empty_batch(spark):
    df = landing_df(spark, [])
    rep = _report(df, orders_suite(200, 7000, day_column="order_created_at"))
    assert [rep[i]["success"] for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert [rep[i]["unexpected_count"] for i in (1, 2, 3, 4)] == [0, 0, 0, None]


def test_first_declared_failure_is_raised(spark):
    df = landing_df(spark, [order(None), order("o-1"), order("o-1")] + [order(f"x-{i}") for i in range(250)])
    staged = df.withColumn("date_partition", F.lit("2023-05-01"))
    with pytest.raises(QualityGateError) as err:
        enforce(staged, orders_suite())
    assert err.value.check.name == "not_null"
    assert "order_id" in str(err.value) and "must not be null" in str(err.value)
    assert [r["success"] for r in err.value.report] == [False, False, True, True]


def test_unenforced_check_does_not_block(spark):
    rows = [order(f"o-{i}") for i in range(10)]
    staged = landing_df(spark, rows).withColumn("date_partition", F.lit("2023-05-01"))
    report = enforce(staged, orders_suite(400, 600, enforce_row_count=False))
    assert report[3]["success"] is False and report[3]["enforced"] is False


def test_per_group_suite(spark):
    rows = [order("o-1", created="2023-05-01 10:00:00"), order("o-1", created="2023-05-02 10:00:00"),
            order("o-2", created="2023-05-02 11:00:00"), order("o-2", created="2023-05-02 12:00:00")]
    df = landing_df(spark, rows).withColumn("d", F.substring("order_created_at", 1, 10))
    rep = validate(df, [unique("order_id")], by=["d"]).collect()
    got = {r["d"]: (r["row_count"], r["unexpected_count"]) for r in rep}
    # o-1 repeats across days but not within one; o-2 repeats within 2023-05-02
    assert got == {"2023-05-01": (1, 0), "2023-05-02": (3, 2)}


def test_two_unique_checks(spark):
    rows = [order("o-1", customer=("c-1", "A", "1")), order("o-2", customer=("c-1", "A", "1")), order("o-2", customer=("c-2", "B", "2"))]
    df = landing_df(spark, rows).select("order_id", F.col("customer_info.customer_id").alias("cid"))
    rep = _report(df, [unique("order_id"), unique("cid")])
    assert rep[1]["unexpected_count"] == 2 and rep[2]["unexpected_count"] == 2


def test_customers_suite_rejects_two_phones(spark):
    df = spark.createDataFrame([("c-1", "Ana", "1"), ("c-1", "Ana", "2"), ("c-2", "Bia", "3")], "customer_id string, customer_name string, customer_phone_number string")
    with pytest.raises(QualityGateError) as err:
        enforce(df, customers_suite())
    assert err.value.check.name == "unique" and err.value.report[1]["unexpected_count"] == 2


def test_unknown_directive_is_rejected_up_front():
    with pytest.raises(ValueError):
        matches_format("x", "%Y-%j")
