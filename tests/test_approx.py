"""Approximate reports against exact answers computed on the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import landing_df, order
from orderlake.functions import creation_date
from orderlake.operators import approx
from orderlake.sources.tables import order_landing


def test_distinct_customers_within_five_percent(spark, sf01):
    orders = order_landing(spark, sf01)
    got = {r["day"]: r["approx_customers"] for r in approx.distinct_customers_by_day(orders).collect()}
    exact = {
        r["day"]: r["n"]
        for r in orders.select(creation_date("order_created_at").alias("day"), F.col("customer_info.customer_id").alias("c"))
        .filter(F.col("day").isNotNull() & F.col("c").isNotNull())
        .groupBy("day")
        .agg(F.count_distinct("c").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_values_within_rank_error(spark, sf01):
    orders = order_landing(spark, sf01)
    got = {r["day"]: r for r in approx.order_total_quantiles(orders).collect()}
    values = {}
    for r in orders.select(creation_date("order_created_at").alias("day"), "order_total").filter(
        F.col("day").isNotNull() & F.col("order_total").isNotNull()
    ).collect():
        values.setdefault(r["day"], []).append(r["order_total"])
    for day, vals in values.items():
        n = len(vals)
        assert got[day]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][name]
            assert v in vals
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in vals if x >= v) >= (1 - q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf01):
    orders = order_landing(spark, sf01)
    n = orders.count()
    exact = {r[0]: r[1] for r in orders.groupBy(F.col("customer_info.customer_id")).count().collect() if r[0] is not None}
    got = {r["customer_id"]: r["approx_rows"] for r in approx.heavy_customers(orders, 0.01).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_column_cardinality_within_five_percent(spark, sf01):
    orders = order_landing(spark, sf01)
    got = {r["field_path"]: r["approx_distinct"] for r in approx.column_cardinality(orders).collect()}
    assert len(got) == 19
    for path in ("order_id", "customer_info.customer_id", "delivery_address.street", "order_total"):
        exact = orders.select(F.count_distinct(F.col(path))).first()[0]
        assert abs(got[path] - exact) <= 0.05 * exact, path


def test_distinct_customers_do_not_depend_on_row_order(spark):
    rows = [order(customer=(f"c-{i}", None, None)) for i in range(20_000)]
    found = {
        approx.distinct_customers_by_day(landing_df(spark, some).coalesce(tasks)).first()["approx_customers"]
        for some, tasks in ((rows, 1), (rows[::-1], 1), (rows, 7))
    }
    assert len(found) == 1
