"""Generated stand-in orders: the laws the generator promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators.generate import generate_orders


def _catalog(spark):
    rows = [(i, f"p-{i}", f"Produto {i}", 1000 + i) for i in range(7)]
    return spark.createDataFrame(rows, "product_index bigint, product_id string, product_description string, price bigint")


def test_generation_laws(spark):
    df = generate_orders(spark, _catalog(spark), "2023-05-01", days=3, per_day=50, seed=5)
    rows = df.collect()
    assert len(rows) == 150
    assert df.select("order_id").distinct().count() == 150
    assert df.select("customer_info.customer_id").distinct().count() == 150
    per_day = {r[0]: r[1] for r in df.groupBy(F.substring("order_created_at", 1, 10)).count().collect()}
    assert per_day == {"2023-05-01": 50, "2023-05-02": 50, "2023-05-03": 50}
    for r in rows:
        assert r["order_total"] == 1000 + int(r["product_info"]["product_id"][2:])
        assert r["payment_info"]["payment_type"] == "credit_card"
        assert r["payment_info"]["card_number"].isdigit() and len(r["payment_info"]["card_number"]) == 16
        assert r["payment_info"]["security_code"].isdigit() and len(r["payment_info"]["security_code"]) == 3
        assert r["delivery_address"]["zip_code"].isdigit() and r["delivery_address"]["country"] == "Brazil"
        assert r["payment_info"]["expire"][2] == "/"
    assert any(r["delivery_address"]["zip_code"].startswith("0") for r in rows)


def test_same_rows_under_any_partitioning(spark):
    a = generate_orders(spark, _catalog(spark), days=2, per_day=40, seed=9)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate_orders(spark, _catalog(spark).repartition(5), days=2, per_day=40, seed=9)
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    c = generate_orders(spark, _catalog(spark), days=2, per_day=40, seed=10)
    assert sorted(map(str, a.collect())) != sorted(map(str, c.collect()))
