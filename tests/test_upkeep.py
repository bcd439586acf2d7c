"""Changes to filled zones: erasing, releasing, replacing partitions, and masked copies."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import hmac
import json
import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from builders import UTC, landing_df, order
from orderlake.operators import baskets, masking
from orderlake.plans import replacement, upkeep, zones

ORDERS = [
    order("o-1", customer=("c-1", "Ana", "1")),
    order("o-2", customer=("c-2", "Bo", "2")),
    order("o-3", customer=("c-2", "Bo", "2"), created="2023-05-02 10:00:00", source="raw/orders/2023-05-03/a.json"),
    order("o-4", customer=("c-1", "Ana", "1"), created="NaN"),
    order("o-4", customer=("c-1", "Ana", "1"), created="NaN"),
    order("o-5", customer=None, created=None),
]


def files_of(path):
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path.removeprefix('file:')}/**/part-*", recursive=True)}


def test_an_erased_customer_is_in_no_zone(spark, work):
    raw, trusted, business = f"{work}/raw", f"{work}/trusted", f"{work}/business"
    landed = landing_df(spark, ORDERS)
    documents = zones.whole_documents(landed).selectExpr("regexp_extract(source_file, 'orders/([^/]+)', 1) as day", "value")
    extra = json.dumps({"order_id": "o-6", "customer_info": {"customer_id": "c-1", "email": "a@b"}, "channel": "app", "weight": 1.50})
    documents.union(spark.createDataFrame([("2023-05-01", extra)])).write.partitionBy("day").text(raw)
    zones.write_trusted(landed, trusted)
    spark.createDataFrame([("c-1", "Ana"), ("c-3", None)], "customer_id string, customer_name string").write.parquet(business)
    before, lines = files_of(raw) | files_of(trusted), {row[0] for row in spark.read.text(raw).select("value").collect()}

    report = {tuple(row) for row in upkeep.erase_customer(spark, "c-1", raw, trusted, business).collect()}
    assert report == {
        ("raw", "2023-05-01", 6, 4), ("trusted", "2023-05-01", 2, 1), ("trusted", None, 3, 2), ("business", None, 2, 1),
    }
    after = spark.read.text(raw).select("value").collect()
    assert not any("c-1" in row[0] for row in after) and len(after) == 7
    assert {row[0] for row in after} & lines == {line for line in lines if "c-1" not in line}
    changed = next(json.loads(row[0]) for row in after if "o-6" in row[0])
    assert changed == {"order_id": "o-6", "customer_info": None, "payment_info": None, "delivery_address": None, "channel": "app", "weight": 1.5} or (
        changed == {"order_id": "o-6", "customer_info": None, "channel": "app", "weight": 1.5}
    )
    rows = spark.read.parquet(trusted)
    assert rows.count() == 6 and rows.filter("customer_info.customer_id = 'c-1'").count() == 0
    assert rows.filter("order_id = 'o-1' and payment_info is null and product_info is not null").count() == 1
    assert [tuple(row) for row in spark.read.parquet(business).collect()] == [("c-3", None)]
    kept = {name: time for name, time in before.items() if "day=2023-05-03" in name or "date_partition=2023-05-02" in name}
    assert kept and kept.items() <= (files_of(raw) | files_of(trusted)).items()
    assert upkeep.erase_customer(spark, "c-1", raw, trusted, business).count() == 0


def test_a_stopped_replacement_is_finished(spark, work, monkeypatch):
    zone = f"{work}/zone"
    spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "c")], "x int, part string").write.partitionBy("part").parquet(zone)
    new = spark.read.parquet(zone).filter("part = 'a' or part is null").selectExpr("x * 10 as x", "part")
    monkeypatch.setattr(replacement, "_apply", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        replacement.replace_partitions(new, zone, "part", ["a", "b", None])
    monkeypatch.undo()
    assert sorted(row[0] for row in spark.read.parquet(zone).select("x").collect()) == [1, 2, 3, 4]
    assert replacement.finish_replacements(spark, zone) == 1
    assert sorted(row[0] for row in spark.read.parquet(zone).select("x").collect()) == [4, 10, 30]
    assert replacement.finish_replacements(spark, zone) == 0


def test_erasing_rewrites_a_gzipped_zone_without_a_shuffle(spark, work, monkeypatch):
    raw, trusted, business = f"{work}/raw", f"{work}/trusted", f"{work}/business"
    landed = landing_df(spark, ORDERS)
    documents = zones.whole_documents(landed).selectExpr("regexp_extract(source_file, 'orders/([^/]+)', 1) as day", "value")
    documents.coalesce(1).write.partitionBy("day").text(raw, compression="gzip")
    zones.write_trusted(landed, trusted, rebalance=False)
    landed.selectExpr("customer_info.customer_id").write.parquet(business)
    hinted, hint = [], DataFrame.hint
    monkeypatch.setattr(DataFrame, "hint", lambda df, *names: hinted.append(names) or hint(df, *names))
    report = upkeep.erase_customer(spark, "c-1", raw, trusted, business, raw_compression="gzip").collect()
    assert hinted == [] and len(report) == 4
    files = [name for name in files_of(raw) if "day=2023-05-01" in name]
    assert len(files) == 1 and files[0].endswith(".gz")
    left = [json.loads(row[0]) for row in spark.read.text(raw).select("value").collect()]
    assert sorted(row["order_id"] for row in left) == ["o-1", "o-2", "o-3", "o-4", "o-4", "o-5"]
    assert {row["order_id"] for row in left if row["customer_info"]} == {"o-2", "o-3"}
    assert spark.read.parquet(trusted).filter("customer_info is not null").count() == 2


def later(hours):
    return dt.datetime(2023, 6, 16, hours, tzinfo=UTC)


@pytest.mark.parametrize("stopped", [False, True])
def test_released_orders_move_once(spark, work, monkeypatch, stopped):
    held = [
        order("good"),
        order("torn", total=1), order("torn", total=2), order("torn", total=2),
        order("blurred", created="NaN"),
        order("still", created="NaN"),
        order("split", created="NaN"),
        order("early", created="NaN", landed=later(9)),
        order(None),
    ]
    sent = [
        order("good", total=5, landed=later(1)),
        order("torn", total=1, landed=later(1)), order("torn", total=7, source="raw/z", landed=later(2)), order("torn", total=7, source="raw/b", landed=later(2)),
        order("blurred", created="2023-05-04 10:00:00", landed=later(1)),
        order("still", created="NaN", landed=later(1)),
        order("split", total=1, landed=later(1)), order("split", total=2, landed=later(1)),
        order("early", landed=later(8)),
        order(None, landed=later(1)),
    ]
    trusted, quarantine = f"{work}/trusted/orders", f"{work}/quarantine/orders"
    zones.split_quarantine(landing_df(spark, held), trusted, quarantine)
    resends = landing_df(spark, sent)
    if stopped:
        monkeypatch.setattr(upkeep, "replace_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.release_quarantined(spark, resends, trusted, quarantine, f"{work}/first")
        monkeypatch.undo()
    released = upkeep.release_quarantined(spark, resends, trusted, quarantine, f"{work}/run")
    found = {tuple(row) for row in released.select("order_id", "reason", "held_rows", "source_file", "record.order_total", "date_partition").collect()}
    assert found == {
        ("torn", "conflicting_order_id", 3, "raw/b", 7, "2023-05-01"),
        ("blurred", "unreadable_created_at", 1, "raw/orders/2023-05-01/2023-05-01-00.json", 1000, "2023-05-04"),
    }
    for run in ("again", "and-again"):
        assert sorted(row[0] for row in spark.read.parquet(trusted).select("order_id").collect()) == ["blurred", "good", "torn"]
        left = spark.read.parquet(quarantine).select("order_id").collect()
        assert sorted(str(row[0]) for row in left) == ["None", "early", "split", "still"]
        assert upkeep.release_quarantined(spark, resends, trusted, quarantine, f"{work}/{run}").count() == 0


def test_tokens_are_keyed_hashes(spark):
    values = ["c-1", "c-2", "c-1", "", "é", None]
    rows = spark.createDataFrame([(i, value) for i, value in enumerate(values)], "i int, id string")
    for key in ("a", "ã" * 40):
        found = [row[0] for row in rows.orderBy("i").select(masking.keyed_token(rows["id"], key)).collect()]
        assert found == [v if v is None else hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values]


def test_cards_show_four_digits_at_most(spark):
    cards = {"1234567890": "******7890", "12345": "*2345", "1234": "****", "1": "*", "": "", None: None}
    rows = spark.createDataFrame([(card,) for card in cards], "card string")
    assert {row[0]: row[1] for row in rows.select("card", masking.masked_card(rows["card"])).collect()} == cards


def test_pairs_of_products_with_a_customer_who_bought_everything(spark):
    bought = {("all", f"p-{i}") for i in range(60)} | {(f"c-{i}", f"p-{i * j % 60}") for i in range(40) for j in range(1, 5)}
    rows = spark.createDataFrame(sorted(bought), "customer_id string, product_id string")
    products = sorted({product for _, product in bought})
    buyers = {product: {c for c, p in bought if p == product} for product in products}
    expected = {(a, b, len(buyers[a] & buyers[b]), len(buyers[a]), len(buyers[b])) for a in products for b in products if a < b}
    for block in (7, 1000):
        assert {tuple(row) for row in baskets.bought_together(rows, block).collect()} == {row for row in expected if row[2]}


def test_orders_landed_once_are_quarantined_and_released(spark, work):
    held = [order(f"o-{i}", created="NaN" if i % 2 else "2023-05-01 10:00:00") for i in range(20)] + [order("torn", total=1), order("torn", total=2)]
    status = zones.quarantine_status(landing_df(spark, held))
    assert "Union" in status._jdf.queryExecution().executedPlan().toString()  # only "torn" needs a search for conflicts
    trusted, quarantine = f"{work}/trusted/orders", f"{work}/quarantine/orders"
    zones.split_quarantine(landing_df(spark, held), trusted, quarantine)
    resends = landing_df(spark, [order("o-1", landed=later(1)), order("o-2", landed=later(1)), order("torn", landed=later(1))])
    released = upkeep.release_quarantined(spark, resends, trusted, quarantine, f"{work}/run")
    assert sorted((r["order_id"], r["reason"], r["held_rows"]) for r in released.collect()) == [
        ("o-1", "unreadable_created_at", 1), ("torn", "conflicting_order_id", 2),
    ]
    assert spark.read.parquet(trusted).count() == 12 and spark.read.parquet(quarantine).count() == 9
