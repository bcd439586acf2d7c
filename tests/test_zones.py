"""Zone jobs: gated writes, partition layout, partial rebuilds, quarantine and compaction round trips."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from builders import landing_df, order
from orderlake.operators.quality import QualityGateError
from orderlake.plans import zones
from orderlake.schemas import RECORD_FIELDS


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _batch(n=250, **kw):
    return [order(f"o-{i:04d}", **kw) for i in range(n)]


def test_refine_orders_writes_by_creation_day(spark, work):
    # a 2 May order misfiled in the 1 May folder, with accents and leading zeros
    rows = _batch(249) + [order("o-late", created="2023-05-02 08:00:00", source="raw/orders/2023-05-01/2023-05-01-07.json")]
    trusted = f"{work}/trusted/orders"
    result = zones.refine_orders(landing_df(spark, rows), trusted)
    assert result.written
    back = zones.read_trusted(spark, trusted)
    assert back.count() == 250
    assert back.filter(F.col("order_id") == "o-late").first()["date_partition"] == "2023-05-02"
    one = back.filter(F.col("order_id") == "o-0001").first()
    assert one["delivery_address"]["state"] == "São Paulo" and one["payment_info"]["security_code"] == "012"
    assert sorted(p for p in os.listdir(_local(trusted)) if p.startswith("date_partition=")) == [
        "date_partition=2023-05-01",
        "date_partition=2023-05-02",
    ]


def test_rejected_batch_leaves_previous_output(spark, work):
    trusted = f"{work}/trusted/orders"
    zones.refine_orders(landing_df(spark, _batch()), trusted)
    before = {p: open(p, "rb").read() for p in glob.glob(_local(trusted) + "/**/*.parquet", recursive=True)}
    bad = _batch() + [order(None)]
    with pytest.raises(QualityGateError) as err:
        zones.refine_orders(landing_df(spark, bad), trusted)
    assert "order_id" in str(err.value)
    after = {p: open(p, "rb").read() for p in glob.glob(_local(trusted) + "/**/*.parquet", recursive=True)}
    assert before == after


def test_row_count_gate(spark, work):
    result = zones.refine_orders(landing_df(spark, _batch(10)), f"{work}/t", raise_on_reject=False)
    assert not result.written and result.error.check.name == "row_count"
    assert not os.path.exists(_local(f"{work}/t"))


def test_build_customers_dedupes_and_gates(spark, work):
    trusted = f"{work}/trusted/orders"
    business = f"{work}/business/customers"
    same = [order(f"o-{i}", customer=("c-1", "Ana", "+55 11 1")) for i in range(3)]
    zones.write_trusted(landing_df(spark, same), trusted)
    assert zones.build_customers(spark, trusted, business).written
    assert spark.read.parquet(business).collect() == [("c-1", "Ana", "+55 11 1")]
    # one id with a phone and with NULL: uniqueness fails and the old table stays
    conflicting = same + [order("o-9", customer=("c-1", "Ana", None))]
    zones.write_trusted(landing_df(spark, conflicting), trusted)
    with pytest.raises(QualityGateError) as err:
        zones.build_customers(spark, trusted, business)
    assert err.value.check.name == "unique"
    assert spark.read.parquet(business).collect() == [("c-1", "Ana", "+55 11 1")]


def _tree_digest(root: str) -> dict[str, str]:
    out = {}
    for p in glob.glob(root + "/**/*.parquet", recursive=True):
        out[os.path.relpath(p, root)] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return out


def test_reprocess_days_touches_only_those_days(spark, work):
    trusted = f"{work}/orders"
    days = [f"2023-05-{d:02d} 10:00:00" for d in (9, 10, 11, 12, 13)]
    rows = [order(f"o-{i}", created=c) for i, c in enumerate(days)]
    zones.write_trusted(landing_df(spark, rows), trusted)
    root = _local(trusted)
    before = _tree_digest(root)
    # a late 10 May order arrives; the 10-12 May partitions are rebuilt from all rows
    rows2 = rows + [order("o-late", created="2023-05-10 23:00:00", source="raw/orders/2023-05-14/x.json")]
    zones.reprocess_days(landing_df(spark, rows2), trusted, ["2023-05-10", "2023-05-11", "2023-05-12"])
    after = _tree_digest(root)
    untouched = {k: v for k, v in before.items() if "2023-05-09" in k or "2023-05-13" in k}
    assert untouched and all(after[k] == v for k, v in untouched.items())
    back = zones.read_trusted(spark, trusted)
    assert back.filter(F.col("date_partition") == "2023-05-10").count() == 2
    assert back.count() == 6
    zones.reprocess_days(landing_df(spark, rows2), trusted, ["2023-05-10", "2023-05-11", "2023-05-12"])
    assert zones.read_trusted(spark, trusted).count() == 6


def test_quarantine_holds_every_row_once(spark, work):
    rows = [
        order("o-1"),
        order("o-1"),  # exact re-delivery in the same file
        order("o-1", source="raw/orders/2023-05-02/x.json", landed=dt.datetime(2023, 5, 3, tzinfo=dt.timezone.utc)),
        order("o-2", total=1), order("o-2", total=2),  # conflicting content
        order("o-3", created="NaN"),
        order(None),
        order("o-4"),
    ]
    df = landing_df(spark, rows)
    status = zones.split_quarantine(df, f"{work}/trusted", f"{work}/quarantine")
    got = sorted((r["order_id"] or "", r["status"]) for r in status.collect())
    assert got == sorted([
        ("o-1", "valid"), ("o-1", "repeated_row"), ("o-1", "repeated_row"),
        ("o-2", "conflicting_order_id"), ("o-2", "conflicting_order_id"),
        ("o-3", "unreadable_created_at"), ("", "null_order_id"), ("o-4", "valid"),
    ])
    trusted = spark.read.parquet(f"{work}/trusted").count()
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    assert trusted == 2 and quarantined == 6


def test_quarantine_stages_and_moves_no_row_that_landed_once(spark, work, monkeypatch):
    rows = [order(f"o-{i}") for i in range(50)] + [order("o-7", total=2), order("o-8"), order("o-50", created="NaN"), order(None)]
    hinted, hint = [], DataFrame.hint
    monkeypatch.setattr(DataFrame, "hint", lambda df, *names: hinted.append(names) or hint(df, *names))
    zones.split_quarantine(landing_df(spark, rows), f"{work}/trusted", f"{work}/quarantine", rebalance=False)
    assert ("rebalance", "date_partition") not in hinted
    staged = spark.read.parquet(f"{work}/quarantine_staging/repeated")
    assert sorted(r["order_id"] for r in staged.collect()) == ["o-7", "o-7", "o-8", "o-8"]
    assert sorted(r["order_id"] for r in zones.read_trusted(spark, f"{work}/trusted").collect()) == sorted(f"o-{i}" for i in range(50) if i != 7)
    held = spark.read.parquet(f"{work}/quarantine").select("order_id", "status").collect()
    assert sorted((r["order_id"] or "", r["status"]) for r in held) == [
        ("", "null_order_id"), ("o-50", "unreadable_created_at"), ("o-7", "conflicting_order_id"), ("o-7", "conflicting_order_id"), ("o-8", "repeated_row"),
    ]


def test_quarantine_without_a_repeated_id(spark, work):
    status = zones.split_quarantine(landing_df(spark, [order("o-1"), order("o-2", created=None)]), f"{work}/trusted", f"{work}/quarantine")
    assert sorted((r["order_id"], r["status"]) for r in status.collect()) == [("o-1", "valid"), ("o-2", "unreadable_created_at")]


def test_compaction_keeps_records(spark, work):
    rows = [
        order("o-1", address=("01234567", "Brazil", "Paraná", "Curitiba", "Rua Ç", "7")),
        order("o-2", customer=None, created=None),
        order("o-2", customer=None, created=None),
        order("o-3", source="raw/orders/2023-05-02/y.json"),
    ]
    df = landing_df(spark, rows)
    _write_small_files(df, f"{work}/raw")
    before = sorted(spark.read.text(f"{work}/raw").collect())
    zones.compact_raw_zone(spark, f"{work}/raw")
    assert sorted(spark.read.text(f"{work}/raw").collect()) == before

    files = glob.glob(_local(f"{work}/raw") + "/day=*/part-*")
    assert len(files) == 2
    texts = [json.loads(line) for p in files for line in open(p, encoding="utf-8")]
    assert len(texts) == 4
    assert any(t["delivery_address"]["street"] == "Rua Ç" and t["delivery_address"]["zip_code"] == "01234567" for t in texts)
    assert sum(1 for t in texts if t["customer_info"] is None and t["order_created_at"] is None) == 2


def _write_small_files(orders, path):
    documents = zones.whole_documents(orders).selectExpr("regexp_extract(source_file, 'orders/([^/]+)', 1) as day", "value")
    documents.repartition(4).write.partitionBy("day").text(path)


def test_order_documents_round_trip(spark):
    df = landing_df(spark, [order("o-1", customer=("c-1", "Zélia", None))])
    doc = json.loads(zones.order_documents(df).first()["document"])
    assert list(doc) == RECORD_FIELDS
    assert doc["customer_info"] == {"customer_id": "c-1", "customer_name": "Zélia", "customer_phone_number": None}
    assert doc["payment_info"]["card_number"] == "0000111122223333" and doc["order_total"] == 1000


def test_landing_keys_are_padded(spark, sf001):
    from orderlake import jobs

    keys = {r["object_key"] for r in jobs.land_orders_by_day(spark, sf001).collect()}
    day = "2023-05-01"
    numbers = sorted(int(k.rsplit("-", 1)[1][:-5]) for k in keys if k.startswith(f"raw/orders/{day}/"))
    assert numbers == list(range(len(numbers))) and len(numbers) > 10
    for n, text in ((0, "00"), (9, "09"), (10, "10")):
        assert f"raw/orders/{day}/{day}-{text}.json" in keys, n


def test_landing_moves_documents_once(spark):
    rows = [order(f"o-{i % 7}" if i % 5 else None, total=i % 3, created=f"2023-05-0{1 + i % 2} 10:00:00") for i in range(200)]
    rows += [order("hot", created="2023-05-01 11:00:00")] * 300
    manifest = zones.landing_manifest(landing_df(spark, rows))
    plan = manifest._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "document" in line and ("Sort [" in line or "Window [" in line)]
    found = sorted(manifest.collect(), key=lambda r: (r["day"], int(r["object_key"].rsplit("-", 1)[1][:-5])))
    assert [(r["day"], r["order_id"], r["document"]) for r in found] == sorted(
        ((r["day"], r["order_id"], r["document"]) for r in found), key=lambda r: (r[0], r[1] is None, r[1] or "", r[2])
    )
    for day, size in (("2023-05-01", 400), ("2023-05-02", 100)):
        assert [r["object_key"] for r in found if r["day"] == day] == [f"raw/orders/{day}/{day}-{n:02d}.json" for n in range(size)]


def test_partition_files_add_up(spark, work):
    rows = [order(f"o-{i}", created=f"2023-05-0{1 + i % 3} 10:00:00") for i in range(30)]
    trusted = f"{work}/orders"
    zones.write_trusted(landing_df(spark, rows), trusted)
    got = {r["partition_value"]: (r["files"], r["rows"]) for r in zones.partition_files(spark, trusted).collect()}
    assert {k: v[1] for k, v in got.items()} == {"2023-05-01": 10, "2023-05-02": 10, "2023-05-03": 10}
    assert all(files >= 1 for files, _ in got.values())


def test_publish_switches_the_table_to_the_new_version(spark, work):
    spark.sql("CREATE DATABASE IF NOT EXISTS publish_check")
    spark.sql("DROP TABLE IF EXISTS publish_check.customers")
    first = spark.createDataFrame([("c-1", "Ana")], "customer_id string, customer_name string")
    second = spark.createDataFrame([("c-1", "Ana B"), ("c-2", "Bia")], "customer_id string, customer_name string")
    zones.publish_table(spark, first, f"{work}/customers", "publish_check.customers")
    assert spark.table("publish_check.customers").collect() == [("c-1", "Ana")]
    zones.publish_table(spark, second, f"{work}/customers", "publish_check.customers")
    assert sorted(spark.table("publish_check.customers").collect()) == [("c-1", "Ana B"), ("c-2", "Bia")]
    versions = sorted(p for p in os.listdir(_local(f"{work}/customers")) if p.startswith("version="))
    assert len(versions) == 2  # the earlier version is kept, not overwritten


def test_compaction_caps_records_per_file(spark, work):
    rows = [order(f"o-{i}") for i in range(7)]
    _write_small_files(landing_df(spark, rows), f"{work}/raw")
    zones.compact_raw_zone(spark, f"{work}/raw", max_records_per_file=2)
    files = glob.glob(_local(f"{work}/raw") + "/day=2023-05-01/part-*")
    sizes = sorted(sum(1 for _ in open(p, encoding="utf-8")) for p in files)
    assert sum(sizes) == 7 and max(sizes) <= 2


def test_compaction_of_gzipped_files(spark, work):
    _write_small_files(landing_df(spark, [order(f"o-{i}", customer=("c-1", "Zélia", None)) for i in range(7)]), f"{work}/raw")
    before = sorted(spark.read.text(f"{work}/raw").collect())
    zones.compact_raw_zone(spark, f"{work}/raw", max_records_per_file=4, compression="gzip")
    files = glob.glob(_local(f"{work}/raw") + "/day=2023-05-01/part-*")
    assert len(files) == 2 and all(name.endswith(".gz") for name in files)
    assert sorted(spark.read.text(f"{work}/raw").collect()) == before


def test_raw_documents_read_by_day_land_without_a_shuffle(spark, work):
    rows = [order(f"o-{i}", created=f"2023-05-0{1 + i % 3} 10:00:00") for i in range(30)]
    docs = zones.order_documents(landing_df(spark, rows).coalesce(1)).selectExpr("substring(order_created_at, 1, 10) as day", "document")
    zones.land_json(docs, f"{work}/raw", compression="gzip", grouped=True)
    files = glob.glob(_local(f"{work}/raw") + "/2023-05-0?/part-*.gz")
    assert len(files) == 3 and spark.read.json(f"{work}/raw", recursiveFileLookup=True).count() == 30


def test_documents_keep_microseconds(spark):
    landed = dt.datetime(2023, 5, 2, 1, 2, 3, 123456, tzinfo=dt.timezone.utc)
    document = json.loads(zones.whole_documents(landing_df(spark, [order("o-1", landed=landed)])).first()["value"])
    assert dt.datetime.fromisoformat(document["landed_at"]) == landed


def test_reprocessing_empties_a_day_that_lost_its_rows(spark, work):
    days = ["2023-05-01", "2023-05-02", "2023-05-03"]
    rows = [order(f"o-{day}", created=f"{day} 10:00:00") for day in days]
    zones.write_trusted(landing_df(spark, rows), f"{work}/orders")
    zones.reprocess_days(landing_df(spark, rows[:1]), f"{work}/orders", days[:2])
    left = spark.read.parquet(f"{work}/orders").select("order_id").collect()
    assert sorted(r[0] for r in left) == ["o-2023-05-01", "o-2023-05-03"]


def test_raw_folder_is_refined_path_to_path(spark, work):
    from orderlake.__main__ import main

    rows = [order(f"o-{i}", customer=(f"c-{i}", "Ana", "1"), created=f"2023-05-0{1 + i % 3} 10:00:00") for i in range(210)]
    docs = zones.order_documents(landing_df(spark, rows)).selectExpr("substring(order_created_at, 1, 10) as day", "document")
    zones.land_json(docs, f"{work}/raw")
    for _ in range(2):  # a second run leaves the same rows
        assert main(["--refine", f"{work}/raw", f"{work}/trusted", f"{work}/business"], spark=spark) == 0
        trusted = zones.read_trusted(spark, f"{work}/trusted")
        assert trusted.count() == trusted.filter("source_file like concat('%/raw/', date_partition, '/%')").count() == 210
        assert spark.read.parquet(f"{work}/business").count() == 210
