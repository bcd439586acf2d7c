"""Schemas found in documents of mixed shape, and both landing areas in one table. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from builders import UTC, landing_df, order
from orderlake import jobs
from orderlake.plans import catalog, merging
from orderlake.sources import documents


def files_df(spark, bodies, folder="raw/incoming/2023-05-16/"):
    rows = [(f"{folder}f{i}.json", dt.datetime(2023, 5, 17, i, tzinfo=UTC), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")


def test_fields_below_a_path_of_mixed_type_are_found(spark):
    bodies = ['{"customer_info":{"customer_id":"c","deep":{"er":1}},"order_id":"a"}'] * 20
    bodies += ['{"customer_info":"text","x>y":1,"a`<b":{"c":null}}', '[{"list":[{"no":"leaf"}]}]']
    found = {row["field_path"]: row["found_type"] for row in documents.found_schema(files_df(spark, bodies)).collect()}
    assert found == {
        "customer_info": "string", "customer_info.customer_id": "string", "customer_info.deep.er": "bigint",
        "order_id": "string", "x>y": "bigint", "a`<b.c": "string", "list": "string",
    }


def test_schema_keeps_what_was_seen_first():
    fields = [("c.id", "string"), ("c", "string"), ("t", "string"), ("t.x", "bigint"), ("C.name", "string"), ("T", "bigint"), ("c.ID", "bigint"), ("c.new", "bigint")]
    assert catalog.fields_to_schema(fields).simpleString() == "struct<c:struct<id:string,new:bigint>,t:string>"


def test_evolved_table_reads_loose_files_and_mixed_fields(spark, tmp_path):
    rows = [("loose.json", '{"order_id":"a","channel":"app"}'), ("raw/_x/b.json", '{"order_id":"b","Channel":"web","customer_info":"text"}')]
    rows += [("raw/2023-05-16/c.json", '{"order_id":"c","customer_info":{"customer_id":"c-1"},"channel":null}'), ("raw/2023-05-16/d.json", "broken")]
    files = spark.createDataFrame([(path, dt.datetime(2023, 5, 17), body) for path, body in rows], "file_path string, landed_at timestamp, body string")
    files.write.parquet(f"{tmp_path}/order_files.parquet")
    registered = [("raw_orders", "order_id", "string", 1), ("raw_orders", "customer_info.customer_id", "string", 2), ("raw_orders", "old.field", "bigint", 3)]
    spark.createDataFrame(registered, "table_name string, field_path string, data_type string, ordinal int").write.parquet(f"{tmp_path}/registered_fields.parquet")
    known = {row[0] for row in spark.sql("SHOW DATABASES").collect()}
    merged = {row["field_path"]: row["origin"] for row in jobs.schema_evolve(spark, str(tmp_path)).collect()}
    assert merged == {"order_id": "both", "customer_info.customer_id": "both", "customer_info": "found", "old.field": "registered", "channel": "found", "Channel": "found"}
    new = next(row[0] for row in spark.sql("SHOW DATABASES").collect() if row[0] not in known)
    table = spark.table(f"{new}.raw_orders").selectExpr("order_id", "customer_info.customer_id", "old.field", "day")
    assert sorted(map(tuple, table.collect())) == [("a", None, None, "undated"), ("b", None, None, "undated"), ("c", "c-1", None, "2023-05-16")]


def test_both_areas_in_one_table(spark, work):
    landed = landing_df(spark, [order("o-1"), order("o-1"), order("o-2", customer=None, created=None)])
    one = {"order_id": "d-1", "order_total": "0012", "customer_info": {"customer_id": "c", "email": "a@b"}, "channel": "app", "order_created_at": "2023-05-20"}
    bodies = [
        json.dumps(one), json.dumps(one), json.dumps(one) + " ",
        json.dumps([{"order_id": 5, "order_total": 7, "landed_at": "x", "customer_info": "text"}, {"order_total": "1.0", "tags": {"b": 2}}]),
        "[]", '[{"order_id":"no"}, 1]', "broken", "",
    ]
    merging.merge_areas(landed, files_df(spark, bodies), f"{work}/trusted/orders", f"{work}/quarantine")
    table = spark.read.parquet(f"{work}/trusted/orders")
    found = table.selectExpr("source_file", "order_id", "order_total", "channel", "customer_info.email", "tags.b", "cast(date_partition as string)")
    name = "raw/incoming/2023-05-16/f"
    landed_file = "raw/orders/2023-05-01/2023-05-01-00.json"
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (landed_file, "o-1", 1000, None, None, None, "2023-05-01"), (landed_file, "o-1", 1000, None, None, None, "2023-05-01"),
        (landed_file, "o-2", 1000, None, None, None, None),
        (f"{name}0.json", "d-1", 12, "app", "a@b", None, "2023-05-20"), (f"{name}2.json", "d-1", 12, "app", "a@b", None, "2023-05-20"),
        (f"{name}3.json", None, 7, None, None, None, None), (f"{name}3.json", None, None, None, None, 2, None),
    ]))
    assert table.filter("customer_info is null").count() == 3
    held = {row["file_path"][-6]: row["reason"] for row in spark.read.parquet(f"{work}/quarantine").collect()}
    assert held == {"5": "not_a_record", "6": "invalid_json", "7": "empty"}
