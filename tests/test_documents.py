"""Raw JSON documents: layouts, strict types, broken files, copies and found schemas."""

from __future__ import annotations

import datetime as dt

from orderlake.plans.catalog import merged_fields, schema_drift
from orderlake.sources import documents

LANDED = dt.datetime(2023, 5, 2, tzinfo=dt.timezone.utc)

# Made-up documents for the test, including broken text.
ONE = '{"order_id": "o-1", "order_total": 1500, "customer_info": {"customer_id": "c-1", "customer_name": "Zélia", "customer_phone_number": "011"}, "order_created_at": "2023-05-01 10:00:00"}'
PRETTY = '{\n  "order_id": "o-2",\n  "order_total": "1500",\n  "channel": "app",\n  "delivery_address": {"zip_code": "01234567", "country": "Brasil", "state": null, "city": "Ilha", "street": "Rua", "number": 7}\n}'
ARRAY = '[{"order_id": "o-3", "customer_info": null}, {"order_id": "o-4", "customer_info": {"customer_id": "c-4", "email": "x@example.invalid"}}]'
EMPTY_ARRAY = "[]"
BROKEN = '{"order_id": "o-5" "order_total": 1}'
BLANK = "   "
SCALAR = "42"
MIXED = '[{"order_id": "o-6"}, 7]'


def _files(spark, bodies):
    rows = [(f"raw/incoming/2023-05-01/f{i}.json", LANDED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")


def test_scan_documents(spark):
    files = _files(spark, [ONE, PRETTY, ARRAY, EMPTY_ARRAY, BROKEN, ONE])
    rows = documents.scan_documents(files).orderBy("file_path", "order_id").collect()
    by_id = {r["order_id"]: r for r in rows if r["order_id"]}
    assert len(rows) == 6  # two for ONE, one for PRETTY, two array elements, one corrupt
    assert by_id["o-1"]["customer_info"]["customer_name"] == "Zélia" and by_id["o-1"]["order_total"] == 1500
    assert by_id["o-1"]["customer_info"]["customer_phone_number"] == "011"
    assert by_id["o-2"]["order_total"] is None  # a quoted number is not an integer
    assert by_id["o-2"]["delivery_address"]["number"] is None  # a number is not text
    assert by_id["o-2"]["delivery_address"]["zip_code"] == "01234567"
    assert by_id["o-3"]["customer_info"] is None
    assert by_id["o-4"]["customer_info"]["customer_id"] == "c-4"
    corrupt = [r for r in rows if r["corrupt"]]
    assert len(corrupt) == 1 and corrupt[0]["file_path"].endswith("f4.json") and corrupt[0]["order_id"] is None


def test_scan_arrays_positions(spark):
    files = _files(spark, [ARRAY, ONE, EMPTY_ARRAY, ARRAY])
    rows = sorted(tuple(r) for r in documents.scan_arrays(files).collect())
    assert rows == [
        ("raw/incoming/2023-05-01/f0.json", 0, "o-3", None, None, None),
        ("raw/incoming/2023-05-01/f0.json", 1, "o-4", "c-4", None, None),
        ("raw/incoming/2023-05-01/f3.json", 0, "o-3", None, None, None),
        ("raw/incoming/2023-05-01/f3.json", 1, "o-4", "c-4", None, None),
    ]


def test_classify_bodies(spark):
    files = _files(spark, [ONE, ARRAY, EMPTY_ARRAY, BROKEN, BLANK, SCALAR, MIXED, ""])
    got = {r["file_path"][-7:]: r["reason"] for r in documents.classify_bodies(files).collect()}
    assert got == {
        "f0.json": None, "f1.json": None, "f2.json": None, "f3.json": "invalid_json",
        "f4.json": "empty", "f5.json": "not_a_record", "f6.json": "not_a_record", "f7.json": "empty",
    }


def test_repeated_bodies(spark):
    rows = [
        ("b.json", dt.datetime(2023, 5, 3, tzinfo=dt.timezone.utc), ONE),
        ("a.json", dt.datetime(2023, 5, 3, tzinfo=dt.timezone.utc), ONE),
        ("c.json", dt.datetime(2023, 5, 4, tzinfo=dt.timezone.utc), ONE),
        ("d.json", dt.datetime(2023, 5, 4, tzinfo=dt.timezone.utc), ONE + " "),  # differs by one space
    ]
    files = spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")
    got = [tuple(r) for r in documents.repeated_bodies(files).collect()]
    assert got == [("a.json", 3, dt.datetime(2023, 5, 4))]


def test_found_schema_and_drift(spark):
    files = _files(spark, [ONE, PRETTY, ARRAY, BROKEN])
    found = {r["field_path"]: r["found_type"] for r in documents.found_schema(files).collect()}
    assert found["order_total"] == "string"  # integers mixed with a quoted number
    assert found["channel"] == "string" and found["customer_info.email"] == "string"
    assert found["delivery_address.state"] == "string"  # only nulls
    assert "customer_info" not in found  # a null struct is not a leaf
    registered = spark.createDataFrame(
        [("raw_orders", "order_id", "string"), ("raw_orders", "order_total", "bigint"), ("raw_orders", "payment_info.installments", "bigint")],
        "table_name string, field_path string, data_type string",
    )
    drift = {r["field_path"]: r["change"] for r in schema_drift(documents.found_schema(files), registered).collect()}
    assert drift["order_total"] == "retyped" and drift["payment_info.installments"] == "removed"
    assert drift["channel"] == "added" and "order_id" not in drift
    merged = {r["field_path"]: (r["data_type"], r["origin"]) for r in merged_fields(documents.found_schema(files), registered).collect()}
    assert merged["order_total"] == ("string", "both") and merged["payment_info.installments"] == ("bigint", "registered")
    assert merged["channel"] == ("string", "found")


def test_text_after_the_first_value_makes_a_body_unreadable(spark):
    """Made-up bodies: text after the value breaks a file, a repeated key does not."""
    bad = ['{"order_id":"a"}{"order_id":"b"}', '{"order_id":"a"}\n{"order_id":"b"}', '[{"order_id":"a"}] x', '1],[2', '1}{"a":1']
    good = ['{"order_id":"a","order_id":"b"}', ' [{"order_id":"c"}]\n']
    files = _files(spark, bad + good)
    rows = documents.scan_documents(files).orderBy("file_path").collect()
    assert [(r["order_id"], r["corrupt"]) for r in rows] == [(None, True)] * len(bad) + [("b", False), ("c", False)]
    reasons = {r["body"]: r["reason"] for r in documents.classify_bodies(files).collect()}
    assert all(reasons[body] == "invalid_json" for body in bad) and all(reasons[body] is None for body in good)


def test_leaves_are_found_at_any_depth(spark):
    files = _files(spark, ['{"a":{"b":{"c":{"d":{"e":{"f":1}}}}},"m":"text"}', '{"a":null,"m":{"n":2}}'])
    found = {r["field_path"]: r["found_type"] for r in documents.found_schema(files).collect()}
    assert found == {"a.b.c.d.e.f": "bigint", "m": "string", "m.n": "bigint"}
