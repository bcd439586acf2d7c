"""Catalog registration over JSON and Parquet zones, schema evolution, DDL and missing partitions."""

from __future__ import annotations

import datetime as dt
import json
import os



from builders import landing_df, order
from orderlake.plans import catalog, zones
from orderlake.schemas import ORDER_SCHEMA
from orderlake.sources.tables import read_json, read_parquet


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_lines(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(_local(path)), exist_ok=True)
    with open(_local(path), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


# Made-up order documents for the tests.
DOC_A = {"order_id": "o-1", "order_total": 100, "customer_info": {"customer_id": "c-1", "customer_name": "Zélia", "customer_phone_number": "0"}, "order_created_at": "2023-05-01 10:00:00"}
DOC_B = {"order_id": "o-2", "order_total": 200, "channel": "app", "customer_info": {"customer_id": "c-2", "customer_name": "Ivo", "customer_phone_number": "1", "email": "ivo@example.invalid"}, "order_created_at": "2023-05-02 10:00:00"}


def test_json_layouts_read_alike(spark, work):
    _write_lines(f"{work}/single/a.json", [json.dumps(DOC_A, ensure_ascii=False), json.dumps(DOC_B, ensure_ascii=False)])
    _write_lines(f"{work}/pretty/a.json", [json.dumps(DOC_A, ensure_ascii=False, indent=2)])
    _write_lines(f"{work}/pretty/b.json", [json.dumps(DOC_B, ensure_ascii=False, indent=2)])
    _write_lines(f"{work}/array/a.json", [json.dumps([DOC_A, DOC_B], ensure_ascii=False, indent=1)])
    single = sorted(map(tuple, read_json(spark, f"{work}/single").collect()))
    pretty = sorted(map(tuple, read_json(spark, f"{work}/pretty", multiline=True).collect()))
    array = sorted(map(tuple, read_json(spark, f"{work}/array", multiline=True).collect()))
    assert single == pretty == array and len(single) == 2
    assert single[0][3][1] == "Zélia"


def test_register_json_zone_with_bare_day_folders(spark, work):
    root = f"{work}/raw/orders"
    _write_lines(f"{root}/2023-05-01/2023-05-01-00.json", [json.dumps(DOC_A)])
    _write_lines(f"{root}/2023-05-02/2023-05-02-00.json", [json.dumps(DOC_B)])
    db = catalog.create_database(spark, "zones_test")
    name = catalog.register_json_table(spark, db, "raw_orders", root, ORDER_SCHEMA)
    got = {r["day"]: r["n"] for r in spark.sql(f"SELECT day, count(*) AS n FROM {name} GROUP BY day").collect()}
    assert got == {"2023-05-01": 1, "2023-05-02": 1}
    assert "PARTITIONED BY (day)" in catalog.table_ddl(spark, name)
    # evolving the registration: the new fields are read, old rows give NULL in them
    found = spark.createDataFrame([("channel", "string"), ("customer_info.email", "string")], "field_path string, found_type string")
    registered = spark.createDataFrame(
        [("raw_orders", f, "bigint" if f == "order_total" else "string", i) for i, (f, _) in enumerate(
            [("order_id", 0), ("order_total", 0), ("customer_info.customer_id", 0), ("customer_info.customer_name", 0),
             ("customer_info.customer_phone_number", 0), ("order_created_at", 0)], start=1)],
        "table_name string, field_path string, data_type string, ordinal int",
    )
    merged = catalog.merged_fields(found, registered)
    schema = catalog.evolved_schema(merged, registered)
    catalog.register_json_table(spark, db, "raw_orders", root, schema)
    rows = {r["order_id"]: (r["channel"], r["customer_info"]["email"]) for r in spark.table(name).collect()}
    assert rows == {"o-1": (None, None), "o-2": ("app", "ivo@example.invalid")}


def test_parquet_zone_partitions_and_glob(spark, work):
    rows = [order(f"o-{d}", created=f"2023-05-{d:02d} 10:00:00") for d in range(1, 6)]
    trusted = f"{work}/trusted/orders"
    staged = zones.write_trusted(landing_df(spark, rows), trusted)
    db = catalog.create_database(spark, "zones_test")
    name = catalog.register_parquet_table(spark, db, "trusted_orders", trusted, staged.schema, ["date_partition"])
    assert spark.table(name).count() == 5
    some = read_parquet(spark, f"{trusted}/date_partition=2023-05-0[1-3]", base_path=trusted)
    assert sorted(str(r["date_partition"]) for r in some.collect()) == ["2023-05-01", "2023-05-02", "2023-05-03"]


def test_missing_partitions_are_reported_not_dropped(spark):
    registered = spark.createDataFrame(
        [
            ("trusted_orders", "date_partition=2023-05-01", "t/1", dt.datetime(2023, 5, 2)),
            ("trusted_orders", "date_partition=2023-05-29", "t/29", dt.datetime(2023, 5, 30)),
            ("raw_orders", "day=2023-05-01", "r/1", dt.datetime(2023, 5, 2)),
            ("raw_orders", "day=2023-04-30", "r/0", dt.datetime(2023, 5, 1)),
        ],
        "table_name string, partition_spec string, location string, registered_at timestamp",
    )
    orders = landing_df(spark, [order("o-1")])
    got = sorted(tuple(r) for r in catalog.missing_partitions(registered, orders).collect())
    assert got == [("raw_orders", "day=2023-04-30", "r/0"), ("trusted_orders", "date_partition=2023-05-29", "t/29")]
    assert registered.count() == 4


def test_registered_ddl_nests_struct_fields(spark):
    fields = spark.createDataFrame(
        [
            ("trusted_orders", "order_id", "string", 1, False, dt.datetime(2023, 5, 1)),
            ("trusted_orders", "customer_info.customer_id", "string", 2, False, dt.datetime(2023, 5, 1)),
            ("trusted_orders", "customer_info.customer_name", "string", 3, False, dt.datetime(2023, 5, 1)),
            ("trusted_orders", "date_partition", "date", 4, True, dt.datetime(2023, 5, 1)),
        ],
        "table_name string, field_path string, data_type string, ordinal int, is_partition_key boolean, crawled_at timestamp",
    )
    ddl = catalog.registered_ddl(fields, database="ddl_check").first()["ddl"]
    assert "`customer_info` STRUCT<`customer_id`: STRING, `customer_name`: STRING>" in ddl
    assert ddl.endswith("PARTITIONED BY (`date_partition`)") and "USING PARQUET" in ddl
    spark.sql("CREATE DATABASE IF NOT EXISTS ddl_check")
    spark.sql("DROP TABLE IF EXISTS ddl_check.trusted_orders")
    spark.sql(ddl)
    assert [f.name for f in spark.table("ddl_check.trusted_orders").schema.fields] == ["order_id", "customer_info", "date_partition"]


def test_registrations_of_two_folders_do_not_mix(spark, sf001, sf01):
    from orderlake import jobs

    small, large = jobs.query_registered_tables(spark, sf001), jobs.query_registered_tables(spark, sf01)
    assert 0 < small.count() < large.count()
    counts = jobs.register_zone_tables(spark, sf001)
    jobs.register_zone_tables(spark, sf01)
    total = spark.read.parquet(f"{sf001}/order_landing.parquet").count()
    per_table = {r["table_name"]: r["n"] for r in counts.groupBy("table_name").agg({"row_count": "sum"}).toDF("table_name", "n").collect()}
    assert per_table["raw_orders"] == per_table["trusted_orders"] == total
