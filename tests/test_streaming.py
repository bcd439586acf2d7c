"""Streaming jobs: results match a sequential replay, and a restart neither loses nor repeats a file."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import UTC, landing_df, order
from orderlake.streaming import jobs as sj


def _arrivals():
    """Three landed files in arrival order; rows are made up for the test."""
    f1 = [
        order("o-1", customer=("c-1", "Ana", "1"), created="2023-05-01 10:00:00", source="f1", landed=dt.datetime(2023, 5, 1, 12, tzinfo=UTC)),
        order("o-2", customer=("c-2", "Bia", None), created="2023-05-04 09:00:00", source="f1", landed=dt.datetime(2023, 5, 1, 12, tzinfo=UTC)),
        order(None, created="junk", source="f1", landed=dt.datetime(2023, 5, 1, 12, tzinfo=UTC)),
    ]
    f2 = [
        order("o-1", customer=("c-1", "Ana Maria", None), created="2023-05-01 11:00:00", source="f2", landed=dt.datetime(2023, 5, 5, 1, tzinfo=UTC)),
        order("o-3", customer=("c-1", None, "9"), created="2023-05-05 08:00:00", source="f2", landed=dt.datetime(2023, 5, 5, 1, tzinfo=UTC)),
    ]
    f3 = [
        order("o-4", customer=("c-3", "Caio", "3"), created="2023-05-01 23:00:00", source="f3", landed=dt.datetime(2023, 5, 6, 1, tzinfo=UTC)),
        order("o-2", customer=("c-2", "Bia", "2"), created="2023-05-04 09:00:00", source="f3", landed=dt.datetime(2023, 5, 6, 1, tzinfo=UTC)),
    ]
    return [f1, f2, f3]


def _land(spark, landing, rows):
    landing_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def _results(spark, base):
    first = {r["order_id"]: r["source_file"] for r in sj.deduped_orders(spark, f"{base}/first").collect()}
    counts = {str(r["day"]): (r["counted"], r["late"]) for r in sj.daily_counts_result(spark, f"{base}/state").collect()}
    merged = {r["customer_id"]: (r["customer_name"], r["customer_phone_number"]) for r in spark.read.parquet(f"{base}/customers").collect()}
    trusted = {r["date_partition"]: (r["rows"], r["files"]) for r in sj.trusted_day_summary(spark, f"{base}/trusted").collect()}
    return first, counts, merged, trusted


def _run_all(spark, base):
    stream = sj.landing_stream(spark, f"{base}/landing", max_files_per_trigger=1)
    sj._run(sj.dedupe_to_sink(stream, f"{base}/first", f"{base}/ck/first"))
    sj._run(sj.daily_counts_stream(spark, stream, f"{base}/state", f"{base}/closed", f"{base}/ck/counts"))
    sj._run(sj.upsert_customers(stream, f"{base}/customers", f"{base}/ck/customers", buckets=2))
    for q in sj.ingest_to_trusted(stream, f"{base}/trusted", f"{base}/quarantine", f"{base}/ck/ingest"):
        sj._run(q)


def test_restart_gives_the_same_result(spark, work):
    snapshot = spark.createDataFrame([("c-2", "Bia", "0", dt.datetime(2023, 4, 1))], "customer_id string, customer_name string, customer_phone_number string, updated_at timestamp")
    files = _arrivals()
    for run in ("once", "again"):
        sj.write_customer_table(snapshot, f"{work}/{run}/customers", buckets=2)
    # one run over all files at once
    for rows in files:
        _land(spark, f"{work}/once/landing", rows)
    _run_all(spark, f"{work}/once")
    # the same files arriving while the jobs stop and restart from their checkpoints
    for rows in files:
        _land(spark, f"{work}/again/landing", rows)
        _run_all(spark, f"{work}/again")
    once = _results(spark, f"{work}/once")
    again = _results(spark, f"{work}/again")
    assert once == again
    first, counts, merged, trusted = once
    assert first == {"o-1": "f1", "o-2": "f1", "o-3": "f2", "o-4": "f3"}
    # f2 arrives after 4 May 09:00 was seen: 1 May ends before that minus 48 hours, so its
    # 1 May row is late; so is f3's, behind 5 May 08:00 minus 48 hours
    assert counts == {"2023-05-01": (1, 2), "2023-05-04": (2, 0), "2023-05-05": (1, 0)}
    assert merged == {"c-1": ("Ana Maria", "9"), "c-2": ("Bia", "2"), "c-3": ("Caio", "3")}
    assert trusted == {"2023-05-01": (3, 3), "2023-05-04": (2, 2), "2023-05-05": (1, 1)}
    closed = [str(r["day"]) for r in spark.read.parquet(f"{work}/again/closed").collect()]
    assert closed == ["2023-05-01"]  # emitted once, although later batches see it closed too


def test_unreadable_state_is_an_error(spark, work):
    spark.createDataFrame([("not a table",)], "value string").write.text(f"{work}/state/batch_id=0")
    with pytest.raises(Exception):
        sj.daily_counts_batch(spark, landing_df(spark, _arrivals()[0]), 1, f"{work}/state", f"{work}/closed")
