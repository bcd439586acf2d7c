"""Landed files against the sender's account, double checkouts and price changes, on made-up orders."""

from __future__ import annotations

import datetime as dt
import random

from builders import landing_df, order
from orderlake.operators import landing, orders, reports


def test_files_are_compared_with_the_manifest(spark):
    rows = [order("a", source="f1"), order("a", source="f1"), order("b", total=None, source="f1"), order("c", source="f2"), order("d", source="f4")]
    sent = [("f1", 2, 1000), ("f2", 2, 2000), ("f3", 1, 5), ("f5", 0, 0)]
    manifest = spark.createDataFrame([(*row, "x") for row in sent], "source_file string, records_sent long, total_sent long, sent_at string")
    found = {r["source_file"]: tuple(r)[1:] for r in landing.reconcile_files(landing_df(spark, rows), manifest).collect()}
    assert found == {
        "f1": (2, 2, 1000, 1000, "complete"),
        "f2": (2, 1, 2000, 1000, "records_missing"),
        "f3": (1, 0, 5, 0, "file_missing"),
        "f4": (None, 1, None, 1000, "file_unannounced"),
        "f5": (0, 0, 0, 0, "file_missing"),
    }


def test_double_checkouts_equal_a_sequential_search(spark):
    rng = random.Random(1)
    start = dt.datetime(2023, 5, 1, 10)
    bought = [(f"o{rng.randrange(60)}", f"c{rng.randrange(3)}", f"p{rng.randrange(2)}", start + dt.timedelta(seconds=rng.randrange(40_000))) for _ in range(300)]
    rows = [order(o, customer=(c, None, None), product=(p, None), created=f"{t:%Y-%m-%d %H:%M:%S}") for o, c, p, t in bought + bought[:20]]
    rows += [order("day", created="2023-05-01"), order("day2", created="2023-05-01"), order(None)]
    found = {(r["order_id"], r["customer_id"], r["product_id"], r["previous_order_id"], r["seconds_apart"]) for r in landing.double_checkouts(landing_df(spark, rows)).collect()}
    expected = set()
    for o, c, p, t in set(bought):
        earlier = [(u, q) for q, d, r, u in bought if (d, r) == (c, p) and q != o and (u, q) < (t, o)]
        if earlier and (t - max(earlier)[0]).total_seconds() <= 600:
            expected.add((o, c, p, max(earlier)[1], int((t - max(earlier)[0]).total_seconds())))
    assert found == expected and len(expected) > 20


def test_price_changes_count_a_record_once(spark):
    rows = [order("a", total=5), order("a", total=5, source="again"), order("b", total=5, created="2023-04-30"), order("c", total=7, created="?"), order("d", product=("p-9", "x"))]
    catalog = spark.createDataFrame([(0, "p-1", 5), (1, "p-1", 6), (2, "p-2", 5)], "product_index long, product_id string, price long")
    found = sorted(tuple(r) for r in reports.price_changes(landing_df(spark, rows), catalog).collect())
    day = dt.date(2023, 4, 30)
    assert found == [(0, "p-1", 5, 5, day, 2), (0, "p-1", 5, 7, None, 1), (1, "p-1", 6, 5, day, 2), (1, "p-1", 6, 7, None, 1)]


def test_deduped_rows_are_whole_rows(spark):
    rows = [order("a", customer=("c-2", "Bia", "2")), order("a", customer=None), order("a", customer=("c-1", "Ana", "1"))]
    kept = orders.dedupe_orders(landing_df(spark, rows)).collect()
    assert [(r["order_id"], r["customer_info"], r["copies"]) for r in kept] == [("a", None, 3)]


def test_only_repeated_ids_are_searched_for_copies(spark):
    rows = [order(f"o-{i}") for i in range(500)] + [order("o-7", total=2), order("o-8"), order(None), order(None), order("")]
    once, repeated = orders.split_by_repeats(landing_df(spark, rows))
    assert sorted(r["order_id"] for r in repeated.collect()) == ["o-7", "o-7", "o-8", "o-8"]
    assert once.count() == 501 and once.columns == repeated.columns


def test_orders_landed_once_are_kept_beside_repeated_ones(spark):
    rows = [order(f"o-{i}", total=i) for i in range(50)] + [order("o-7", total=1), order("o-8", total=9), order(None)]
    kept = orders.dedupe_orders(landing_df(spark, rows))
    assert sorted((r["order_id"], r["order_total"], r["copies"]) for r in kept.collect()) == sorted(
        (f"o-{i}", 1 if i == 7 else i, 2 if i in (7, 8) else 1) for i in range(50)
    )
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan  # the others need no aggregate over whole rows
