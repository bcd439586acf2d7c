"""Customer operators on hand-made rows, with brute-force checks of the ordered and graph logic."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import UTC, landing_df, order
from orderlake.operators import clusters, customers
from orderlake.operators.clusters import identity_clusters

SNAPSHOT_SCHEMA = "customer_id string, customer_name string, customer_phone_number string, updated_at timestamp"


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_distinct_and_profile(spark):
    rows = [
        order("o-1", customer=("c-1", "Ana", "1")),
        order("o-2", customer=("c-1", "Ana", "1")),
        order("o-3", customer=("c-1", "ana", "2")),
        order("o-4", customer=None),
        order("o-5", customer=(None, None, None)),
    ]
    df = landing_df(spark, rows)
    assert sorted(customers.distinct_customers(df).collect(), key=str) == sorted(
        [("c-1", "Ana", "1"), ("c-1", "ana", "2"), (None, None, None)], key=str
    )
    prof = {r["customer_id"]: (r["dist_customer_name"], r["dist_phone"]) for r in customers.attribute_cardinality(df).collect()}
    assert prof == {"c-1": (2, 2), None: (0, 0)}
    ranked = customers.rank_conflicts(customers.attribute_cardinality(df)).collect()
    assert [r["customer_id"] for r in ranked] == ["c-1", None] and [r["rank"] for r in ranked] == [1, 2]


def test_normalized_profile_ignores_layout(spark):
    rows = [
        order("o-1", customer=("c-1", "Ana Souza", "+55 (11) 91234-5678")),
        order("o-2", customer=("c-1", " ana  souza", "011 91234 5678")),
    ]
    prof = customers.normalized_profile(landing_df(spark, rows)).collect()
    assert [(r["dist_name"], r["dist_phone"], r["rows"]) for r in prof] == [(1, 1, 2)]


def test_upsert_rerun_changes_nothing(spark):
    rows = [
        order("o-1", customer=("c-1", "Ana", None), created="2023-05-03 10:00:00"),
        order("o-2", customer=("c-1", "Ana B", "9"), created="2023-05-02 10:00:00"),
        order("o-3", customer=("c-new", "Bia", "7"), created="2023-05-04 10:00:00"),
        order("o-4", customer=("c-2", "Caio", "5"), created="NaN"),
    ]
    snap = _snapshot(spark, [("c-1", "Ana", "1", dt.datetime(2023, 4, 1)), ("c-2", "Caio", "5", dt.datetime(2023, 4, 2))])
    merged = {r["customer_id"]: tuple(r)[1:] for r in customers.upsert_customers(landing_df(spark, rows), snap).collect()}
    # the latest c-1 row has a NULL phone, which keeps the stored one; the name is unchanged
    assert merged["c-1"] == ("Ana", "1", dt.datetime(2023, 4, 1), "unchanged")
    assert merged["c-new"] == ("Bia", "7", dt.datetime(2023, 5, 4, 10), "inserted")
    assert merged["c-2"][-1] == "unchanged"
    again = customers.upsert_customers(landing_df(spark, rows), _snapshot(spark, [(k, v[0], v[1], v[2]) for k, v in merged.items()]))
    assert all(r["action"] == "unchanged" for r in again.collect())


def _history_brute_force(events, snapshot):
    out = []
    ids = {e[0] for e in events} | set(snapshot)
    for cid in ids:
        versions = []
        if cid in snapshot:
            versions.append([snapshot[cid][0], snapshot[cid][1], snapshot[cid][2]])
        key = lambda e: (e[1], e[2], e[3], (e[4] is not None, e[4] or ""), (e[5] is not None, e[5] or ""))
        for e in sorted((e for e in events if e[0] == cid), key=key):
            if not versions or (versions[-1][0], versions[-1][1]) != (e[4], e[5]):
                versions.append([e[4], e[5], e[1]])
        for i, v in enumerate(versions):
            nxt = versions[i + 1][2] if i + 1 < len(versions) else None
            out.append((cid, i + 1, v[0], v[1], v[2], nxt, nxt is None))
    return sorted(out, key=str)


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000))
def test_history_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2023, 5, 1)
    names, phones = ["Ana", "ana", None], ["1", "2", None]
    events = []
    for i in range(60):
        cid = "hot" if rnd.random() < 0.5 else f"c-{rnd.randint(1, 4)}"
        t = base + dt.timedelta(minutes=rnd.randint(0, 600))
        landed = dt.datetime(2023, 5, 2, rnd.randint(0, 3), tzinfo=UTC)
        events.append((cid, t, landed.replace(tzinfo=None), f"f{rnd.randint(0, 2)}", rnd.choice(names), rnd.choice(phones)))
    rows = [
        order(f"o-{i}", customer=(e[0], e[4], e[5]), created=e[1].strftime("%Y-%m-%d %H:%M:%S"), source=e[3], landed=e[2].replace(tzinfo=UTC))
        for i, e in enumerate(events)
    ]
    snapshot = {"hot": ("Ana", "1", dt.datetime(2023, 4, 1)), "c-9": ("Zé", None, dt.datetime(2023, 4, 2))}
    snap = _snapshot(spark, [(k, *v) for k, v in snapshot.items()])
    # one-minute buckets spread each customer's events over many window partitions
    got = customers.customer_history(landing_df(spark, rows), snap, bucket_seconds=60).collect()
    assert sorted((tuple(r) for r in got), key=str) == _history_brute_force(events, snapshot)


def test_identity_clusters_follow_chains(spark):
    rows = [
        order("o-1", customer=("c-a", "A", "+55 11 90000-0001"), payment=("credit_card", "1111", "V", "01/30", "1")),
        order("o-2", customer=("c-b", "B", "011 90000 0001"), payment=("credit_card", "2222", "V", "01/30", "1")),
        order("o-3", customer=("c-c", "C", "3"), payment=("credit_card", "2222", "V", "01/30", "1")),
        order("o-4", customer=("c-d", "D", "4"), payment=("credit_card", "3333", "V", "01/30", "1")),
        order("o-5", customer=("c-e", "E", "4"), payment=("credit_card", " ", "V", "01/30", "1")),
        order("o-6", customer=("c-f", "F", "no phone"), payment=("credit_card", " ", "V", "01/30", "1")),
        order("o-7", customer=("c-g", "G", "no phone"), payment=None),
    ]
    got = sorted(tuple(r) for r in identity_clusters(landing_df(spark, rows)).collect())
    assert got == [
        ("c-a", "c-a", 3), ("c-b", "c-a", 3), ("c-c", "c-a", 3),
        ("c-d", "c-d", 2), ("c-e", "c-d", 2),
    ]


def test_change_status(spark):
    rows = [
        order("o-1", customer=("c-1", " ANA ", "+55 11 1234-5678")),
        order("o-2", customer=("c-2", "Bia", "999")),
        order("o-3", customer=("c-3", "Caio", "1")),
    ]
    snap = _snapshot(spark, [
        ("c-1", "ana", "(11) 1234-5678", dt.datetime(2023, 4, 1)),
        ("c-2", "Bia", "111", dt.datetime(2023, 4, 1)),
        ("c-4", "Dani", "4", dt.datetime(2023, 4, 1)),
    ])
    got = {r["customer_id"]: (r["status"], r["variants"]) for r in customers.change_status(landing_df(spark, rows), snap).collect()}
    assert got == {"c-1": ("unchanged", 1), "c-2": ("changed_phone", 1), "c-3": ("new", 1), "c-4": ("absent", 0)}


def test_keys_of_one_customer_link_nobody(spark):
    edges = [("a", "p:1"), ("b", "p:1"), ("c", "p:1"), ("a", "c:9"), ("d", "p:2"), ("d", "c:3")]
    links = clusters.shared_links(spark.createDataFrame(edges, "customer_id string, link string"))
    assert sorted(tuple(r) for r in links.collect()) == [("b", "a"), ("c", "a")]


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = {}
    for cid, phone, card in rows:
        if cid is None:
            continue
        find(cid)
        keys = []
        digits = "".join(ch for ch in (phone or "") if ch.isdigit() and ch.isascii())
        if len(digits) > 11 and digits.startswith("55"):
            digits = digits[2:]
        if digits.startswith("0"):
            digits = digits[1:]
        if digits:
            keys.append("p:" + digits)
        if card is not None and card.strip():
            keys.append("c:" + card)
        for k in keys:
            if k in links:
                a, b = find(links[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                links[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return sorted((c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g)


def test_identity_clusters_match_union_find_on_tables(spark, data_root):
    import os

    from orderlake.sources.tables import order_landing

    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        orders = order_landing(spark, path)
        rows = [
            tuple(r)
            for r in orders.select(
                "customer_info.customer_id", "customer_info.customer_phone_number", "payment_info.card_number"
            ).collect()
        ]
        got = sorted(tuple(r) for r in identity_clusters(orders).collect())
        assert got == _union_find_clusters(rows), folder
