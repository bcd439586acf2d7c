"""Searches over vectors against brute force, on small made-up rows."""

from __future__ import annotations

import math

import numpy as np

from orderlake.llm import negatives, neighbours


def table_of(spark, vectors, labels=None):
    rows = [(i, v, labels[i] if labels else 0, 1.0, "x") for i, v in vectors.items()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long, score double, query string")


def test_few_vectors_are_ranked_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(8).round(3).tolist() for i in range(30)}
    vectors |= {30: None, 31: [0.0] * 8, 32: [math.nan] * 8, 33: [None] * 8, 34: [1.0], 35: vectors[3], 36: vectors[3]}
    table = table_of(spark, vectors)
    found = neighbours.largest_inner_products(table, table.filter("vec_id % 3 = 0"), k=50).collect()
    usable = [i for i in vectors if i < 30 or i > 34]
    for query in (i for i in usable if i % 3 == 0):
        scores = {i: float(np.dot(vectors[query], vectors[i])) for i in usable if i != query}
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in own] == sorted(scores, key=lambda i: (-round(scores[i], 9), i))
    assert not {r["query_id"] for r in found} & {30, 33}
    assert neighbours.largest_inner_products(table.limit(0), table).count() == 0


def test_recall_with_copies_and_unequal_lengths(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[1000:1400] = vectors[0]  # a group of copies
    vectors[17] *= 5
    table = table_of(spark, {i: v.tolist() for i, v in enumerate(vectors)})
    found = neighbours.largest_inner_products(table, table.filter("vec_id % 50 = 0"), k=10, block_rows=1000, group_rows=25).toPandas()
    assert len(found) == 600
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len({*np.lexsort((np.arange(3000), -scores))[:10].tolist()} & {*own["vec_id"]})
    assert hits >= 0.9 * 10 * 60


def brute_force_negatives(vectors, labels, anchors):
    """Rows of (anchor, positive, rank, negative, positive score, negative score)."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    rows = set()
    for anchor in anchors:
        scores = {i: sum(a * b for a, b in zip(whole[anchor], v)) for i, v in whole.items() if i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            best = scores[positive]
            others = [i for i in ranked if labels[i] != labels[anchor] and 30 * best <= 100 * scores[i] <= 90 * best]
            rows |= {(anchor, positive, rank, i, best, scores[i]) for rank, i in enumerate(others[:10], 1)}
    return rows


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 4)) * 3
    vectors = {i: (centres[i % 6] * (0.2 + i % 5) + rng.standard_normal(4) * 0.4).round(2).tolist() for i in range(400)}
    vectors |= {i: vectors[5] for i in range(400, 460)} | {460: [0.0] * 4, 461: [1e6, 0.0, -1e6, 1.0], 462: [-1e6, 3.0, 1e6, 7.0]}
    labels = {i: i % 3 for i in vectors}
    odd = {900: None, 901: [math.inf] * 4, 902: [None] * 4, 903: [1.0], 904: vectors[1], 905: [1e300] * 4}
    table = table_of(spark, vectors | odd, labels | {i: None if i == 904 else 1 for i in odd})
    asked = [i for i in vectors if i % 20 == 0 or i > 455]
    anchors = table.filter("vec_id % 20 = 0 or vec_id > 455")
    found = negatives.hard_negatives(table, anchors, bucket_rows=64, group_rows=20)
    assert {tuple(row) for row in found.collect()} == brute_force_negatives(vectors, labels, asked)
    assert negatives.hard_negatives(table.limit(0), anchors).count() == 0
