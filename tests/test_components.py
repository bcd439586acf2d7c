"""Connected components against union-find, on chains, stars and random graphs."""

from __future__ import annotations

import random

import pytest

from orderlake.operators import components


def _expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def _cases():
    rng = random.Random(1)
    names = rng.sample(range(1000), 300)
    yield "chain", list(zip(names, names[1:]))
    yield "star and loops", [(5, i) for i in range(50)] + [(70, 70), (5, 5), (5, 7)]
    yield "random", [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    yield "none", []


@pytest.mark.parametrize("name, links", list(_cases()), ids=lambda x: x if isinstance(x, str) else "")
def test_components_equal_union_find(spark, monkeypatch, name, links):
    written = []
    store = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, path: written.append(path) or store(df, path))
    table = spark.createDataFrame([*links, (None, 1)], "src long, dst long")
    assert dict(components.connected_components(table).collect()) == _expected(links)
    assert len(written) < 20  # a chain of 300 takes few rounds
