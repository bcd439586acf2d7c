"""Vectors with the largest inner product, found by counting collisions of single projections.

Each vector is projected onto random lines, and each line's values are sorted.
A query opens a window around its own value on every line and counts how often
each vector falls into one. Windows grow in steps, as if all lines were hashed
anew with wider buckets; a vector that has been met often enough is compared with
the query exactly. The search ends when enough near vectors are confirmed.

Inner products become distances by scaling the vectors of a block to length 1 at
most and adding a coordinate that fills them up to length 1. Blocks hold vectors of
similar length, so a few long ones do not push all others together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import vectors as stored_vectors
from orderlake.llm.vectors import Best, Rows
from orderlake.sources.tables import new_run_folder

#: Sorted values are cut into so many runs of equal size; a window reaches to the borders of its runs.
_RUNS = 256


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, lines: int, width: float, seed: int):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max()
        self.vectors = vectors
        fill = np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))
        points = np.column_stack([vectors / self.longest, fill])
        self.lines = np.random.default_rng(seed).standard_normal((points.shape[1], lines))
        values = (points @ self.lines).T
        order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, order, axis=1)
        # each vector's run in every sorted array: a window is a range of runs
        runs = (np.arange(len(vectors)) * _RUNS // len(vectors)).astype(np.uint8)
        self.runs = np.empty(values.shape, np.uint8)
        np.put_along_axis(self.runs, order, runs[None, :], axis=1)
        self.half = width / 2
        # a vector at distance r falls into a window of half width * r on this share of the lines, less some spread
        share = 2 * NormalDist().cdf(self.half) - 1
        self.threshold = max(1, math.floor(lines * share - math.sqrt(lines * share * (1 - share))))

    def projected(self, queries: np.ndarray) -> np.ndarray:
        return (np.column_stack([queries, np.zeros(len(queries))]) @ self.lines).T

    def windows(self, places: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First run and number of further runs of every query's window on each line."""
        rows, reach = len(self.vectors), self.half * radius
        low = np.array([own.searchsorted(at - reach) for own, at in zip(self.values, places)])
        high = np.array([own.searchsorted(at + reach, "right") for own, at in zip(self.values, places)])
        low = np.minimum(low, rows - 1) * _RUNS // rows
        high = np.maximum(high - 1, 0) * _RUNS // rows
        return low.T.astype(np.uint8)[:, :, None], np.maximum(high - low, 0).T.astype(np.uint8)[:, :, None]

    def met(self, low: np.ndarray, further: np.ndarray) -> np.ndarray:
        """Rows that share enough windows with a query."""
        # runs before the window wrap around to large numbers
        inside = (self.runs - low) <= further
        return np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= self.threshold)


def _search_block(index: CollisionIndex, block: Rows, queries: Rows, best: Best, growth: float) -> None:
    """Offer each query the rows of a block that are near enough to be among its best."""
    lengths = np.sqrt((queries.vectors**2).sum(axis=1))
    units = queries.vectors / lengths[:, None]
    places = index.projected(units)
    ids, own_ids = block.columns["id"], queries.columns["query"]
    # no row beyond this distance can get in; 2 is the largest distance there is
    least = np.array([best.least(number) for number in range(len(queries))]) / lengths / index.longest
    farthest = np.sqrt(np.maximum(2 - 2 * np.maximum(least, -1), 0)) * (1 + 1e-9)
    # the first windows reach about as far as the second-nearest of some sampled rows: the nearest may be the query
    sample = index.vectors[:: max(1, len(block) // 256)] / index.longest
    second = np.partition(units @ sample.T, -min(2, len(sample)), axis=1)[:, -min(2, len(sample))]
    radius = np.sqrt(np.maximum(2 - 2 * second, 0.01))
    still = np.flatnonzero(least <= 1)
    while len(still):
        radius = np.minimum(radius, farthest)
        unconfirmed = []
        for number, low, further in zip(still, *index.windows(places[:, still], radius[still])):
            near = index.met(low, further) if radius[number] < 2 else np.arange(len(block))
            near = near[ids[near] != own_ids[number]]
            scores = index.vectors[near] @ units[number]
            within = np.count_nonzero(2 - 2 * scores / index.longest <= radius[number] ** 2)
            if within < best.k and radius[number] < farthest[number]:
                unconfirmed.append(number)
                continue
            if len(near) > best.k:
                near = near[scores >= np.partition(scores, -best.k)[-best.k] - 1e-9 * index.longest]
            # summed in one order for all blocks, so that equal vectors score the same
            best.add(number, ids[near], (index.vectors[near] * queries.vectors[number]).sum(axis=1))
        still, radius = np.array(unconfirmed, np.int64), radius * growth


def largest_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    lines: int = 96,
    width: float = 2.0,
    growth: float = 1.1,
    block_rows: int = 16_384,
    group_rows: int = 50_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product, its own id left out.

    Returns (query_id, rank, vec_id, score), ranks from 1, ties going to the
    smaller id; scores are exact, in double precision. Fewer candidates than
    ``k`` are all returned.

    All vectors are indexed, in blocks of ``block_rows``, which are read once for
    every ``group_rows`` queries. A search ends only when ``k`` rows within the
    radius that its windows stand for are confirmed, or none can be left.

    Vectors that are null, all zero, or hold null or non-finite components take
    no part, nor do vectors shorter than the longest, nor rows with a null id.
    Of rows repeating an id each counts as a candidate, and one as a query.
    Empty tables give no rows. Other columns are ignored.
    """
    if not 0 < lines < 256:
        raise ValueError("at most 255 lines")

    def columns(table: DataFrame, name: str) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return table.select(F.col(id_column).cast("long").alias(name), vector.alias("vector")).filter(f"{name} is not null")

    size = stored_vectors.dimension(columns(vectors, "id"))
    takes_part = stored_vectors.usable(F.col("vector"), size) & F.exists("vector", lambda x: x != 0)
    folder = new_run_folder(vectors.sparkSession, "neighbours")
    stored = stored_vectors.store_by_length(columns(vectors, "id").filter(takes_part), f"{folder}/vectors")

    def find(asked: Rows, blocks: Iterator[Rows], best: Best) -> None:
        for block in blocks:
            _search_block(CollisionIndex(block.vectors, lines, width, seed=7), block, asked, best, growth)

    asked = columns(queries, "query").filter(takes_part).dropDuplicates(["query"])
    found = stored_vectors.search(stored, asked, find, k, folder, group_rows=group_rows, block_rows=block_rows)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
