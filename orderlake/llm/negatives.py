"""Hard negatives: vectors of another label that lie near an anchor, but not as near as its positives.

Vectors are rounded to whole numbers, so all scores are exact. They are searched
in buckets of similar length. Each bucket keeps, for every coordinate, its rows
sorted by that coordinate's share of their length. What a row must score bounds its
angle to the anchor, and with it the values that its coordinates can have: on the
anchor's largest coordinates, the focus, the rows in the feasible ranges are
intersected, and only those left are compared with the anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import vectors as stored_vectors
from orderlake.llm.vectors import Best, Rows
from orderlake.sources.tables import materialize, new_run_folder

#: Longer vectors could have inner products beyond 64 bits.
_LONGEST = 2.0**31
#: Sums up to this size are exact in double precision.
_EXACT = 2.0**53


class CoordinateLists:
    """A bucket of vectors with its rows sorted by each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.shortest, self.longest = max(lengths.min(), 1e-300), lengths.max()
        shares = vectors / np.maximum(lengths, 1e-300)[:, None]
        order = np.argsort(shares, axis=0)
        self.sorted = np.take_along_axis(shares, order, axis=0)
        # each row's place in every list: a feasible range is a range of places
        self.places = np.empty(order.shape, np.int32)
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=np.int32)[:, None], axis=0)

    def feasible(self, query: np.ndarray, low: float, high: float, focus: int) -> np.ndarray | None:
        """Rows that can have an inner product from ``low`` to ``high``; None where no coordinate leaves out half."""
        length = math.sqrt(query @ query)
        if length == 0:
            return None
        # cosines that give such a product with some length in the bucket
        least = low / length / (self.longest if low > 0 else self.shortest) - 1e-9
        most = high / length / (self.shortest if high > 0 else self.longest) + 1e-9
        if least > 1 or most < -1:
            return np.zeros(0, np.int64)
        widest, narrowest = math.acos(max(least, -1.0)), math.acos(min(most, 1.0))
        found = None
        for axis in np.argsort(-np.abs(query))[:focus]:
            own = math.acos(max(-1.0, min(1.0, query[axis] / length)))
            # the angles between a row and the axis differ from the anchor's by at most the angle between the two
            closest = max(0.0, own - widest, narrowest - own)
            widest_apart = math.pi if narrowest <= math.pi - own <= widest else max(min(x, 2 * math.pi - x) for x in (own + widest, own + narrowest))
            first = self.sorted[:, axis].searchsorted(math.cos(widest_apart) - 1e-9)
            end = self.sorted[:, axis].searchsorted(math.cos(closest) + 1e-9, "right")
            if found is None and end - first > len(self.vectors) / 2:
                continue
            rows = np.arange(len(self.vectors)) if found is None else found
            places = self.places[rows, axis]
            found = rows[(places >= first) & (places < end)]
        return found


def _search_bucket(lists: CoordinateLists, bucket: Rows, queries: Rows, best: Best, same_label: bool, focus: int) -> None:
    """Offer each query the bucket's rows of its label, or of others, whose scores lie in its range."""
    exact = lists.longest * np.sqrt((queries.vectors**2).sum(axis=1).max()) < _EXACT
    kind = np.float64 if exact else np.int64
    rows, asked = lists.vectors.astype(kind), queries.vectors.astype(kind)
    ids, labels = bucket.columns["id"], bucket.columns["label"]

    def offer(number: int, near: np.ndarray | slice, scores: np.ndarray) -> None:
        low, high = queries.columns["low"][number], queries.columns["high"][number]
        fits = (labels[near] == queries.columns["label"][number]) == same_label
        fits &= (scores >= max(low, best.least(number))) & (scores <= high) & (ids[near] != queries.columns["anchor"][number])
        best.add(number, ids[near][fits], scores[fits])

    whole = []
    for number, query in enumerate(queries.vectors):
        low = max(queries.columns["low"][number], best.least(number))
        near = lists.feasible(query, low, queries.columns["high"][number], focus)
        if near is None:
            whole.append(number)
        elif len(near):
            offer(number, near, rows[near] @ asked[number])
    for at in range(0, len(whole), 256):
        part = whole[at : at + 256]
        for number, scores in zip(part, asked[part] @ rows.T):
            offer(number, slice(None), scores)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    focus: int = 5,
    bucket_rows: int = 16_384,
    group_rows: int = 50_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a range.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Scores are inner products of the vectors times ``scale``,
    rounded down to whole numbers. An anchor's positives are the ``positives``
    rows of its label that score highest with it. Their negatives score from
    ``least_percent`` to ``most_percent`` of the positive's score; the
    ``negatives`` highest are returned, ranks from 1. Ties go to the smaller id,
    and fewer rows are all returned. Nothing is estimated: the result is exact.

    Rows with a null id or label, a null vector, null or non-finite components,
    or a vector shorter than the others take no part, nor do vectors of a length
    over 2^31 after scaling. Rows that repeat an id each count as candidates, but
    not for an anchor of that id, and one of them as anchor. Empty tables give no
    rows. Other columns are ignored.
    """

    def columns(table: DataFrame) -> DataFrame:
        vector = F.transform(F.col(vector_column).cast("array<double>"), lambda x: x * float(scale))
        return table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), vector.alias("vector"))

    size = stored_vectors.dimension(columns(vectors))

    def whole_numbers(table: DataFrame) -> DataFrame:
        takes_part = stored_vectors.usable(F.col("vector"), size) & (stored_vectors.squared_length(F.col("vector")) < _LONGEST**2)
        down = F.transform("vector", lambda x: F.floor(x).cast("double"))
        return table.filter(takes_part & F.expr("id is not null and label is not null")).withColumn("vector", down)

    folder = new_run_folder(vectors.sparkSession, "negatives")
    stored = stored_vectors.store_by_length(whole_numbers(columns(vectors)), f"{folder}/vectors")

    def find(same_label: bool):
        def run(queries: Rows, buckets: Iterator[Rows], best: Best) -> None:
            for bucket in buckets:
                _search_bucket(CoordinateLists(bucket.vectors), bucket, queries, best, same_label, focus)

        return run

    def nearest(queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        part = f"{folder}/{'positives' if same_label else 'negatives'}"
        return stored_vectors.search(stored, queries, find(same_label), k, part, True, group_rows, bucket_rows)

    asked = materialize(whole_numbers(columns(anchors)).dropDuplicates(["id"]), f"{folder}/anchors")
    unlimited = {"low": F.lit(-(2**63)), "high": F.lit(2**63 - 1)}
    near = nearest(asked.select(F.col("id").alias("query"), F.col("id").alias("anchor"), "label", "vector").withColumns(unlimited), True, positives)
    pairs = near.select(F.col("query").alias("anchor_id"), F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # a positive that scores below 0 has an empty range, as the greater share of its score is the lower number
    pairs = materialize(pairs.filter("positive_score >= 0").withColumn("query", F.monotonically_increasing_id()), f"{folder}/pairs")
    score = F.col("positive_score").cast("decimal(20,0)")
    ranges = {"low": F.ceil(score * least_percent / 100).cast("long"), "high": F.floor(score * most_percent / 100).cast("long")}
    ranged = pairs.join(asked, pairs["anchor_id"] == asked["id"]).select("query", F.col("anchor_id").alias("anchor"), "label", "vector", "positive_score")
    found = nearest(ranged.withColumns(ranges).drop("positive_score"), False, negatives)
    return pairs.join(found, "query").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
