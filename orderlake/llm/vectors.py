"""Searching a table of vectors with many queries, without copying the vectors for them.

The vectors are written once, in order of length. Queries come in groups of a
bounded size; each group is sent to all tasks, which read the stored vectors in
blocks. Only the best rows of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import materialize


@dataclass
class Rows:
    """Some rows of a vector table: their vectors as a matrix, the other columns as arrays."""

    vectors: np.ndarray
    columns: dict[str, np.ndarray]

    def __len__(self) -> int:
        return len(self.vectors)


def usable(vector: Column, dimension: int) -> Column:
    """No null or non-finite component, and as long as the others."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite, F.lit(False))


def dimension(vectors: DataFrame, column: str = "vector") -> int:
    """The size of the largest vector, 0 for an empty table."""
    return vectors.agg(F.max(F.size(column)).alias("n")).first()["n"] or 0


def squared_length(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)


def store_by_length(vectors: DataFrame, path: str) -> DataFrame:
    """Write (id, vector, ...) with the longest vectors first; vectors of one length are dealt by id."""
    ordered = vectors.withColumn("square", squared_length(F.col("vector")))
    by_length = (F.desc("square"), "id")
    return materialize(ordered.repartitionByRange(*by_length).sortWithinPartitions(*by_length).drop("square"), path)


def _rows(table: pa.Table) -> Rows:
    vectors = table.column("vector").combine_chunks()
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return Rows(values, {name: table.column(name).to_numpy() for name in table.column_names if name != "vector"})


def blocks(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[Rows]:
    """The rows of a task in blocks of ``block_rows`` at most."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, block_rows - sum(b.num_rows for b in held))
            held.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in held) == block_rows:
                yield _rows(pa.Table.from_batches(held))
                held = []
    if held:
        yield _rows(pa.Table.from_batches(held))


class Best:
    """The ``k`` best rows found so far for each of some queries: highest scores first, then smallest ids."""

    def __init__(self, queries: int, k: int, kind: type = np.float64):
        self.k = k
        self.lowest = -np.inf if kind is np.float64 else np.iinfo(kind).min
        self.scores = [np.zeros(0, kind)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def least(self, query: int) -> float:
        """What a row must score to get in."""
        return self.scores[query][-1] if len(self.scores[query]) == self.k else self.lowest

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(scores) > self.k:
            enough = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[enough], scores[enough]
        ids = np.append(self.ids[query], ids)
        scores = np.append(self.scores[query], scores.astype(self.scores[query].dtype))
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[order], scores[order]

    def table(self, numbers: np.ndarray) -> pa.RecordBatch:
        """(query, id, score) rows; ``numbers`` name the queries."""
        columns = [np.repeat(numbers, [len(own) for own in self.ids]), np.concatenate(self.ids), np.concatenate(self.scores)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "id", "score"])


def search(
    stored: DataFrame,
    queries: DataFrame,
    find: Callable[[Rows, Iterator[Rows], Best], None],
    k: int,
    folder: str,
    whole_scores: bool = False,
    group_rows: int = 50_000,
    block_rows: int = 16_384,
) -> DataFrame:
    """(query, rank, id, score): the ``k`` best stored rows that ``find`` gives for each query, ranks from 1.

    ``queries`` has a unique ``query`` number, a ``vector`` and what else ``find``
    needs. ``find`` gets a group of queries, the blocks of one task and the
    collection to fill. Some ``group_rows`` queries are held at once, in the driver
    and in every task; each group reads the stored vectors anew. Scores are doubles,
    or longs with ``whole_scores``.
    """
    queries = materialize(queries, f"{folder}/queries")
    groups = max(1, math.ceil(queries.count() / group_rows))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    kind, score = (np.int64, "long") if whole_scores else (np.float64, "double")
    for group in range(groups):
        asked = queries.filter(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).toArrow()
        asked = _rows(asked) if asked.num_rows else None

        def run(batches: Iterator[pa.RecordBatch], asked: Rows | None = asked) -> Iterator[pa.RecordBatch]:
            if asked is not None:
                best = Best(len(asked), k, kind)
                find(asked, blocks(batches, block_rows), best)
                yield best.table(asked.columns["query"])

        found = stored.mapInArrow(run, f"query long, id long, score {score}")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked.select("query", "rank", "id", "score").write.parquet(f"{folder}/found/part={group}")
    return stored.sparkSession.read.parquet(f"{folder}/found").drop("part")
