"""Toxicity scores from a word classifier that does not react to the mention of a group.

A logistic regression over the presence of words and word stems is fitted on labelled texts.
For every labelled text that names a group of people, a counterfactual is made
by swapping the group's name for another of the same kind; the fit is penalised
by the squared change of the score's log-odds. Weight that the labels alone
would put on a group's name is thereby removed, and neutral mentions no longer
raise the score.

Fitting uses a bounded sample: ``sample_rows`` labelled texts at most (in
expectation; picked by a hash of the id), described by ``features`` words and stems.
Only one bit vector per sampled text reaches the driver. Scoring reads every
text whole, in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Names of groups of people; within a line one may stand for another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("disabled", "blind", "deaf"),
    ("elderly", "young"),
)

_WORD = re.compile(r"\w+")


#: Lengths of the word beginnings that stand for a word's inflected forms.
_STEMS = (4, 5, 6, 7)


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a whole text."""
    return set(_WORD.findall((text or "").lower()))


def features_of(words: set[str]) -> set[str]:
    """The words themselves and, marked by a star, the beginnings of those that are longer."""
    return words.union(*({f"{word[:n]}*" for word in words if len(word) > n} for n in _STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a text: ``bias`` plus the weights of the words and stems it holds."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[word] for word in sorted(self.weights.keys() & features_of(words_of(text))))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _swapped(words: set[str], terms: tuple[tuple[str, ...], ...]) -> set[str]:
    """The words with each group's name replaced by the next of its kind."""
    swap = {term: kind[(i + 1) % len(kind)] for kind in terms for i, term in enumerate(kind)}
    return {swap.get(word, word) for word in words}


def fit(present: np.ndarray, swapped: np.ndarray, labels: np.ndarray, ridge: float, fairness: float) -> np.ndarray:
    """Weights, the last being the bias, by Newton's method.

    Minimises the logistic loss, ``ridge`` times the squared weights and
    ``fairness`` times the squared change of the log-odds between each text
    and its counterfactual.
    """
    x = np.column_stack([present, np.ones(len(present))]).astype(float)
    moved = (present != swapped).any(axis=1)
    change = present[moved].astype(float) - swapped[moved]
    penalty = np.zeros((x.shape[1], x.shape[1]))
    penalty[:-1, :-1] = 2 * fairness * change.T @ change + 2 * ridge * np.eye(x.shape[1] - 1)
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - labels @ (x @ w) + w @ penalty @ w / 2

    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (p - labels) + penalty @ weights
        curve = x.T @ (x * (p * (1 - p))[:, None]) + penalty + 1e-9 * np.eye(len(weights))
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-4 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return weights


def train(
    labelled: DataFrame,
    sample_rows: int = 20_000,
    features: int = 300,
    least_texts: int = 5,
    ridge: float = 0.5,
    fairness: float = 10.0,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on ``labelled`` (text, toxic 0 or 1), which should hold about ``sample_rows`` rows at most.

    The features are the words and stems whose share of texts differs most between the
    two labels, in standard errors, among those in ``least_texts`` texts or
    more, and all group names that occur. Rows with a null label are left out;
    null and empty texts count as texts without words. With no rows the score
    is 0.5 for every text, and with labels of one kind it is the same for every
    text too, near that label.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("double")).filter("toxic is not null")
    counts = labelled.agg(F.count("*").alias("rows"), F.coalesce(F.sum("toxic"), F.lit(0.0)).alias("toxic")).first()
    rows, toxic = counts["rows"], counts["toxic"]
    if rows > 2 * sample_rows:
        raise ValueError(f"{rows} labelled rows; take a sample of {sample_rows} first")
    if not 0 < toxic < rows:
        return ToxicityModel(float(np.log((toxic + 0.5) / (rows - toxic + 0.5))), {})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = list(features_of(words_of(text.as_py())))
                columns = [pa.array(words, pa.string()), pa.array([label] * len(words), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic"])

    share = toxic / rows
    seen = labelled.mapInArrow(split, "word string, toxic double").groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k")
    )
    terms = [term for kind in identity_terms for term in kind]
    distance = F.abs(F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = seen.filter(F.col("n") >= least_texts).orderBy(distance.desc(), "word").limit(features)
    named = seen.filter(F.col("word").isin(terms))
    vocabulary = sorted({row["word"] for row in telling.union(named).select("word").collect()})
    if named.count():  # a name that never occurs can still stand in a counterfactual
        vocabulary = sorted({*vocabulary, *terms})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], []]
            for text in batch.column(0):
                words = words_of(text.as_py())
                for out, named in zip(found, (words, _swapped(words, identity_terms))):
                    own = features_of(named)
                    out.append(np.packbits([word in own for word in vocabulary]).tobytes())
            columns = [pa.array(found[0], pa.binary()), pa.array(found[1], pa.binary()), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["present", "swapped", "toxic"])

    sample = labelled.mapInArrow(describe, "present binary, swapped binary, toxic double").collect()

    def bits(name: str) -> np.ndarray:
        packed = np.frombuffer(b"".join(bytes(row[name]) for row in sample), np.uint8).reshape(len(sample), -1)
        return np.unpackbits(packed, axis=1)[:, : len(vocabulary)]

    weights = fit(bits("present"), bits("swapped"), np.array([row["toxic"] for row in sample]), ridge, fairness)
    return ToxicityModel(float(weights[-1]), dict(zip(vocabulary, weights[:-1].tolist())))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """(text, toxic) of about ``sample_rows`` labelled documents, or of all if there are fewer.

    The rows are picked by a hash of the id, so that the same ones are taken
    whatever the layout. Only their ids and labels are sent to all executors;
    the texts stay where they are. Of repeated labels for one id the higher
    counts; rows with a null id or label are left out.
    """
    kept = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter(
        "doc_id is not null and toxic is not null"
    )
    scale = 1 << 20
    share = min(1.0, sample_rows / max(1, kept.count()))
    picked = kept.filter(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < int(share * scale))
    picked = picked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # bounded by sample_rows: two numbers for each
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def score_rows(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with a further column for the score.

    A column of that name that exists already is replaced. Null and empty texts
    get the score of a text without known words.
    """
    kept = docs.drop(score_column)
    place = kept.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column(place)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_column])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(score_column, T.DoubleType())]))


def score_documents(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without known words. Repeated
    rows and rows with a null id are scored like any other. Other columns are
    ignored.
    """
    columns = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return score_rows(columns, model).select("doc_id", "score")
