"""Phrases whose words stand together more often than apart, found from a sample and confirmed by full counts.

A sample of the texts proposes which phrases are frequent. A pass over all texts
then counts the proposed phrases and their border: phrases that were not proposed
although every shorter phrase in them was. If the border holds a frequent phrase
after all, longer ones around it may have been missed, so another pass counts what
the enlarged proposal brings in. The result is exact once a pass finds no such phrase.

The proposal is kept as a bit map of fixed size, which every task receives. Phrases
that share a bit with a proposed one are counted without need, and dropped after.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import materialize, new_run_folder

#: What ends a piece of text; words of different pieces form no phrase.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(ord(" ") if c == 9 else ord(".") if c in _ENDS else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: A task counts so many bytes of text at a time.
_CHUNK = 4_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Proposal:
    """A set of phrases, by one bit for the hash of each."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.shift = 64 - 6 - (len(words).bit_length() - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes >> np.uint64(self.shift)
        return (self.words[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)

    def with_phrases(self, phrases: DataFrame) -> Proposal:
        """The proposal with more phrases, given by their ``hash``; what comes back is no larger than the map."""
        bit = F.shiftrightunsigned("hash", self.shift)
        place = F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {self.shift}) & 63))")
        found = phrases.groupBy(F.shiftrightunsigned(bit, 6).alias("word")).agg(F.bit_or(place).alias("bits")).toArrow()
        words = self.words.copy()
        words[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
        return Proposal(words)


def _joined_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of a phrase, from the hash of all but its last word and that of the word."""
    mixed = (first ^ (first >> np.uint64(29))) * _MIX + last
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of each distinct value, the number of each place's value, and how often each occurs."""
    order = np.argsort(values)
    ordered = values[order]
    begins = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
    number = np.empty(len(values), np.int32)
    number[order] = np.cumsum(begins) - 1
    begins = np.flatnonzero(begins)
    return order[begins], number, np.diff(np.append(begins, len(values)))


def count_phrases(
    text: bytes, seed: int, longest: int, wanted: Proposal | None = None, counted: Proposal | None = None
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """(size, phrases, hashes, counts) of the phrases in a text, for each size from 0 words up.

    With ``wanted``, these are the phrases of which it holds every shorter one;
    with ``counted``, only those that this rule did not give for that proposal.
    """
    tokens = text.translate(_FOLD).replace(b".", b" . ").split()
    numbers = {word: i for i, word in enumerate(dict.fromkeys([b".", *tokens]))}
    vocabulary = pa.array(list(numbers), pa.binary())
    word_hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in numbers), np.uint64, len(numbers))
    words = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
    del tokens, numbers
    # where phrases of the current size start, and for each start the phrase's number
    starts = np.flatnonzero(words)
    at = np.append(np.where(words > 0, words, np.int32(-1)), np.int32(-1))
    hashes, counts = word_hashes, np.bincount(words, minlength=len(word_hashes))
    old = np.full(len(hashes), counted is not None)
    if counted is None:
        yield 0, pa.array([b""], pa.binary()), np.array([seed], np.uint64), np.array([len(starts)])
        yield 1, vocabulary[1:], hashes[1:], counts[1:]
    for size in range(2, longest + 1):
        fits = np.ones(len(hashes), bool) if wanted is None else wanted.holds(hashes)
        if counted is not None:
            old &= counted.holds(hashes)
        first, rest = at[starts], at[starts + 1]
        both = (rest >= 0) & fits[first] & fits[rest]
        starts, first, rest = starts[both], first[both], rest[both]
        example, number, counts = _distinct(first.astype(np.int64) * len(hashes) + rest)
        places = starts[example]
        hashes = _joined_hash(hashes[first[example]], word_hashes[words[places + size - 1]])
        old = old[first[example]] & old[rest[example]]
        at = np.full(len(at), np.int32(-1))
        at[starts] = number
        spelled = [vocabulary.take(pa.array(words[places[~old] + i])) for i in range(size)]
        yield size, pc.binary_join_element_wise(*spelled, b" "), hashes[~old], counts[~old]


def _counts(texts: DataFrame, longest: int, wanted: Proposal | None = None, counted: Proposal | None = None) -> DataFrame:
    """(lang, size, phrase, hash, count) rows; a phrase has one for each stretch of text that holds it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        volume = 0
        parts = (batch.slice(at, 200) for batch in batches for at in range(0, batch.num_rows, 200))
        for batch in chain(parts, [None]):  # the end counts what is still held
            if batch is not None:
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                    held.setdefault(lang, []).append(text)
                    volume += len(text)
                if volume < _CHUNK:
                    continue
            for lang, own in held.items():
                seed = xxhash.xxh64_intdigest(lang)
                for size, phrases, hashes, counts in count_phrases(b".".join(own), seed, longest, wanted, counted):
                    columns = [pa.repeat(lang, len(counts)), pa.repeat(pa.scalar(size, pa.int32()), len(counts))]
                    columns += [phrases, pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "hash", "count"])
            held, volume = {}, 0

    return texts.mapInArrow(count, "lang string, size int, phrase binary, hash long, count long")


def frequent_phrases(texts: DataFrame, least: int, longest: int, sample_share: float, map_bits: int, folder: str) -> DataFrame:
    """(lang, size, phrase, count) of all phrases in ``texts`` (lang, text) that occur ``least`` times or more.

    The phrase of 0 words stands for the number of words.
    """
    sample = _counts(texts.sample(sample_share, seed=1), longest - 1).groupBy("hash").agg(F.sum("count").alias("count"))
    # a frequent phrase should reach half of what it can expect in the sample
    likely = sample.filter(F.col("count") >= max(2, int(least * sample_share / 2)))
    counted, wanted = None, Proposal(np.zeros(1 << (map_bits - 6), np.uint64)).with_phrases(likely)
    passes = 0
    while True:
        found = _counts(texts, longest, wanted, counted).groupBy("lang", "size", "phrase", "hash").agg(F.sum("count").alias("count"))
        found = materialize(found.filter(F.col("count") >= least), f"{folder}/phrases/part={passes}")
        enlarged = wanted.with_phrases(found.filter(F.col("size").between(1, longest - 1)))
        passes += 1
        if (enlarged.words == wanted.words).all():
            return texts.sparkSession.read.parquet(f"{folder}/phrases").select("lang", "size", F.col("phrase").cast("string"), "count")
        counted, wanted = wanted, enlarged


def collocations(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    top: int = 2000,
    covered_percent: int = 80,
    sample_share: float = 0.05,
    map_bits: int = 26,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """The phrases of each language whose parts occur least without each other.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line ends, and
    these into words at spaces and tabs. A phrase has 2 to ``longest`` words of one
    piece and occurs ``least`` times or more. Cut in two, it scores 2,000,000 times
    its count over the sum of its parts' counts, rounded down; the lowest-scoring cut
    counts, of equal ones the first. Phrases inside a longer one with at least
    ``covered_percent`` of their count are left out.

    Returns each language's ``top`` phrases (lang, rank, phrase, a, l, r, n, score): the
    counts of the phrase and its two parts, and the number of words in the language.
    Ties go to the more frequent phrase, then to the first in byte order. All counts
    are exact, whatever the sample holds. The proposal takes 2^``map_bits`` bits.

    Null texts count as empty, and a null language as ``und``. Repeated rows count
    each. An empty table gives no rows. Other columns are ignored. One text is
    counted as a whole, in some 30 bytes of memory for each of its own.
    """
    folder = new_run_folder(docs.sparkSession, "phrases")
    texts = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    phrases = frequent_phrases(texts, least, longest, sample_share, map_bits, folder)

    # the highest count of a longer phrase around each one, in one grouping with the phrases themselves
    words = F.split("phrase", " ")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " ")),
        )
    )
    around = phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), F.lit(0).alias("size"), F.lit(None).cast("long").alias("a"), F.col("count").alias("longer"))
    own = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.lit(0).cast("long").alias("longer"))
    kept = own.union(around.select(own.columns)).groupBy("lang", "phrase").agg(F.max("size").alias("size"), F.max("a").alias("a"), F.max("longer").alias("longer"))
    kept = kept.filter(F.col("longer") * 100 < F.col("a") * covered_percent)

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = phrases.filter(F.col("size").between(1, longest - 1))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    totals = phrases.filter("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
