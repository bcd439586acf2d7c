"""Benchmark passages in documents: edit distance made a matter of equal places, then verified exactly.

Passages may be changed by some edits of words. A random walk (CGK embedding)
reads a window of words and repeats each word for a random number of steps; the
walk depends on the words read, so that after an edit two walks soon fall into
step again. Edit distance thereby becomes Hamming distance, for which sampling
places is a locality-sensitive hash: equal samples of ``SAMPLED`` places are a
key, and with ``WALKS * KEYS`` keys per window even passages at the largest
distance meet their benchmark item with high probability. Candidates are then
verified by their exact edit distance.

The longer a window, the further two walks drift apart, so long items are cut into
short pieces of equal length: one of them has no more than the average share of
edits and meets its place in the text as a short item would. The exact distance is
that of the whole item.

Pieces are put into classes by length, and the windows of a class have the length
of its pieces. Two bitmaps of fixed size keep the work small without losing a
match: windows that hold too few pairs of neighbouring words from any item to be
within the distance are not embedded, and keys that no item has are not sent on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.tables import materialize, new_run_folder

LEAST_WORDS = 5
WALKS, KEYS, SAMPLED = 12, 5, 3
#: Items of twice as many words or more are cut into pieces of at least this length.
PIECE_WORDS = 14
#: Bits of each bitmap.
BITMAP = 1 << 22
_TEXTS = "text long, id long, words string, hits array<struct<at:long,size:long,key:long>>"
_ITEMS = "id long, edits long, step long, size long, keys array<long>, words string, pairs array<long>"


def class_size(words: int) -> int:
    """Length of the windows for pieces of this many words: the next lower step of a scale that grows by a fifth."""
    size = LEAST_WORDS
    while max(size + 1, size * 6 // 5) <= words:
        size = max(size + 1, size * 6 // 5)
    return size


def allowed_edits(words: int, similarity: float) -> int:
    """Word edits up to which a passage counts as a copy of an item of this length."""
    return int((1 - similarity) * words + 1e-9)


def tokens_of(words: list[bytes]) -> np.ndarray:
    """A number for each word; 0 stands for no word."""
    return np.maximum(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)), 1)


def pair_slots(tokens: np.ndarray) -> np.ndarray:
    """The bit of each two neighbouring tokens."""
    mixed = (tokens[:-1] * np.uint32(0x9E3779B1) ^ tokens[1:]) * np.uint32(0x85EBCA6B)
    return (mixed ^ mixed >> np.uint32(15)) & np.uint32(BITMAP - 1)


def embedding_keys(tokens: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Keys of the windows of ``size`` tokens at ``starts``, one row per window.

    A key is 0 where the walk had left the window, or the text, at a sampled place.
    """
    random = np.random.default_rng(size)
    steps = 2 * size
    keys = np.empty((len(starts), WALKS * KEYS), np.int64)
    for walk in range(WALKS):
        factors = random.integers(1 << 31, size=steps, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        sampled = random.integers(steps, size=(KEYS, SAMPLED))
        read = np.empty((steps, len(starts)), np.uint32)
        place = np.zeros(len(starts), np.int64)
        for step, factor in enumerate(factors):
            token = tokens[starts + np.minimum(place, size - 1)]
            token[place >= size] = 0
            read[step] = token
            place += (token * factor) >> np.uint32(31)
        for key, places in enumerate(sampled):
            mixed = np.full(len(starts), walk * KEYS + key, np.uint64)
            inside = read[places].all(axis=0)
            for chosen in places:
                mixed = (mixed ^ read[chosen]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            keys[:, walk * KEYS + key] = np.where(inside, mixed.view(np.int64), 0)
    return keys


def edit_distance_within(item: list[str], text: list[str]) -> tuple[int, int]:
    """(distance, end) of the stretch of ``text`` that is nearest to ``item``, in edits of words.

    Myers' bit-vector algorithm: one column of the distance table is two integers.
    """
    masks: dict[str, int] = {}
    for place, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << place
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        best = min(best, (distance, end))
    return best


def _item_pieces(items: DataFrame, similarity: float) -> DataFrame:
    """Each item with the keys of its pieces one after another; ``edits`` is what the least edited piece may have."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = (text or "").lower().encode().split()
                if len(words) >= LEAST_WORDS:
                    pieces = max(1, len(words) // PIECE_WORDS)
                    step, edits = len(words) // pieces, allowed_edits(len(words), similarity) // pieces
                    size, tokens = class_size(step), tokens_of(words)
                    keys = embedding_keys(tokens, np.arange(pieces) * step, size).ravel()
                    rows.append((item, edits, step, size, keys, b" ".join(words).decode(), pair_slots(tokens)))
            kinds = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "string": pa.string()}
            names, types = zip(*(column.split() for column in _ITEMS.split(", ")))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, kind in zip(columns, types)], names=list(names))

    return items.mapInArrow(read, _ITEMS)


def _bitmap(values: DataFrame) -> np.ndarray:
    """The lowest bits of all ``value`` rows as a bitmap; 64 bits come back in a row."""
    slots = values.select(F.col("value").bitwiseAND(BITMAP - 1).alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    rows = slots.groupBy(F.expr("slot div 64").alias("place")).agg(F.bit_or(bit).alias("bits")).collect()
    filled = np.zeros(BITMAP // 64, np.int64)
    filled[[row["place"] for row in rows]] = [row["bits"] for row in rows]
    return filled


def _unpacked(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def _marked_texts(texts: DataFrame, pairs: np.ndarray, keys: np.ndarray, edits: dict[int, int]) -> DataFrame:
    """The texts with windows that share a key with an item, and these keys; ``edits`` is by window length.

    ``text`` numbers the rows at random, as ids may repeat.
    """
    gap = max(edits, default=0)
    mask = np.int64(BITMAP - 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_pairs, known_keys = _unpacked(pairs), _unpacked(keys)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                yield from windows(batch.slice(first, 500), known_pairs, known_keys)

    def windows(part: pa.RecordBatch, known_pairs: np.ndarray, known_keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = part.column(0).to_pylist()
        split = [(text or "").lower().encode().split() for text in part.column(1).to_pylist()]
        # all texts in one row, with room between them for a window to end in
        lengths = np.array([len(words) + gap for words in split])
        begins = np.cumsum(lengths) - lengths
        tokens = np.zeros(lengths.sum() + gap, np.uint32)
        for words, begin in zip(split, begins):
            tokens[begin : begin + len(words)] = tokens_of(words)
        held = np.append(0, np.cumsum(known_pairs[pair_slots(tokens)]))
        alikes = np.append(0, np.cumsum(tokens[1:] == tokens[:-1]))
        hits = []
        for size, most in edits.items():
            # an edit takes two pairs at most
            enough = held[size - 1 :] - held[: 1 - size] >= size - 1 - 2 * most
            starts = np.flatnonzero(enough & (tokens[: len(enough)] > 0))
            # where one word is repeated on and on, all windows are alike
            before, after = 1 + most, size * 6 // 5 + 2 * most
            alike = alikes[np.minimum(starts + after, len(tokens) - 1)] - alikes[np.maximum(starts - before, 0)]
            starts = starts[(alike < before + after) | (starts < before)]
            for some in np.array_split(starts, len(starts) // 20_000 + 1):
                found = embedding_keys(tokens, some, size)
                shared = known_keys[found & mask] & (found != 0)
                window, key = np.nonzero(shared)
                hits.append((some[window], np.full(len(window), size), found[window, key]))
        if not hits:
            return
        at, sizes, found = map(np.concatenate, zip(*hits))
        owners = np.searchsorted(begins, at, "right") - 1
        order = np.argsort(owners, kind="stable")
        marked, firsts = np.unique(owners[order], return_index=True)
        columns = [pa.array(column[order]) for column in (at - begins[owners], sizes, found)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.random.default_rng().integers(1 << 63, size=len(marked), dtype=np.int64)),
                pa.array([ids[owner] for owner in marked], pa.int64()),
                pa.array([b" ".join(split[owner]).decode() for owner in marked], pa.string()),
                pa.ListArray.from_arrays(
                    pa.array(np.append(firsts, len(order)), pa.int32()), pa.StructArray.from_arrays(columns, ["at", "size", "key"])
                ),
            ],
            names=["text", "id", "words", "hits"],
        )

    return texts.mapInArrow(read, _TEXTS)


def covered_stretches(starts: list[int], length: int, edits: int) -> list[tuple[int, int]]:
    """Where passages of an item may stand, given about where they start; stretches that touch are joined."""
    stretches: list[tuple[int, int]] = []
    for start in sorted(starts):
        first, end = max(0, start - 2 * edits), start + length + 2 * edits
        if stretches and first <= stretches[-1][1]:
            first = stretches.pop()[0]
        stretches.append((first, end))
    return stretches


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, or a passage that differs from it in few words.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``edits`` (the
    fewest words to insert, delete or replace) and ``item_words``. A passage
    counts if the edits are at most ``1 - similarity`` of the item's words.
    Words are what white space separates, in any case.

    Items and texts that are null or shorter than five words match nothing, and
    neither do rows with a null id. Repeated documents and items count once.
    Empty tables give no rows. Other columns are ignored.
    """
    run = new_run_folder(docs.sparkSession, "passages")
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).cast("string").alias("text"))
    items = materialize(_item_pieces(items.filter("id is not null").distinct(), similarity), f"{run}/items")
    pairs, keys = (_bitmap(items.select(F.explode(name).alias("value")).filter("value != 0")) for name in ("pairs", "keys"))
    edits = dict(sorted(items.groupBy("size").agg(F.max("edits")).collect()))

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = materialize(_marked_texts(texts.filter("id is not null"), pairs, keys, edits), f"{run}/texts")
    pieces = items.select(F.col("id").alias("item_id"), "size", "step", F.posexplode("keys").alias("place", "key")).filter("key != 0")
    begin = F.col("at") - F.expr(f"place div {WALKS * KEYS}") * F.col("step")
    candidates = (
        texts.select("text", F.inline("hits"))
        .join(pieces, ["size", "key"])
        .groupBy("text", "item_id")
        .agg(F.collect_set(begin).alias("starts"))
        .join(items.select(F.col("id").alias("item_id"), F.col("words").alias("item")), "item_id")
        .groupBy("text")
        .agg(F.collect_list(F.struct("item_id", "item", "starts")).alias("items"))
        .join(texts.select("text", "id", "words"), "text")
        .select("id", "words", "items")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, sought in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.split(" ")
                for near in sought:
                    item = near["item"].split(" ")
                    most = allowed_edits(len(item), similarity)
                    stretches = covered_stretches(near["starts"], len(item), most)
                    distance = min(edit_distance_within(item, words[first:end])[0] for first, end in stretches)
                    if distance <= most:
                        rows.append((doc, near["item_id"], distance, len(item)))
            columns = zip(*rows) if rows else [()] * 4
            names = ["doc_id", "item_id", "edits", "item_words"]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=names)

    found = candidates.mapInArrow(verify, "doc_id long, item_id long, edits long, item_words long")
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("item_words").alias("item_words"))
