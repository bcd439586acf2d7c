"""Passages that occur more than once, found exactly and cut out.

A byte is repeated if a string of ``length`` bytes that covers it also starts
somewhere else, in the same text or another. The work is divided by content:
every window of that length belongs to an anchor, the place of the 16 bytes in
it with the smallest hash. Equal windows have equal anchors, so they meet when
the stretches around anchors are grouped by those bytes.

Most stretches are either unique or equal to others as a whole, which their
hashes tell. Only where different stretches share an anchor are their texts
compared, by a run-length index: the Burrows-Wheeler transform of the stretches,
of which only the ends of its runs are kept, each with its place in the text and
the length it shares with its neighbour in suffix order. Between two such
samples the shared length falls by one with every byte, so that one pass over
the text yields its matching statistics. Texts that repeat each other have few
runs.

An anchor with more than ``INDEXED`` different stretches, such as the edge of a
passage that very many texts quote, is not indexed in one task: its windows are
counted by their hashes instead, which Spark sums up before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.tables import materialize, new_run_folder

SEED = 16
INDEXED = 8_000
INDEX_BYTES = 200_000
#: Longest part of a text whose anchors are sought at once; places take 24 bits.
PART = 1 << 22


def _eight_bytes(data: bytes, order: str) -> np.ndarray:
    """The eight bytes from every place on as one number."""
    return np.ndarray(max(0, len(data) - 7), f"{order}u8", data, strides=(1,))


def stretches(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, first window, number of windows) for the windows that share an anchor."""
    spread = length - SEED + 1  # places of the seed in a window
    for part in range(0, len(data) - length + 1, PART):
        own = data[part : part + PART + length - 1]
        words = _eight_bytes(own, "<")
        seeds = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
        seeds = (seeds ^ seeds >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        least = (seeds & ~np.uint64((1 << 24) - 1)) | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while 2 * width <= spread:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < spread:
            least = np.minimum(least[: len(least) - spread + width], least[spread - width :])
        places = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        cuts = np.append(0, np.flatnonzero(np.diff(places)) + 1)
        counts = np.diff(np.append(cuts, len(places)))
        yield from zip(seeds[places[cuts]].view(np.int64).tolist(), (cuts + part).tolist(), counts.tolist())


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of the text's suffixes in order.

    The suffixes are sorted by their first seven characters, then again and
    again by as many of the ranks so found as fit into one number.
    """
    size = len(text)
    padded = np.append(text, np.zeros(7, text.dtype)).astype(np.int64)
    key = np.zeros(size, np.int64)
    for i in range(7):
        key = key << 9 | padded[i : i + size]
    compared, bits = 7, int(size).bit_length()
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == size or compared >= size:
            return order.astype(np.int32)
        key = rank.copy()
        for part in range(1, 63 // bits):
            key <<= bits
            key[: max(0, size - part * compared)] |= rank[part * compared :]
        compared *= 63 // bits


def shared_lengths(text: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many characters the suffixes at ``own`` and ``other`` have in common."""
    size = len(text)
    padded = np.append(text, np.zeros(1, text.dtype))
    shared = np.zeros(len(own), np.int32)
    live, width = np.arange(len(own)), 1
    while len(live):
        steps = np.arange(width)
        a = (own[live] + shared[live])[:, None] + steps
        b = (other[live] + shared[live])[:, None] + steps
        differs = (padded[np.minimum(a, size)] != padded[np.minimum(b, size)]) | (np.maximum(a, b) >= size)
        ended = differs.any(axis=1)
        shared[live] += np.where(ended, differs.argmax(axis=1), width).astype(np.int32)
        live = live[~ended]
        width = min(64, width + 1 if width < 8 else 2 * width)  # most end soon, and few go on for long
    return shared


def matching_lengths(text: np.ndarray) -> np.ndarray:
    """For each place the length of the longest string from there on that also starts elsewhere.

    Built from the ends of the runs of the text's Burrows-Wheeler transform.
    """
    size = len(text)
    order = suffix_order(text)
    before = np.where(order > 0, text[order - 1], -1)  # nothing stands before the first
    begins = np.flatnonzero(before[1:] != before[:-1]) + 1  # where a run begins, another ends
    first, last = order[begins], order[begins - 1]
    shared = shared_lengths(text, first, last)
    places = np.arange(size, dtype=np.int32)
    longest = np.zeros(size, np.int32)
    # the neighbour before a run's first suffix, and the one after a run's last
    for sampled, outermost in ((first, order[0]), (last, order[-1])):
        ends = np.full(size, -1, np.int32)
        ends[sampled] = sampled + shared  # where the match ends, up to the next sample
        ends[outermost] = outermost  # no neighbour on this side
        latest = np.maximum.accumulate(np.where(ends >= 0, places, 0))
        longest = np.maximum(longest, ends[latest] - places)
    return longest


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows occur more than once among all of them."""
    joined = np.zeros(sum(map(len, texts)) + len(texts), np.int16)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
    for text, begin in zip(texts, begins):
        joined[begin : begin + len(text)] = np.frombuffer(text, np.uint8).astype(np.int16) + 1  # 0 ends a text
    matched = matching_lengths(joined) >= length
    return [matched[begin : begin + len(text) - length + 1] for text, begin in zip(texts, begins)]


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, end) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def _records(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """(row, start, end) ranges of bytes that repeated strings cover; ``texts`` has ``row`` and ``text``."""
    run = new_run_folder(texts.sparkSession, "repeats")
    long = pa.int64()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                for row, text in zip(*batch.slice(first, 500).columns):
                    data, key = text.as_py().encode(), row.as_py()
                    for anchor, start, count in stretches(data, length):
                        content = xxhash.xxh64_intdigest(data[start : start + count + length - 1]) - (1 << 63)
                        rows.append((key, anchor, start, count, content))
                yield _records(rows, row=long, anchor=long, start=long, windows=long, content=long)

    long_texts = texts.filter(F.octet_length("text") >= length)
    cuts = long_texts.mapInArrow(cut, "row long, anchor long, start long, windows long, content long")
    cuts = materialize(cuts, f"{run}/stretches")
    contents = cuts.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("first")
    )
    contents = materialize(contents, f"{run}/contents")
    copied = cuts.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"])
    whole = copied.select("row", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))

    # anchors with different stretches, unless each of them is known to be repeated
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("different"), F.min("copies").alias("fewest"))
    mixed = contents.join(mixed.filter("different > 1 and fewest = 1"), "anchor")
    wanted = mixed.groupBy("first.row").agg(
        F.collect_list(F.struct("anchor", "first.start", "first.windows", (F.col("different") > INDEXED).alias("hot"))).alias("parts")
    )
    part = F.expr(f"substring(text, cast(start + 1 as int), cast(windows + {length - 1} as int))")
    sought = long_texts.join(wanted, "row").select("row", F.col("text").cast("binary").alias("text"), F.inline("parts"))
    sought = materialize(sought.select("row", "anchor", "start", "hot", part.alias("text")), f"{run}/compared")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, text in zip(*(column.to_pylist() for column in batch.columns)):
                digests = [xxhash.xxh3_64_intdigest(text[i : i + length]) - (1 << 63) for i in range(len(text) - length + 1)]
                yield _records([(row, start + i, digest) for i, digest in enumerate(digests)], row=long, start=long, digest=long)

    windows = sought.filter("hot").select("row", "start", "text").mapInArrow(hashes, "row long, start long, digest long")
    windows = materialize(windows, f"{run}/windows")
    often = windows.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    counted = windows.join(often, "digest").select("row", "start", (F.col("start") + length).alias("end"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for item in zip(*(column.to_pylist() for column in batch.columns)):
                if size > INDEX_BYTES and item[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(item)
                size += len(item[3])
        if held:
            yield found(held)

    def found(held: list[tuple]) -> pa.RecordBatch:
        rows = []
        for (_, row, start, _), repeated in zip(held, repeated_windows([item[3] for item in held], length)):
            rows += [(row, start + first, start + end + length - 1) for first, end in _runs(repeated)]
        return _records(rows, row=long, start=long, end=long)

    grouped = sought.filter("not hot").select("anchor", "row", "start", "text").repartition("anchor").sortWithinPartitions("anchor")
    indexed = grouped.mapInArrow(index, "row long, start long, end long")
    return whole.union(counted).union(indexed)


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte out of the texts that a string of ``length`` bytes covers which also starts elsewhere.

    Repeats are judged on the texts as they are given, so that all copies of a
    passage go, not all but one. Returns one row per document: ``doc_id``,
    ``kept`` (the remaining UTF-8 bytes, joined), ``n_bytes`` of the whole text,
    and ``spans``, the removed (start, end) ranges in order, which never touch.

    Null and empty texts, and texts shorter than ``length`` bytes, are kept
    whole. Repeated rows are copies of each other like any two texts; a null id
    stays null. An empty table gives no rows. Other columns are ignored.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be {2 * SEED} at least")
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(texts.select("row", "text"), length)
    by_row = ranges.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            rows = []
            for doc_id, text, covered in zip(*batch.columns):
                data, spans, kept, done = text.as_py().encode(), [], [], 0
                for start, end in sorted((x["start"], x["end"]) for x in covered.as_py() or ()):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                for x in spans:
                    kept.append(data[done : x["start"]])
                    done = x["end"]
                rows.append((doc_id.as_py(), b"".join([*kept, data[done:]]), len(data), spans))
            yield _records(rows, doc_id=pa.int64(), kept=pa.binary(), n_bytes=pa.int64(), spans=pa.list_(span))

    joined = texts.join(by_row, "row", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, spans array<struct<start:long,end:long>>")
