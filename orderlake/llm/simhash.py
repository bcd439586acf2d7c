"""Near-duplicate documents by SimHash fingerprints, compared around the words of a covering code.

Each 64-bit fingerprint is read as three segments. Two fingerprints that differ
in at most ``3 * t + 2`` bits differ in at most ``t`` bits in one of them. For
each segment the words of a covering code serve as anchors: every value lies
within the covering radius of one of them, its home. A fingerprint goes to its
home and to every anchor within the covering radius plus ``t``, so the home of
one of two close fingerprints always receives the other too, and comparing
within each anchor finds every pair.

The code is the Hamming code on a segment's first 15 bits (covering radius 1)
joined to all values of its remaining bits. For distances up to 5, a fingerprint
goes to about 43 of some 500,000 anchors.

Equal fingerprints are one node from the start, so copies are never compared
with each other. Within an anchor, links that add nothing to what already holds
together are left out where a group is large: a dense group yields about one
link per member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.sources.tables import materialize, new_run_folder

#: First bit and number of bits of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
#: Groups with more comparisons than this are searched outward from one member at a time.
WHOLE_GROUP = 4096
PAIRS_AT_ONCE = 1_000_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42).

    A-Z are lower-cased, words are runs without ASCII white space, and repeated
    shingles count each time. A text with fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    slices = list(zip(starts, ends[span - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(slices), 50_000):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in slices[at : at + 50_000]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(slices)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint), the fingerprint as a signed long holding the 64 bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            values = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    columns = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return columns.mapInArrow(compute, "doc_id long, fingerprint long")


def _offsets(free_bits: int, reach: int) -> list[np.ndarray]:
    """By syndrome: what to flip in a segment's value to get each anchor within ``reach``."""
    within: dict[int, list[int]] = {s: [] for s in range(CODE_BITS + 1)}
    for count in range(reach + 1):
        for places in combinations(range(CODE_BITS + free_bits), count):
            syndrome = 0
            for place in places:
                if place < CODE_BITS:
                    syndrome ^= place + 1
            within[syndrome].append(sum(1 << place for place in places))
    return [np.array(within[s], np.uint64) for s in range(CODE_BITS + 1)]


def _syndromes() -> np.ndarray:
    """The XOR of the one-based places of the set bits, for every value of the code's bits."""
    found = np.zeros(1 << CODE_BITS, np.uint8)
    for place in range(CODE_BITS):
        found[1 << place : 2 << place] = found[: 1 << place] ^ (place + 1)
    return found


def anchor_rows(values: np.ndarray, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, fingerprint, is home) for each segment and syndrome; ``values`` are distinct fingerprints."""
    syndromes = _syndromes()
    for number, (first, bits) in enumerate(SEGMENTS):
        segment = (values >> np.uint64(first)) & np.uint64((1 << bits) - 1)
        found = syndromes[(segment & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)]
        for syndrome, flips in enumerate(_offsets(bits - CODE_BITS, 1 + threshold // len(SEGMENTS))):
            own = found == syndrome
            if own.any():
                anchors = (segment[own][:, None] ^ flips) | np.uint64(number << 32)
                home = np.broadcast_to(flips == flips[0], anchors.shape)  # the first is the nearest
                yield anchors.ravel(), np.repeat(values[own], len(flips)), home.ravel()


def group_links(members: np.ndarray, home: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what is linked among one anchor's fingerprints."""
    if home.sum() * len(members) <= WHOLE_GROUP:
        own = members[home]
        a, b = np.nonzero(np.bitwise_count(own[:, None] ^ members) <= threshold)
        return own[a], members[b]
    left, right = [], []
    waiting, rest = list(members[home]), members
    while waiting and len(rest):
        value = waiting.pop()
        near = np.bitwise_count(rest ^ value) <= threshold
        found = rest[near]
        if len(found):
            rest = rest[~near]
            left.append(np.full(len(found), value))
            right.append(found)
            waiting.extend(found[found != value])
    return np.concatenate([*left, members[:0]]), np.concatenate([*right, members[:0]])


def linked_fingerprints(distinct: DataFrame, threshold: int) -> DataFrame:
    """(src, dst) links between different fingerprints; together they connect all that are close."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for anchors, found, home in anchor_rows(values, threshold):
                columns = [pa.array(anchors.view(np.int64)), pa.array(found.view(np.int64)), pa.array(home)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "fingerprint", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if kept and kept[0][0] == rows[0][-1]:  # one anchor over several batches: keep on gathering
                kept = [np.concatenate(pair) for pair in zip(kept, rows)]
                continue
            if kept:
                rows = [np.concatenate(pair) for pair in zip(kept, rows)]
            last = np.searchsorted(rows[0], rows[0][-1])
            yield from links(*(x[:last] for x in rows))
            kept = [x[last:] for x in rows]
        if kept:
            yield from links(*kept)

    def links(anchors: np.ndarray, found: np.ndarray, home: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = found.view(np.uint64)
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(anchors))
        homes = np.add.reduceat(home, starts, dtype=np.int64) if len(anchors) else starts
        sizes = ends - starts
        small = (homes * sizes <= WHOLE_GROUP) & (homes > 0) & (sizes > 1)
        # every home of a small group against all members of its group, in one go for many groups
        group = np.repeat(np.arange(len(starts)), sizes)
        own = np.flatnonzero(home & small[group])
        src, dst = [], []
        pairs = np.cumsum(sizes[group[own]])
        for part in np.split(own, np.searchsorted(pairs, np.arange(PAIRS_AT_ONCE, pairs[-1] if len(pairs) else 0, PAIRS_AT_ONCE))):
            count = sizes[group[part]]
            left = np.repeat(part, count)
            right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[group[part]], count)
            near = (np.bitwise_count(found[left] ^ found[right]) <= threshold) & (left != right)
            src.append(found[left[near]])
            dst.append(found[right[near]])
        for at in np.flatnonzero((homes * sizes > WHOLE_GROUP) & (homes > 0)):
            a, b = group_links(found[starts[at] : ends[at]], home[starts[at] : ends[at]], threshold)
            src.append(a[a != b])
            dst.append(b[a != b])
        if src:
            columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (src, dst)]
            yield pa.RecordBatch.from_arrays(columns, names=["src", "dst"])

    anchored = distinct.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    grouped = anchored.repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(compare, "src long, dst long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 lower-case
    hex digits, and the smallest id in the document's group, its own included.
    ``max_distance`` may be at most 5.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows each get a row; rows with a null id are left out. An empty
    table gives no rows. Other columns are ignored.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must lie between 0 and 5")
    run = new_run_folder(docs.sparkSession, "simhash")
    found = fingerprints(docs, shingle_words, id_column, text_column).filter("doc_id is not null")
    found = materialize(found, f"{run}/fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(distinct, max_distance)
    labels = connected_components(links.select("src", "dst"))
    grouped = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
