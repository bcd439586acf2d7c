"""Packing documents into training sequences without padding and without mixing documents.

Each document's token ids are cut into pieces whose lengths are powers of two:
as many pieces of the full sequence length as fit, then one piece for every set
bit of what remains. A piece is a sequence of its own, so no sequence holds two
documents, and sequences of one length form a bucket that a trainer reads with
a batch size to suit. Nothing is padded, and cutting one document needs no
knowledge of the others: the operator is a single pass without a shuffle.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"

#: Texts of more characters are left to ``tokenizers``: ``tiktoken`` fails on white space of a million characters.
LONG_TEXT = 500_000
#: How byte-level BPE cuts a text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_char() -> dict[str, int]:
    """The vocabulary file writes each byte as one printable character: itself, or the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """A byte-level BPE encoder for a vocabulary file in the JSON format of the ``tokenizers`` library.

    The file's ids must follow its merge order. The ids are those of that
    library without tokens put around a text. Most texts are merged by
    ``tiktoken``, which is some four times faster; very long ones and those that
    hold an added token, such as ``<|endoftext|>``, by the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"] for token in content["added_tokens"]}
    byte = byte_of_char()
    ranks = {bytes(map(byte.get, word)): i for word, i in content["model"]["vocab"].items() if word not in added}
    fast = tiktoken.Encoding("bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if len(text) > LONG_TEXT or any(token in text for token in added):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` (one itself) that add up to ``tokens``, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` (always 0, as each piece
    fills its sequence). ``length`` names the bucket.

    A null text counts as empty and yields one sequence of the end id alone.
    Repeated rows are packed once each; a null id stays null. An empty table
    gives no rows. Columns other than the two named are left out.
    ``tokenizer_file`` must lie at the same path on every executor.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # bounds the ids held at once
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], "<u4").tobytes()
                    tokens, start = len(ids) // 4, 0
                    for length in piece_lengths(tokens, sequence_length):
                        rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens))
                        start += length
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                names = ["doc_id", "start", "length", "ids", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    pieces = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


@functools.cache
def _encoder(path: str) -> Callable[[str], list[int]]:
    """One encoder per worker process; tasks that follow reuse it."""
    return load_encoder(path)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, so that a batch is read from one bucket."""
    sequences.hint("rebalance", "length").write.partitionBy("length").parquet(path)
