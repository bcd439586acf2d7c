"""Token ids as flat binary files that a trainer maps into memory.

A folder holds two kinds of files, numbered in the order of their contents:

- ``tokens/``: the ids of all documents one after the other, unsigned and
  little-endian, in 2 or 4 bytes each. No document is split between files.
- ``documents/``: two signed 64-bit little-endian numbers for each document, its id and
  its start, counted in tokens from the beginning of the first file.

A document ends where the next one starts. Where a file begins in the whole
sequence follows from the sizes of the files before it.

Spark's text writer puts the files down, so that they appear only when complete, on
any storage that Spark writes to. It ends every line with a separator: each document
is a line whose separator is the id that ends it, and each pair of numbers one whose
separator is the start's highest byte, always 0.
"""

from __future__ import annotations

import functools
import json
import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.packing import byte_of_char
from orderlake.sources.tables import materialize, new_run_folder

#: Stands for a null document id.
NO_ID = -(2**63)

#: Lower-case Latin letters, and texts that consist of ASCII and Latin letters, signs and dashes only.
_LETTERS = "a-zß-öø-ſ"
_LATIN = re.compile("[\x01-\x1b\x20-\x7f¡-©«À-ſ‐-‧]*")
#: How the vocabulary cuts what is not letters: the ends of English contractions, single digits, runs of other signs.
_BETWEEN = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\\s0-9{_LETTERS}]+", re.ASCII)


def load_word_encoder(path: str) -> Callable[[str], list[int]]:
    """An encoder for a lower-case BPE vocabulary with word ends, in the JSON format of ``tokenizers``.

    The ids are those of that library without tokens put around a text. It
    encodes all texts beyond Latin script itself. The others are merged by
    ``tiktoken``, which is several times faster, with a zero byte for the word end.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    end = content["model"]["end_of_word_suffix"]
    added = {token["content"] for token in content["added_tokens"]}
    byte = byte_of_char()

    def piece(word: str) -> bytes:
        ends = word != end and word.endswith(end)
        return bytes(map(byte.get, word.removesuffix(end) if ends else word)) + b"\0" * ends

    ranks = {piece(word): i for word, i in content["model"]["vocab"].items() if word not in added}
    fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if not _LATIN.fullmatch(text) or any(token in text for token in added):
            return whole.encode(text, add_special_tokens=False).ids
        words = _BETWEEN.sub("\0\\g<0>\0", text.lower()).split()
        return fast.encode_ordinary("\0".join(words) + "\0")

    return encode


@functools.cache
def _encoder(path: str) -> Callable[[str], list[int]]:
    """One encoder per worker process; tasks that follow reuse it."""
    return load_word_encoder(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, width: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): each text's token ids as unsigned numbers of ``width`` bytes; null texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # bounds the ids held at once
                part = batch.slice(at, 500)
                ids = [np.array(encode_text(text or ""), f"<u{width}").tobytes() for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def _write_flat(lines: DataFrame, path: str, separator: bytes) -> None:
    """Write binary ``value`` columns one after the other, each followed by ``separator``."""
    text = lines.select(F.col("value").cast("string"))
    text.write.option("encoding", "ISO-8859-1").option("lineSep", separator.decode("ISO-8859-1")).text(path)


def _little_endian(number: Column, size: int) -> Column:
    """The lowest ``size`` bytes of a long, lowest first."""
    digits = F.lpad(F.hex(number), 16, "0")
    return F.unhex(F.concat(*(F.substring(digits, 15 - 2 * i, 2) for i in range(size))))


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    width: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the token ids of all documents to a new folder, in ascending order of their ids.

    Every document ends with ``end_id``. The vocabulary's ids must fit ``width``
    bytes (2 or 4). ``tokenizer_file`` must lie at the same path on every executor.

    A null text counts as empty and leaves the end id alone. Documents that repeat
    an id are all written, ordered by their tokens; those without an id come
    first, under ``NO_ID``. An empty table gives files without contents. Other
    columns are left out.
    """
    if width not in (2, 4):
        raise ValueError("ids take 2 or 4 bytes")
    work = new_run_folder(docs.sparkSession, "tokens")
    encoded = encode_documents(docs, tokenizer_file, width, id_column, text_column)
    # rows are numbered as they stand, so that documents with one id can be dealt to several tasks
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), f"{work}/encoded")
    order = ("doc_id", "row")
    ordered = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    _write_flat(ordered.select(F.col("ids").alias("value")), f"{path}/tokens", end_id.to_bytes(width, "little"))

    # a document's start: the tokens before it in its partition, and those of all partitions before
    lengths = encoded.select("doc_id", "row", (F.length("ids") / width + 1).cast("long").alias("tokens"))
    parts = lengths.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    parts = materialize(parts, f"{work}/lengths")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.groupBy("part").agg(F.sum("tokens").alias("total"))
    bases = bases.select("part", F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("tokens").over(before.partitionBy("part").orderBy(*order)), F.lit(0))
    starts = parts.withColumn("within", within).join(bases, "part").select("doc_id", (F.col("base") + F.col("within")).alias("start"))
    starts = starts.repartitionByRange("start").sortWithinPartitions("start")
    numbers = F.concat(_little_endian(F.coalesce("doc_id", F.lit(NO_ID)), 8), _little_endian(F.col("start"), 7))
    _write_flat(starts.select(numbers.alias("value")), f"{path}/documents", b"\0")


def _mapped(uri: str) -> np.ndarray:
    """A file's bytes, mapped into memory; files in a store that cannot be mapped are read."""
    local = re.fullmatch("(?:file:/*(?=/))?(/.*)", uri)
    if not local:
        system, path = pyarrow.fs.FileSystem.from_uri(uri)
        with system.open_input_file(path) as file:
            return np.frombuffer(file.read(), np.uint8)
    return np.memmap(local[1], np.uint8, "r") if os.path.getsize(local[1]) else np.zeros(0, np.uint8)


class TokenFiles:
    """The documents in a folder of token files, by position.

    ``tokens`` and ``documents`` list the files' locations and sizes in order, as
    ``list_files`` gives them.
    """

    def __init__(self, tokens: list[tuple[str, int]], documents: list[tuple[str, int]], width: int = 2):
        self.tokens, self.documents, self.width = tokens, documents, width
        self.bases = list(accumulate((size // width for _, size in tokens), initial=0))
        self.positions = list(accumulate((size // 16 for _, size in documents), initial=0))
        self._open = functools.lru_cache(maxsize=16)(_mapped)

    def __len__(self) -> int:
        return self.positions[-1]

    def _start(self, position: int) -> tuple[int, int]:
        file = bisect_right(self.positions, position) - 1
        return self._open(self.documents[file][0]).view("<i8").reshape(-1, 2)[position - self.positions[file]]

    def __getitem__(self, position: int) -> tuple[int, int, np.ndarray]:
        """A document's id, its start and its tokens."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        doc_id, start = self._start(position)
        end = self._start(position + 1)[1] if position + 1 < len(self) else self.bases[-1]
        file = bisect_right(self.bases, start) - 1
        ids = self._open(self.tokens[file][0]).view(f"<u{self.width}")
        return int(doc_id), int(start), ids[start - self.bases[file] : end - self.bases[file]]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Location and size of every file that holds something, in the order in which they were written."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0").collect()
    return sorted(map(tuple, files), key=lambda file: int(re.search(r"part-(\d+)", file[0])[1]))


def read_tokens(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """(doc_id, start, ids) of all documents in a folder of token files, read through the memory map.

    ``ids`` holds little-endian unsigned 32-bit numbers, the end id included. Each
    task reads one file of documents; the folder must lie at the same path on
    every executor.
    """
    files = TokenFiles(list_files(spark, f"{path}/tokens"), list_files(spark, f"{path}/documents"), width)
    tokens, documents = files.tokens, files.documents

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = TokenFiles(tokens, documents, width)
        for number in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            for at in range(files.positions[number], files.positions[number + 1], 500):
                rows = [files[i] for i in range(at, min(at + 500, files.positions[number + 1]))]
                columns = [
                    pa.array([None if doc_id == NO_ID else doc_id for doc_id, _, _ in rows], pa.int64()),
                    pa.array([start for _, start, _ in rows], pa.int64()),
                    pa.array([ids.astype("<u4").tobytes() for _, _, ids in rows], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    numbers = spark.range(0, len(documents), 1, max(1, len(documents)))
    return numbers.mapInArrow(read, "doc_id long, start long, ids binary")
