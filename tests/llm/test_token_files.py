"""Token files: a round trip and equal ids, on small made-up texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import token_files

TEXTS = [
    "Hello, WORLD  it's 12 o'clock", "", None, " ", "a\n\nb\tc d\x1ce ́x é Å İSTANBUL ΣΟΣ end",
    "<|endoftext|> x<|startoftext|>y <| endoftext|>", "日本語 text \U0001f600‍\U0001f680 ﷺ", "'s 't ''ve don't", "x" * 70_000, "word " * 30_000, "\x00 \x01",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_all_documents_in_order(spark, work, vocabulary):
    rows = [(i * 7 % 11 - 3, text, 1) for i, text in enumerate(TEXTS)] + [(None, "no id", 2)] + [(5, f"again {i}", 3) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    library = Tokenizer.from_file(vocabulary)
    for width, end_id in ((2, 1), (4, 49407)):
        path = f"{work}-{width}"
        token_files.write_tokens(docs, path, vocabulary, end_id, width)
        found = sorted(token_files.read_tokens(spark, path, width).collect(), key=lambda row: row["start"])
        ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in found]
        assert [row["start"] for row in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
        assert [row["doc_id"] for row in found] == sorted((row[0] for row in rows), key=lambda x: (x is not None, x))
        expected = [(doc_id, [*library.encode(text or "", add_special_tokens=False).ids, end_id]) for doc_id, text, _ in rows]
        assert sorted(zip((str(row["doc_id"]) for row in found), ids)) == sorted((str(doc_id), own) for doc_id, own in expected)
        files = token_files.list_files(spark, f"{path}/tokens")
        assert sum(size for _, size in files) == width * sum(map(len, ids))


def test_files_of_no_documents(spark, work, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, work, vocabulary)
    assert token_files.read_tokens(spark, work).count() == 0


def test_ids_equal_those_of_the_library(vocabulary):
    encode, library = token_files.load_word_encoder(vocabulary), Tokenizer.from_file(vocabulary)
    characters = [f"a{chr(i)}b {chr(i)}{chr(i)}'s 1{chr(i)}" for i in range(0x2100) if not 0xD800 <= i < 0xE000]
    joined = ["".join(map(chr, range(i, i + 64))) for i in range(0, 0x2100, 64)]
    for text in [*(text or "" for text in TEXTS), *characters, *joined, "it'so ''s ,'s I'LL 3'd x'", "a b" * 100_000, " " * 1_100_000]:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
