"""The stages of the corpus pipeline, each on what its predecessor kept. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "tu") for b in ("ran", "sel", "dor", "vit") for c in ("a", "en", "is", "or")]


def test_each_stage_takes_out_its_own(spark, work):
    rng = random.Random(2)

    def prose(words=60):
        return " ".join(rng.choices(WORDS, k=words))

    clean = [prose() for _ in range(300)]
    toxic = [f"{prose(30)} you worthless rotten fool {prose(30)} rotten fool" for _ in range(40)]
    item = prose(30)
    password = "password: hunter2hunter2"
    special = {
        1000: clean[0],  # a copy
        1001: clean[1] + " ",  # equal but for white space
        1002: f"{prose()} {item} {prose()}",
        1003: f"{prose()} {password} {prose()}",
        1004: None,
        1005: "",
        1006: "word " * 30_000,
    }
    texts = dict(enumerate(clean + toxic)) | special
    rows = [(i, text, "en", "web", len(text or ""), 0.5) for i, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double"
    labels = [(i, 1, int(i >= 300)) for i in range(340)]
    spark.createDataFrame(rows, columns).write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")

    docs = spark.read.parquet(f"{work}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, work).write.parquet(f"{work}/stage-{number}")
        docs = spark.read.parquet(f"{work}/stage-{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
        kept.append({row["doc_id"]: row for row in docs.collect()})
    assert set(kept[0]) == set(texts) - set(range(300, 340))
    assert set(kept[1]) == set(kept[0]) - {1000, 1001, 1005}  # the empty text is a copy of the null one
    assert set(kept[2]) == set(kept[3]) == set(kept[1]) - {1002}
    changed = {i for i in kept[3] if kept[3][i]["text"] != texts[i]}
    assert {1003} <= changed <= {1003, 1004} and "hunter2" not in kept[3][1003]["text"]
    assert all(row["score"] == 0.5 and row["n_chars"] == len(row["text"] or "") for row in kept[3].values() if row["text"] is not None)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, work).collect()
    lengths = {}
    for piece in pieces:
        lengths[piece["doc_id"]] = lengths.get(piece["doc_id"], 0) + piece["length"]
    assert lengths == {piece["doc_id"]: piece["doc_tokens"] for piece in pieces} and set(lengths) == set(kept[3])


def test_stages_take_no_documents(spark, work):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    assert corpus_pipeline.run(spark, work).count() == 0
