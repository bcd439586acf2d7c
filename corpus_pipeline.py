"""Preparing a text corpus for training, one written stage after another.

Toxic documents go, one of each group of near duplicates stays, documents with
benchmark passages go, secrets are replaced, and the rest is packed. Rows that
repeat an id stay or go together; rows without an id pass the stages that
compare documents. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontaminate, packing, queries, secret_scan, simhash, toxicity
from orderlake.sources.tables import materialize, new_run_folder, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the model learns from the labelled ones."""
    unused = max(docs.columns, key=len) + "_score"
    scores = toxicity.score_rows(docs, queries.toxicity_model(spark, root, docs), score_column=unused)
    return scores.filter(F.col(unused) < queries.TOXIC_FROM).drop(unused)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, and all others."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    dropped = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontaminate.benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced and the number of characters counted anew."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of power-of-two length."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's result.

    Each stage's result is written to shared storage and read back, so that a
    lost executor repeats one stage at most.
    """
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, root), f"{folder}/{number}")
    return docs
