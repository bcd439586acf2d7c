"""The operators applied to a data folder: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    chat,
    decontaminate,
    licenses,
    neighbours,
    packing,
    phrases,
    repeats,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    warc,
)
from orderlake.sources.tables import materialize, new_run_folder, read_table

TOXIC_FROM = 0.3


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; by default the byte-level BPE one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file(), 1024, end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its group at four differing bits or fewer."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_distance=4)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, picked by their id, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    # training reads its sample several times; the documents are read for it once
    sample = materialize(toxicity.labelled_sample(docs, labels), f"{new_run_folder(spark, 'toxicity')}/sample")
    return toxicity.train(sample)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score and verdict, and whether its label was held out from training."""
    docs = read_table(spark, root, "documents")
    scores = toxicity.score_documents(docs, toxicity_model(spark, root, docs))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each document's secrets: counts by pattern, a checksum of the patterns' spans, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda span: span["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document's notices name."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered for each of its speakers as the assistant."""
    return chat.speaker_views(read_table(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every 20th vector the 20 others with the largest inner product."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.largest_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC records and read back in the order of their URLs' histories.

    The pages carry no time of capture, so their ids stand in for the order in
    which they were crawled, one a second.
    """
    crawled = F.timestamp_seconds(F.pmod("page_id", F.lit(10**9)))
    captures = warc.archive_pages(read_table(spark, root, "pages"), new_run_folder(spark, "archives"), crawled)
    return captures.select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items found in each."""
    return decontaminate.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats in strings of 400 bytes, and a checksum of the rest."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as flat token files and read back, with a checksum of each one's ids."""
    folder = new_run_folder(spark, "token-files")
    token_files.write_tokens(read_table(spark, root, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = token_files.read_tokens(spark, folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together most strongly."""
    return phrases.collocations(read_table(spark, root, "documents"))
