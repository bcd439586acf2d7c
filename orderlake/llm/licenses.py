"""License notices in texts: MinHash over overlapping windows finds them, exact containment confirms them.

A template and a text are compared by their shingles of five words. Shingles
that stand in no template are dropped first, by a bitmap of fixed size, so that
windows hold little but what they share with templates. For every template
length class the text is cut into windows twice as long as the longest template
of the class, each overlapping the next by half: any notice lies whole in one of
them. ``BANDS`` MinHash values of a window, each a band of its own, are looked up
among those of the templates; a window that shares a fifth of its remaining
shingles with a template meets it with a probability over 99%. Then the share of
the template's shingles that stand in the window is counted exactly.

All work is done by built-in functions. Texts stay where they are: only shingles
that occur in templates are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.license_notices import NOTICES, Notice

SHINGLE_WORDS = 5
BANDS = 24
#: Bits of the bitmap of template shingles.
BITMAP = 1 << 20


def notice_templates(spark: SparkSession, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(license, text, telling) of the built-in notices."""
    rows = F.array(*(F.struct(*(F.lit(value).cast("string").alias(name) for name, value in x._asdict().items())) for x in notices))
    return spark.range(1).select(F.inline(rows))


def _shingles(table: DataFrame, keep: list[str]) -> DataFrame:
    """One row per shingle position of ``text``: the kept columns, ``at`` and the array of ``words``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return (
        table.select(*keep, words.alias("words"))
        .filter(F.size("words") >= SHINGLE_WORDS)
        .select(*keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at"))
    )


def _words_at() -> list[Column]:
    return [F.get("words", F.col("at") + i) for i in range(SHINGLE_WORDS)]


def _slots(shingle_hash: Column) -> list[Column]:
    """The two bits that stand for a shingle in the bitmap."""
    return [F.pmod(bits, F.lit(BITMAP)) for bits in (shingle_hash, F.shiftright(shingle_hash, 32))]


def _band_keys() -> Column:
    """The window's MinHash under each hash function, as (band, key) rows after a grouping."""
    return F.array(*(F.struct(F.lit(i).alias("band"), F.min(F.xxhash64("shingle", F.lit(i))).alias("key")) for i in range(BANDS)))


def _follow_each_other(phrase: Column, held: Column) -> Column:
    """Whether a phrase's shingles stand one after the other among those of a text; both are arrays of (shingle, at)."""

    def begins(x: Column) -> Column:
        return (x["shingle"] == phrase[0]["shingle"]) & F.forall(
            phrase, lambda y: F.array_contains(held, F.struct(y["shingle"].alias("shingle"), (x["at"] + y["at"]).alias("at")))
        )

    return F.exists(held, begins)


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licenses named in each text.

    ``templates`` (license, text) defaults to the notices of common licenses; a
    license may have several. A column ``telling`` may name a phrase of a template,
    of five words or more, that must stand in the text word for word, such as the
    license's name and version. Returns one row per document and license found: ``doc_id``,
    ``license``, ``containment`` (the largest share of a template's shingles in one
    window, at least ``containment``) and ``first_word`` (where the first of them
    starts, in words from 0). Words are runs of letters and digits in any case.

    Licenses share much of their wording. Where several templates match the same
    words, the one with the most shingles there is reported, and another one only
    if it also matches words that no better template does.

    Texts and templates that are null or shorter than five words match nothing.
    Repeated documents count once; rows with a null id are left out. An empty
    table gives no rows. Other columns are ignored.
    """
    if templates is None:
        templates = notice_templates(docs.sparkSession)
    if "telling" not in templates.columns:
        templates = templates.withColumn("telling", F.lit(None).cast("string"))
    numbered = templates.select("license", F.xxhash64("license", "text", "telling").alias("template"), "text", "telling").distinct()
    phrases = _shingles(numbered.select("template", F.col("telling").alias("text")), ["template"])
    telling = phrases.groupBy("template").agg(F.sort_array(F.collect_list(F.struct("at", F.concat_ws(" ", *_words_at()).alias("shingle")))).alias("telling"))
    known = (
        _shingles(numbered, ["license", "template"])
        .select("license", "template", F.concat_ws(" ", *_words_at()).alias("shingle"), F.xxhash64(*_words_at()).alias("hash"))
        .distinct()
    )
    # at most one number for each 64 bits of the bitmap
    slots = known.select(F.explode(F.array(*_slots(F.col("hash")))).alias("slot"))
    filled = slots.groupBy(F.expr("slot div 64").alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    bitmap = dict(filled.select("place", "bits").collect())
    table = F.split(F.lit(" ".join(str(bitmap.get(i, 0)) for i in range(BITMAP // 64))), " ").cast("array<long>")

    # the number of shingles rounded up to a power of two; windows are twice that
    by_template = known.groupBy("license", "template").agg(
        F.collect_set("shingle").alias("shingles"), _band_keys().alias("bands")
    )
    step = F.call_function("shiftleft", F.lit(1), F.ceil(F.log2(F.size("shingles"))).cast("int"))
    by_template = by_template.withColumn("step", step).join(telling, "template", "left")
    steps = sorted(row["step"] for row in by_template.select("step").distinct().collect())
    if not steps:
        return docs.select(F.col(id_column).cast("long").alias("doc_id")).limit(0).select(
            "doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")
        )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    shared = (
        _shingles(texts.filter("doc_id is not null"), ["doc_id"])
        .withColumn("hash", F.xxhash64(*_words_at()))
        .filter(reduce(and_, (F.getbit(F.get(table, (slot / 64).cast("int")), (slot % 64).cast("int")) == 1 for slot in _slots(F.col("hash")))))
        .select("doc_id", "at", F.concat_ws(" ", *_words_at()).alias("shingle"))
    )
    # a shingle lies in two windows of every class: the one its step opens, and the one before
    windows = F.array(
        *(F.struct(F.lit(s).alias("step"), (F.expr(f"at div {s}") - back).alias("window")) for s in steps for back in (0, 1))
    )
    grouped = (
        shared.select("doc_id", "at", "shingle", F.inline(windows))
        .groupBy("doc_id", "step", "window")
        .agg(F.collect_set(F.struct("shingle", "at")).alias("held"), _band_keys().alias("bands"))
    )
    common = F.filter("held", lambda x: F.array_contains("shingles", x["shingle"]))
    met = (
        grouped.select("doc_id", "step", "window", "held", F.inline("bands"))
        .join(by_template.select("license", "template", "shingles", "telling", "step", F.inline("bands")), ["step", "band", "key"])
        .select("doc_id", "license", "template", "window", "telling", F.size("shingles").alias("all"), common.alias("common"))
        .withColumn("found", F.array_distinct("common.shingle"))
        .filter(F.size("found") >= F.col("all") * containment)
        .filter(F.col("telling").isNull() | _follow_each_other(F.col("telling"), F.col("common")))
        .withColumn("containment", F.size("found") / F.col("all"))
        .withColumn("match", F.struct(F.size("found").alias("size"), "containment", "license", "template", "window"))
    )
    # every shingle of a text belongs to the best match that holds it; a match without any is dropped
    places = met.select("doc_id", "match", F.array_min("common.at").alias("first_word"), F.explode("common.at").alias("at"))
    best = places.groupBy("doc_id", "at").agg(F.max(F.struct("match", "first_word")).alias("best"))
    return best.groupBy("doc_id", F.col("best.match.license").alias("license")).agg(
        F.max("best.match.containment").alias("containment"), F.min("best.first_word").alias("first_word")
    )
