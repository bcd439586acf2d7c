"""Secrets in texts: three fixed patterns, and strings that look random rather than written.

The patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. Everything else that could be a key is judged by two
Markov models over characters: one of random strings, one of ordinary
identifiers. A string whose log-likelihood ratio between them is high enough is
reported as ``random``. Both models are trained from labelled samples: by default
random strings drawn from the alphabets that keys are written in, and the
identifiers of a sample of the texts.

All work is done by built-in functions, in one pass over the texts. A pattern cuts a
text into matches and gaps, whose lengths add up to positions, so that the work
grows with a text's length and not with its square.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import materialize, new_run_folder

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_NAMED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
LEAST_ASSIGNED = 6
ASSIGN = f"{_NAMED}({_VALUE}+)"
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: All that the patterns cover. The end of a hexadecimal string or access key can be the start of an assignment.
COVERED = (
    f"(?:{HEX}|[0-9a-f]{{23}}(?=a)|AKIA[A-Z0-9]{{8,}})?{_NAMED}{_VALUE}{{{LEAST_ASSIGNED},}}|{ACCESS}|{HEX}"
)
#: What could be a key or an identifier.
LEAST_TOKEN = 12
TOKEN = f"[A-Za-z0-9+/_=-]{{{LEAST_TOKEN},}}"

#: The alphabets in which keys are written.
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (
    _UPPER + _UPPER.lower() + _DIGITS,
    _UPPER + _UPPER.lower() + _DIGITS + "+/",
    _UPPER + _UPPER.lower() + _DIGITS + "-_",
    _UPPER + _DIGITS,
    _UPPER.lower() + _DIGITS,
    _DIGITS + "ABCDEF",
)

#: Character codes of a token's characters, with "^" for its start, lie in this range.
_FIRST, _SPAN = ord("+"), ord("z") - ord("+") + 1


def _running_sums(numbers: Column, block: int = 400) -> Column:
    """The sums of an array's first, first two, ... numbers.

    Spark copies an array to append to it. Sums are therefore built in blocks, and
    then moved by the sums of the blocks before.
    """

    def append(sums: Column, number: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + number))

    firsts = F.sequence(F.lit(1), F.size(numbers), F.lit(block))
    totals = F.transform(firsts, lambda first: F.aggregate(F.slice(numbers, first, block), F.lit(0), lambda total, x: total + x))
    before = F.aggregate(totals, F.array(F.lit(0)), append)
    sums = F.zip_with(
        firsts,
        F.slice(before, 1, F.size(firsts)),
        lambda first, start: F.slice(F.aggregate(F.slice(numbers, first, block), F.array(start), append), 2, block),
    )
    return F.when(F.size(numbers) > 0, F.flatten(sums)).otherwise(F.array().cast("array<int>"))


def _with_spans(rows: DataFrame, name: str, pattern: str, kind: int, text: str = "text") -> DataFrame:
    """Add a column of the spans that a pattern matches in a text, in order."""
    matches, widths = F.col("_matches"), F.col("_widths")
    rows = rows.withColumn("_matches", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    gaps = F.split(text, pattern, -1)
    found = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, value: F.length(gap) + F.length(value))
    rows = rows.withColumn("_widths", F.when(F.size(matches) > 0, found).otherwise(F.array().cast("array<int>")))

    def span(end: Column, value: Column) -> Column:
        return F.struct((end - F.length(value)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))

    return rows.withColumn(name, F.zip_with(_running_sums(widths), matches, span)).drop("_matches", "_widths")


def _blanked(text: Column) -> Column:
    """The text with spaces in place of all that the patterns cover."""
    covered = F.regexp_extract_all(text, F.lit(COVERED), F.lit(0))
    gaps = F.split(text, COVERED, -1)
    spaces = F.transform(covered, lambda value: F.repeat(F.lit(" "), F.length(value)))
    parts = F.zip_with(gaps, spaces, lambda gap, space: F.concat(gap, F.coalesce(space, F.lit(""))))
    return F.when(text.rlike(COVERED), F.array_join(parts, "")).otherwise(text)


def _codes(value: Column) -> Column:
    """A token's characters as numbers from 0, after one for the start."""
    return F.transform(F.split(F.concat(F.lit("^"), value), ""), lambda char: F.ascii(char) - _FIRST)


def train(samples: DataFrame, smoothing: float = 0.5, weight: float = 10.0) -> list[float]:
    """Log-likelihood ratios of each character after each other, from ``samples`` (value, secret).

    ``value`` holds characters of ``TOKEN`` only; ``secret`` says whether it is a
    random string. The counts of all samples are summed up by Spark; what comes
    back has one number for each pair of characters. Without samples all ratios
    are 0.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("codes") - 1), lambda i: F.get("codes", i - 1) * _SPAN + F.get("codes", i)
    )
    rows = (
        samples.filter("secret is not null and length(value) > 0")
        .select("secret", _codes(F.col("value")).alias("codes"))
        .select("secret", F.explode(pairs).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("written"))
        .collect()
    )
    logs = []
    for kind in ("random", "written"):
        counts = [[0] * _SPAN for _ in range(_SPAN)]
        for row in rows:
            counts[row["pair"] // _SPAN][row["pair"] % _SPAN] = row[kind]
        single = [sum(column) + smoothing for column in zip(*counts)]
        share = [n / sum(single) for n in single]
        # what a character follows is drawn towards how often it occurs at all
        logs.append(
            [math.log((n + weight * share[i]) / (sum(own) + weight)) for own in counts for i, n in enumerate(own)]
        )
    return [random - written for random, written in zip(*logs)]


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier a token is as a random string than as an identifier, as a logarithm."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")
    start = F.struct(F.lit(ord("^") - _FIRST).alias("before"), F.lit(0.0).alias("total"))

    def add(state: Column, char: Column) -> Column:
        code = F.ascii(char) - _FIRST
        return F.struct(code.alias("before"), (state["total"] + F.get(table, state["before"] * _SPAN + code)).alias("total"))

    return F.aggregate(F.split(value, ""), start, add, lambda state: state["total"])


def random_strings(spark: SparkSession, number: int = 6_000) -> DataFrame:
    """(value, secret) samples of random strings of 16 to 64 characters, in equal parts from all ``ALPHABETS``."""
    alphabet = F.get(F.array(*map(F.lit, ALPHABETS)), (F.col("id") % len(ALPHABETS)).cast("int"))
    place = lambda i: F.pmod(F.xxhash64("id", i), F.length(alphabet)).cast("int") + 1
    size = (F.pmod(F.xxhash64("id"), F.lit(49)) + 16).cast("int")
    value = F.array_join(F.transform(F.sequence(F.lit(1), size), lambda i: F.substring(alphabet, place(i), F.lit(1))), "")
    return spark.range(number).select(value.alias("value"), F.lit(True).alias("secret"))


def default_samples(docs: DataFrame, sample_rows: int = 20_000, text_column: str = "text") -> DataFrame:
    """Random strings, and as ordinary identifiers the tokens of some ``sample_rows`` texts outside the patterns."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    texts = docs.select(_blanked(F.col(text_column).cast("string")).alias("text")).sample(share, seed=5)
    written = texts.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("value"))
    return random_strings(docs.sparkSession).union(written.select("value", F.lit(False)))


def scan_secrets(
    docs: DataFrame,
    samples: DataFrame | None = None,
    least_ratio: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find secrets in every text.

    Returns (doc_id, spans), spans being an array of (start, kind, end, value)
    sorted by start, then kind: a position in ``KINDS``. Positions count code
    points; ends are exclusive. Spans of kind ``random`` never overlap the others.

    ``samples`` (value, secret) trains the character models, by default those of
    ``default_samples``.

    Null and empty texts have no spans. Repeated rows and rows with a null id
    each get their row. An empty table gives no rows. Other columns are ignored.
    """
    ratios = train(samples if samples is not None else default_samples(docs, text_column=text_column))
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    for name, pattern, kind in (("assign", ASSIGN, 0), ("access", ACCESS, 1), ("hex", HEX, 2)):
        rows = _with_spans(rows, name, pattern, kind)
    rows = _with_spans(rows.withColumn("rest", _blanked(F.col("text"))), "token", TOKEN, 3, "rest")
    assigned = F.filter("assign", lambda span: F.length(F.regexp_extract(span["value"], ASSIGN, 2)) >= LEAST_ASSIGNED)
    random = F.filter("token", lambda token: likelihood_ratio(token["value"], ratios) >= least_ratio)
    found = rows.select("doc_id", F.array_sort(F.concat(assigned, "access", "hex", random)).alias("spans"))
    # written down, as Spark would scan the texts again for every filter on the spans
    return materialize(found, f"{new_run_folder(docs.sparkSession, 'secrets')}/spans")


def redact_secrets(docs: DataFrame, least_ratio: float = 10.0, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs``, with every secret in the texts replaced by ``mask``.

    Finds what ``scan_secrets`` finds. Null texts stay null.
    """
    ratios = train(default_samples(docs, text_column=text_column))
    text = F.regexp_replace(F.col(text_column).cast("string"), COVERED, mask)
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    shown = F.transform(tokens, lambda token: F.when(likelihood_ratio(token, ratios) >= least_ratio, F.lit(mask)).otherwise(token))
    parts = F.zip_with(F.split(text, TOKEN, -1), shown, lambda gap, token: F.concat(gap, F.coalesce(token, F.lit(""))))
    return docs.withColumn(text_column, F.array_join(parts, "")).select(docs.columns)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
