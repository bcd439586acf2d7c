"""Web captures written as WARC archives, read back, and merged into capture histories.

Archives are WARC 1.1 files of some ``ARCHIVE_BYTES``, in which every record is
gzipped by itself, so that a reader can start at any record's offset. A payload that another capture already holds becomes a revisit
record that refers to it. Reading an archive gives its captures in order of URL
key and time: a run. The runs are merged as an external sort merges them: the
keys are divided into ranges, and each range merges its slices of all runs with
a loser tree, so that the rows of the result, partition after partition, are the
histories of all URLs in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import materialize

#: An archive is closed once it holds so many compressed bytes.
ARCHIVE_BYTES = 32 * 2**20
RANGE_ROWS = 100_000
END = "\r\n"
CAPTURES = (
    "run string, place long, url_key string, captured string, capture_id long, url string, record_type string, "
    "refers_to long, payload_digest string, payload_bytes long, offset long"
)


def payload_digest(payload: Column) -> Column:
    """The payload's SHA-1 in base 32, from its 40 hexadecimal digits in groups of five."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(lines: list[tuple[str, Column]]) -> Column:
    """``Name: value`` lines; a line whose value is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in lines))


def write_archives(
    pages: DataFrame,
    path: str,
    captured: Column,
    least_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per page to ``path``, a new folder.

    ``captured`` is the time of the capture. Of pages with equal payloads of
    ``least_revisit_bytes`` or more, the one with the smallest id is written as
    response, the others as revisits of it; all others are responses.

    A null payload is empty, a null URL gives a record without one, a null time
    the start of 1970. Rows with a null id are left out; repeated rows are
    written once each. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.regexp_replace(url_column, r"\s", "%20").alias("url"),
        F.coalesce(html_column, F.lit("")).alias("payload"),
        F.coalesce(captured, F.timestamp_seconds(F.lit(0))).alias("captured"),
    ).filter("id is not null")
    rows = rows.withColumns({"digest": payload_digest(F.col("payload")), "bytes": F.octet_length("payload")})
    repeated = (
        rows.filter(F.col("bytes") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "first_id")
    )
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("first_id") < F.col("id")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}"),
        _headers([("Content-Length", F.col("bytes").cast("string"))]),
        F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def record_id(number: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(number).cast("string"), F.lit(">"))

    header = _headers(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", record_id("id")),
            ("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", F.when(revisit, record_id("first_id"))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", F.octet_length("block").cast("string")),
        ]
    )
    record = F.concat(F.lit(f"WARC/1.1{END}"), header, F.lit(END), "block", F.lit(END * 2))
    records = rows.withColumn("block", block).select(record.cast("binary").alias("record"))
    # the text writer puts its separator, a zero, after each row; it stands for the last byte of the record's member
    members = records.mapInArrow(_compress, "archive int, value binary").withColumn("value", F.col("value").cast("string"))
    members.write.partitionBy("archive").option("encoding", "ISO-8859-1").option("lineSep", "\0").text(path)


def gzip_member(record: bytes) -> bytes:
    """The record gzipped, with a zero as last byte.

    A gzip member ends with its content's size, whose highest byte is zero below
    16 MB. The line ends that close a larger record are a member of their own.
    """
    if len(record) < 2**24:
        return gzip.compress(record, 6, mtime=0)
    return gzip.compress(record[:-4], 6, mtime=0) + gzip.compress(record[-4:], 6, mtime=0)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(archive, value): each record's member without its last byte, and the number of its archive in this task."""
    written = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 100):  # bounds what is held beside the batch
            archives, members = [], []
            for record in batch.column(0).slice(at, 100):
                members.append(gzip_member(record.as_py())[:-1])
                archives.append(written // ARCHIVE_BYTES)
                written += len(members[-1]) + 1
            yield pa.RecordBatch.from_arrays([pa.array(archives, pa.int32()), pa.array(members, pa.binary())], names=["archive", "value"])


def url_key(url: str | None) -> str:
    """The URL as indexes sort it: the host's parts from last to first, then path and query in lower case."""
    try:
        parts = urlsplit((url or "").lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # a malformed host
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' if parts.query else ''}{parts.query}"


def members_of(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each member of a gzip file, one at a time."""
    view, at = memoryview(archive), 0
    while at < len(archive):
        start, content, member = at, [], zlib.decompressobj(wbits=31)
        while not member.eof:
            if at >= len(archive):
                raise EOFError("the archive ends within a record")
            content.append(member.decompress(view[at : at + 2**14]))
            at += 2**14
        at = min(at, len(archive)) - len(member.unused_data)
        yield start, b"".join(content)


def records_of(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of each record of an archive whose records are gzipped one by one."""
    members = members_of(archive)
    for offset, record in members:
        body = record.index(b"\r\n\r\n") + 4
        headers = dict(line.split(": ", 1) for line in record[: body - 4].decode().split(END)[1:])
        end = body + int(headers["Content-Length"])
        if len(record) == end:  # a large record's closing line ends
            next(members)
        yield offset, headers, record[body:end]


def _capture(offset: int, headers: dict[str, str], block: bytes) -> dict:
    """One index entry; a response's digest and size come from its payload, a revisit's from its headers."""
    head, payload = block.split(b"\r\n\r\n", 1)
    revisit = headers["WARC-Type"] == "revisit"
    url = headers.get("WARC-Target-URI")
    return {
        "url_key": url_key(url),
        "captured": headers["WARC-Date"],
        "capture_id": int(headers["WARC-Record-ID"].rpartition(":")[2][:-1]),
        "url": url,
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["WARC-Refers-To"].rpartition(":")[2][:-1]) if revisit else None,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "offset": offset,
    }


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of every archive under ``path``, each archive a run sorted by URL key, time and id."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                found = [_capture(*record) for record in records_of(content.as_py())]
                found.sort(key=lambda x: (x["url_key"], x["captured"], x["capture_id"]))
                rows = [{"run": name.as_py(), "place": place} | x for place, x in enumerate(found)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in CAPTURES.split(", "))])
    return files.mapInArrow(read, CAPTURES)


def merge_order(keys: list[tuple], starts: list[int]) -> list[int]:
    """Merge sorted runs that lie one after another in ``keys``; returns the places in merged order.

    A loser tree holds in every inner node the run that lost there, so that each
    step replays one path from leaf to root. Equal keys come out in the order of
    their runs.
    """
    runs = len(starts)
    ends = [*starts[1:], len(keys)]
    at = list(starts)

    def beats(a: int, b: int) -> bool:
        """An empty run loses against any other."""
        if at[a] == ends[a] or at[b] == ends[b]:
            return at[b] == ends[b]
        return (keys[at[a]], a) < (keys[at[b]], b)

    winners = [0] * runs + list(range(runs))
    losers = [0] * runs
    for node in range(runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if runs > 1 else 0
    order = []
    for _ in keys:
        order.append(at[best])
        at[best] += 1
        node = (best + runs) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
    return order


def capture_histories(runs: DataFrame) -> DataFrame:
    """Merge runs of captures into one order by URL key, time and id over all partitions.

    ``runs`` should be stored, as it is read twice. A URL with very many
    captures is spread over several ranges, cut by time.
    """
    ranges = max(1, math.ceil(runs.count() / RANGE_ROWS))
    # a shuffle delivers the rows of a run in any order; their places put them back
    sliced = runs.repartitionByRange(ranges, "url_key", "captured", "capture_id").sortWithinPartitions("run", "place")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        names = table["run"].combine_chunks().dictionary_encode().indices.to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(names)) + 1).tolist()]
        keys = list(zip(*(table[name].to_pylist() for name in ("url_key", "captured", "capture_id"))))
        yield from table.take(pa.array(merge_order(keys, starts))).combine_chunks().to_batches(10_000)

    return sliced.mapInArrow(merge, runs.schema).drop("place")


def archive_pages(pages: DataFrame, path: str, captured: Column, least_revisit_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives under ``path`` and return their histories as read back.

    See ``write_archives`` for odd rows. An empty table gives no captures.
    """
    write_archives(pages, f"{path}/archives", captured, least_revisit_bytes)
    return capture_histories(materialize(capture_runs(pages.sparkSession, f"{path}/archives"), f"{path}/index"))
