"""WARC archives of crawled pages, and capture histories merged from them.

Pages are written as WARC 1.1 records by Spark's text writer, with the blank
lines that end a record as line separator, so archives can lie in any store that
Spark writes to. A payload is stored once: further captures of it become
revisit records that refer to the first.

Reading turns every archive into a run of captures sorted by URL key and time.
Runs are dealt out by ranges of that order, and each range merges its share of
all runs with a loser tree, which yields the capture history of every URL in
global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.common import partitions_for, read_table, stored
from ledgerscope.session import scratch_path

END = "\r\n\r\n"
#: About how many bytes of pages go into one archive, which is read as a whole.
ARCHIVE_BYTES = 32 << 20
CAPTURES_PER_RANGE = 100_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURE = ("url_key string, captured_at string, url string, page_id bigint, record_type string, "
           "refers_to bigint, payload_bytes bigint, payload_digest string")
NUMBERS = {"page_id", "refers_to", "payload_bytes"}


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it. Five hex digits make four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, size), 16, 32), size * 4 // 5, "0")
             for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _lines(*lines: Column) -> Column:
    """Header lines, without those that are NULL, and the blank line after them."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END))


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as WARC records, in one string column ``value``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is the response and the others revisit it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    first = stored(pages.select("page_id", payload_digest(payload).alias("same"))
                   .groupBy("same").agg(F.min("page_id").alias("first")), "payloads")
    size = F.octet_length("payload")
    revisit = (size >= least_bytes) & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                  F.concat(F.lit("Content-Length: "), size))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string")))
    header = _lines(
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()),
                                                    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("first")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    return (pages.select("page_id", "url", "captured_at", payload.alias("payload"))
            .withColumn("digest", payload_digest(F.col("payload")))
            .join(first, F.col("digest") == F.col("same"))
            .withColumn("block", block).select(F.concat(header, F.col("block")).alias("value")))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) as gzipped WARC files into a new folder.

    ``captured_at`` is the time of a capture; without that column it is now. A
    NULL html is an empty payload, a NULL url an empty one; white space and
    control characters in a url are dropped. Rows that repeat the smallest
    page_id of a payload are responses too. An empty table gives no record.
    """
    if "captured_at" not in pages.columns:
        pages = pages.withColumn("captured_at", F.current_timestamp())
    total = pages.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    per_file = max(1, ARCHIVE_BYTES * total[0] // (total[1] or 1))
    (records(pages, least_bytes).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", min(per_file, 1_000_000)).text(path))


def parsed(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of every record of an archive."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))
        file.readline(), file.readline()


def url_key(url: str) -> str:
    """Sortable key of a URL: reversed host, then path and query, without scheme and fragment."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def capture(headers: dict[str, str], block: bytes) -> tuple:
    """One capture of an index, in the order of its columns."""
    http, _, payload = block.partition(b"\r\n\r\n")
    page, refers = (int(found[1]) if (found := re.search(r"page:(-?\d+)>", headers.get(name, ""))) else None
                    for name in ("warc-record-id", "warc-refers-to"))
    if headers["warc-type"] == "revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest != headers["warc-payload-digest"].removeprefix("sha1:"):
            raise ValueError(f"the payload of page {page} does not have the digest in its header")
    url = headers["warc-target-uri"]
    return url_key(url), headers["warc-date"], url, page, headers["warc-type"], refers, size, digest


def order(row: tuple) -> tuple:
    """Place of a capture in the histories."""
    return row[0], row[1], row[3] is not None, row[3] or 0


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each row."""
    runs = [iter(run) for run in runs]
    last = (1,)

    def head(k: int) -> tuple:
        row = next(runs[k], None) if k < len(runs) else None
        return (last, k, None) if row is None else ((0, order(row)), k, row)

    leaves = 1 << max(0, len(runs) - 1).bit_length()
    losers: list = [None] * leaves

    def play(node: int) -> tuple:
        if node >= leaves:
            return head(node - leaves)
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if left[:2] <= right[:2] else (right, left)
        return winner

    winner = play(1)
    while winner[2] is not None:
        yield winner[2]
        node, winner = (winner[1] + leaves) // 2, head(winner[1])
        while node:
            if losers[node][:2] < winner[:2]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if n in NUMBERS else pa.string()) for n, c in zip(names, columns)], names)


def capture_histories(spark: SparkSession, path: str) -> DataFrame:
    """Index of all archives in a folder, in global order of URL key and time.

    Partitions follow each other in that order. Captures of one URL at one time
    are ordered by page_id, which also splits a URL with very many captures.
    """
    names = [c.split()[0] for c in CAPTURE.split(", ")]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                with gzip.open(io.BytesIO(content)) as file:
                    rows = sorted((capture(*record) for record in parsed(file)), key=order)
                yield _batch([(name, *row) for row in rows], ["run", *names])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                pieces.setdefault(row[0], []).append(row[1:])
        rows = merged([sorted(run, key=order) for run in pieces.values()])
        while some := list(islice(rows, 10_000)):
            yield _batch(some, names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    found = stored(archives.mapInArrow(runs, "run string, " + CAPTURE), "capture-runs")
    ranges = partitions_for(found, CAPTURES_PER_RANGE)
    return found.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then index the archives."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return capture_histories(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
