"""Web captures written to WARC archives, read back, and merged into one index.

Equal payloads are stored once: the record with the smallest page_id is the
response, the others revisit it and keep only their headers. Each archive gives
a run of captures sorted by URL key and time; runs are merged, range by range
of keys, into an index that lists every URL's captures in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.llm.storage import stored
from sparkcluster.session import fresh_dir
from sparkcluster.sources.tables import read_table

CRLF = "\r\n"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
RECORDS_A_FILE = 2000
CAPTURE = (
    "page_id long, url string, url_key string, captured_at string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: five hex digits make four letters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + at, 5), 16, 32), 4, "0") for at in range(0, 40, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(record): one WARC record per row of ``pages`` (page_id, url, html).

    A null html is an empty payload, a null url an empty target. Payloads of
    at least ``least_bytes`` that occur under several page ids are revisits of
    the smallest id. ``captured_at``, where present, is the capture's time.
    """
    when = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns else F.lit(None)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A").alias("url"),
        F.coalesce(when, F.lit(UNKNOWN_TIME)).alias("captured_at"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).withColumns({"size": F.octet_length("payload"), "digest": sha1_base32(F.col("payload").cast("binary"))})
    # few payloads occur twice: only their ids are joined, and the pages need not move for it
    first = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    marked = rows.join(first.where("n > 1").select("digest", "first"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat_ws(CRLF, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.format_string("Content-Length: %d", "size"), F.lit(CRLF))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), page, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Date: "), "captured_at"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(CRLF),
    )
    return marked.select(F.concat(head, http, F.when(again, "").otherwise(F.col("payload"))).alias("record"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` as compressed WARC files into the new folder ``path``."""
    writer = records(pages, least_bytes).write.option("lineSep", CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_A_FILE).text(path)


def url_key(url: str) -> str:
    """A URL's sort key: its host from the top domain down, then path and query."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def parse_archive(data: bytes) -> Iterator[dict]:
    """The captures of a WARC file, payload size and digest taken from the payload where there is one."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split(CRLF)[1:])
        start, size = end + 4, int(head["Content-Length"])
        at = start + size + 4
        if head["WARC-Type"] not in ("response", "revisit"):
            continue
        http_end = data.index(b"\r\n\r\n", start)
        length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", data[start:http_end])[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response":
            payload = memoryview(data)[http_end + 4 : start + size]
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if (len(payload), found) != (length, digest):
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        page, first = (re.search(r"(-?\d+)>", head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield {
            "page_id": int(page[1]) if page else None,
            "url": head["WARC-Target-URI"],
            "url_key": url_key(head["WARC-Target-URI"]),
            "captured_at": head["WARC-Date"],
            "payload_bytes": length,
            "payload_digest": digest,
            "record_type": head["WARC-Type"],
            "refers_to": int(first[1]) if first else None,
        }


def capture_order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["page_id"] is not None, capture["page_id"] or 0


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives in ``path``; ``run`` and ``place`` give each archive's own order."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    schema = f"run string, place long, {CAPTURE}"
    names = [c.split()[0] for c in schema.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                run = sorted(parse_archive(content.as_py()), key=capture_order)
                rows = [{"run": name.as_py(), "place": i} | c for i, c in enumerate(run)]
                kinds = [pa.int64() if f" {kind}" == " long" else pa.string() for kind in (c.split()[1] for c in schema.split(", "))]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds, strict=True))))

    return files.mapInArrow(parsed, schema)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[list[dict]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node : 2 * node + 2]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        if self.at[a] == len(self.runs[a]):
            return False
        return self.at[b] == len(self.runs[b]) or capture_order(self.runs[a][self.at[a]]) <= capture_order(self.runs[b][self.at[b]])

    def __iter__(self) -> Iterator[dict]:
        while self.runs and self.at[self.winner] < len(self.runs[self.winner]):
            best = self.winner
            yield self.runs[best][self.at[best]]
            self.at[best] += 1
            node = (best + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], best):
                    best, self.losers[node] = self.losers[node], best
                node //= 2
            self.winner = best


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page, partition by partition.

    Ranges are cut between any two captures, so the history of a URL with very
    many of them is spread over several tasks.
    """
    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("run", "place")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[dict]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                parts.setdefault(row["run"], []).append(row)
        if schema:
            schema = pa.schema([f for f in schema if f.name not in ("run", "place")])
            order = list(LoserTree(list(parts.values())))
            for at in range(0, len(order), 10_000):
                yield pa.RecordBatch.from_pylist([{n: r[n] for n in schema.names} for r in order[at : at + 10_000]], schema)

    return ranges.mapInArrow(merged, CAPTURE)


def page_archive_index(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every row of ``pages``, and list the captures that the archives hold."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, tables, "pages", "page_id", "url", "html"), path)
    index = merge_runs(stored(read_runs(spark, path), "capture_runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
