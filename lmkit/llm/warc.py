"""Deduplicated WARC archives: write pages, resolve revisits, read back.

Only headers (digest, size, page id) are grouped to find the first page of
every payload. Pages then join these originals by digest: the original
becomes a ``response`` record, every other page a ``revisit`` that names it
and has no payload. Archives are gzip files of WARC/1.1 records.
"""

from __future__ import annotations

import gzip

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of base 32 as Spark's ``conv`` writes them, and as WARC digests do.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits make four of base 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    Of the pages with one payload of at least ``least_bytes`` bytes, that with
    the smallest ``page_id`` is the response and the others revisit it.
    Smaller payloads are all responses. A null ``html`` is empty. Rows that
    repeat the original's id are responses too; a null id never is an original
    unless no other page has its payload.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    pages = pages.withColumns({"payload_digest": sha1_base32(body), "payload_bytes": F.octet_length("html").cast("long")})
    originals = (
        pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("original"))
    )
    revisits = F.coalesce(F.col("page_id") != F.col("original"), F.col("original").isNotNull())
    return (
        pages.join(originals, "payload_digest", "left")
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisits, F.col("original")))
        .drop("original")
    )


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(resolved: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write the output of :func:`resolve_revisits` as ``.gz`` archives under ``path``.

    A record is a line of text whose end is the blank lines that close a WARC
    record, so Spark's text writer commits the files as it does any table.
    """
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    # White space and control characters would end a header line.
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "[\\x00-\\x20\\x7f]", "%20")
    uri = F.when(F.col("url").isNull(), uri).otherwise(uri)
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), _record_id(F.col("refers_to")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit("\r\n\r\n"), F.col("block"),
    )
    resolved.withColumn("block", block).select(header.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip"
    ).text(path)


def _page_of(record_id: str | None) -> int | None:
    value = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return None if value in ("", "none") else int(value)


def parse_records(data) -> dict:
    """Yield the records of an uncompressed WARC stream as rows of :data:`RECORDS`."""
    while line := data.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := data.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name] = value.strip()
        block = data.read(int(fields["Content-Length"]))
        if data.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut off")
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(head.rpartition(b"Content-Length: ")[2])
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
        yield {
            "page_id": _page_of(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": _page_of(fields.get("WARC-Refers-To")),
            "payload_digest": digest,
            "payload_bytes": size,
            "payload": None if revisit else payload,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path`` (columns: :data:`RECORDS`).

    Responses are checked against their digest. Without ``payloads`` that
    column stays null. An archive is read as one row, so keep archives to some
    hundred MB; a batch of records is handed on every 16 MB.
    """

    def read(batches):
        types = pa.schema(
            [(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in RECORDS.split(", "))]
        )
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(pa.BufferReader(content.as_buffer())) as data:
                    for row in parse_records(data):
                        size += len(row["payload"] or b"") + 500
                        rows.append(row if payloads else row | {"payload": None})
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, RECORDS)
