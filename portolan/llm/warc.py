"""WARC archives of crawled pages: write them, read them back, one row per capture.

Each capture is three records: the request, the response (or a revisit of an
earlier response with the same payload) and metadata.  Request and metadata
name their response in ``WARC-Concurrent-To``; the reader joins the three by
that identifier.
"""

from __future__ import annotations

import gzip
import io
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.columns import let
from portolan.session import run_dir

_RECORD = ("type string, id string, concurrent_to string, uri string, refers_to string, digest string,"
           " headers string, payload binary, payload_bytes long")
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: five hex digits are 20 bits, so four base32 digits."""
    quads = let(F.sha1(payload), lambda digest: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(
        F.conv(F.substring(digest, i * 5 + 1, F.lit(5)), 16, 32), 4, "0")), ""))
    return F.translate(quads, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """Text of one record; fields whose value is null are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), block)


def _name(kind: str) -> Column:
    """Identifier of the capture's record of one kind, the same on every attempt of a task."""
    h = F.md5(F.concat_ws("\x00", F.lit(kind), F.col("page_id").cast("string"), "uri", "digest"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z",
                   captures_per_file: int = 5000) -> None:
    """Write ``pages`` (page_id, url, html; more columns are ignored) as gzipped WARC files.

    Of pages with equal html of at least ``min_revisit_bytes`` bytes, the one
    with the largest page_id is the response and the others revisit it.  Null
    html is an empty payload, and a null page_id never becomes the target of
    a revisit unless the whole group lacks ids.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "%0D%0A").alias("uri"), body.alias("html"),
                        base32_sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"))
    latest = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max(F.struct("page_id", "uri")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(latest, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first.page_id").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END * 2))
    day, own = ("WARC-Date", F.lit(date)), _name("response")
    uri = ("WARC-Target-URI", F.col("uri"))
    together = ("WARC-Concurrent-To", own)
    target = F.when(again, F.col("first.page_id").cast("string"))
    response = _record(F.when(again, "revisit").otherwise("response"), [
        day, ("WARC-Record-ID", own), uri, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To-Target-URI", F.when(again, F.col("first.uri"))),
        ("Content-Type", F.lit("application/http;msgtype=response"))],
        F.when(again, http).otherwise(F.concat(http, "html")))
    request = _record("request", [day, ("WARC-Record-ID", _name("request")), uri, together,
                                  ("Content-Type", F.lit("application/http;msgtype=request"))],
                      F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{_END * 2}")))
    metadata = _record("metadata", [day, ("WARC-Record-ID", _name("metadata")), uri, together,
                                    ("Content-Type", F.lit("application/warc-fields"))],
                       F.concat_ws(_END, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                                   F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string")),
                                   F.concat(F.lit("refers-to-page-id: "), target)))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write
     .option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", 3 * captures_per_file)
     .text(path))


def _parse(file) -> dict | None:
    """The next record of an open archive, or None at its end."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
    fields = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    block = file.read(int(fields["content-length"]))
    head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    return {"type": fields["warc-type"], "id": fields["warc-record-id"], "concurrent_to": fields.get("warc-concurrent-to"),
            "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to-target-uri"),
            "digest": fields.get("warc-payload-digest"), "headers": head.decode(), "payload": payload,
            "payload_bytes": len(payload)}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, streamed from each file in small batches."""
    def records(batches):
        for files in batches:
            for content in files["content"]:
                with gzip.open(io.BytesIO(content)) as file:
                    rows, held = [], 0
                    while (row := _parse(file)):
                        rows.append(row)
                        held += row["payload_bytes"]
                        if len(rows) >= 2000 or held > 8 << 20:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(records, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit, with its request and metadata (null if absent).

    Repeated requests or metadata for one response count once.  Size and
    SHA-1 are measured on each payload before the join, so that a reader who
    needs no more than these never moves the payloads.
    """
    def side(kind: str, *fields: str) -> DataFrame:
        return (records.where(F.col("type") == kind).groupBy("concurrent_to")
                .agg(F.first(F.struct(*fields)).alias(kind)))

    answers = records.where("type in ('response', 'revisit')").select(
        F.col("id").alias("concurrent_to"),
        F.struct("type", "id", "uri", "digest", "refers_to", "headers", "payload",
                 F.octet_length("payload").cast("long").alias("payload_bytes"),
                 base32_sha1(F.col("payload")).alias("payload_sha1")).alias("response"))
    return (answers.join(side("request", "id", "uri", "headers"), "concurrent_to", "left")
            .join(side("metadata", "id", "payload"), "concurrent_to", "left")
            .select("response", "request", "metadata"))


def metadata_field(name: str) -> Column:
    """One value of a capture's metadata block, null if it is not there."""
    found = F.regexp_extract(F.col("metadata.payload").cast("string"), rf"(?m)^{name}: (.*?)\r?$", 1)
    return F.when(found != "", found)


def report_captures(captures: DataFrame) -> DataFrame:
    """Page, payload size and digest, record type, revisited page and URL of each capture.

    Size and digest of a response are measured on the payload that was read,
    so damage shows.  A revisit has no payload and repeats what was stored.
    """
    stored = F.col("response.type") == "revisit"
    return captures.select(
        metadata_field("page-id").cast("long").alias("page_id"),
        F.when(stored, metadata_field("payload-bytes").cast("long"))
        .otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.regexp_replace("response.digest", "^sha1:", ""))
        .otherwise(F.col("response.payload_sha1")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        metadata_field("refers-to-page-id").cast("long").alias("refers_to"),
        F.col("response.uri").alias("url"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and report each capture."""
    path = os.path.join(run_dir(spark, "warc"), "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return report_captures(assemble_captures(read_records(spark, path)))
