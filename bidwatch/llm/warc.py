"""Web captures as WARC archives: writing them, and assembling them again.

A capture has three records. The request and the metadata name the response
they belong to as concurrent; a response whose payload another one already has
is a revisit and refers to it instead of repeating the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.session import Scratch

#: Shorter payloads are always stored.
LEAST_SHARED = 100
END = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(kind: str, page: Column) -> Column:
    """A record's name, which follows from its kind and page."""
    digits = F.regexp_replace(F.md5(F.concat_ws(" ", F.lit(kind), page)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), digits, F.lit(">"))


def _record(kind: Column, name: Column, headers: list[tuple[str, Column]], body: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), name)]
    lines += [F.concat(F.lit(f"{header}: "), value) for header, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit(""), body]
    return F.concat_ws(END, *lines)


def write_captures(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a request, a response or revisit and a metadata record per page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; rows without a page_id are
    left out, a null html is an empty payload, blanks in a url become %20. Of equal
    payloads of 100 bytes or more, the one with the smallest page_id is stored.
    Rows that repeat a page_id each get their records, which share their names.
    The archives are gzip files under ``path``, each a run of records.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha2(F.encode("html", "UTF-8"), 256)
    small = pages.select("page_id", digest.alias("digest"), F.octet_length("html").alias("size")).where(f"size >= {LEAST_SHARED}")
    first = small.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    again = small.join(first, "digest").where("page_id <> original").select("page_id", "digest", "original").distinct()
    rows = pages.withColumn("digest", digest).join(again, ["page_id", "digest"], "left")

    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    response = _record_id("response", F.col("page_id"))
    shared = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    concurrent = [*shared, ("WARC-Concurrent-To", response)]
    repeated = F.col("original").isNotNull()
    http = F.concat(
        F.lit(END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
        F.octet_length("html").cast("string"),
        F.lit(END + END),
        F.when(repeated, "").otherwise(F.col("html")),
    )
    refers = F.when(
        repeated,
        F.concat(F.lit(f"WARC-Profile: {IDENTICAL}{END}WARC-Refers-To: "), _record_id("response", F.col("original")), F.lit(END)),
    ).otherwise("")
    about = [*shared, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))]
    stored = _record(
        F.when(repeated, "revisit").otherwise("response"),
        response,
        [*about[:-1], (about[-1][0], F.concat(about[-1][1], F.lit(END), refers, F.lit("Content-Type: application/http;msgtype=response")))],
        http,
    )
    asked = _record(F.lit("request"), _record_id("request", F.col("page_id")), concurrent, F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1" + END + END)))
    known = _record(F.lit("metadata"), _record_id("metadata", F.col("page_id")), concurrent, F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(END)))
    records = rows.select(F.explode(F.array(asked, stored, known)).alias("value"))
    records.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 3000).text(path)


RECORDS = (
    "record_id string, kind string, url string, concurrent_to string, refers_to string, page_id long,"
    " payload_bytes long, payload_digest string, payload binary"
)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """The named fields up to an empty line, names in lower case."""
    found = {}
    while line := stream.readline().strip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(archive: bytes, payloads: bool) -> Iterator[tuple]:
    """The records of one gzip archive, read one at a time."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while first := stream.readline():
            if not first.strip():
                continue
            if not first.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {first[:40]!r}")
            own = _headers(stream)
            body = stream.read(int(own["content-length"]))
            kind, size, digest, payload, page = own["warc-type"], None, None, None, None
            if kind == "response":
                payload = body[body.index(b"\r\n\r\n") + 4 :]
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            elif kind == "revisit":
                inner = io.BytesIO(body)
                inner.readline()
                size, digest = int(_headers(inner)["content-length"]), own["warc-payload-digest"].removeprefix("sha256:")
            elif kind == "metadata":
                page = int(_headers(io.BytesIO(body))["page-id"])
            yield (
                own["warc-record-id"], kind, own.get("warc-target-uri"), own.get("warc-concurrent-to"),
                own.get("warc-refers-to"), page, size, digest, payload if payloads else None,
            )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record of the archives under ``path``; payloads only if asked for."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int64()] * 2 + [pa.string(), pa.binary()]
        names = [part.split()[0] for part in RECORDS.split(",")]
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for row in _records(archive.as_py(), payloads):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if len(rows) == 1000 or size > 1 << 24:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame, scratch: Scratch) -> DataFrame:
    """One nested row per capture: ``page_id, url, request, response, metadata, refers_to``.

    Requests and metadata join the response or revisit that they name as
    concurrent; either may be missing. ``refers_to`` is the page of the response
    that a revisit stands for. Responses of one name are captures of their own, with
    one of the requests and metadata records that name them.
    """
    records = scratch.save(records, "warc-records")
    parts = {
        kind: records.where(F.col("kind") == kind).select(F.col("concurrent_to").alias("id"), F.struct("record_id", "url", "page_id").alias(kind)).dropDuplicates(["id"])
        for kind in ("request", "metadata")
    }
    answers = records.where("kind in ('response', 'revisit')").select(
        F.col("record_id").alias("id"), "url", "refers_to",
        F.struct("record_id", "kind", "payload_bytes", "payload_digest", "payload").alias("response"),
    )
    captures = scratch.save(answers.join(parts["request"], "id", "left").join(parts["metadata"], "id", "left"), "captures", last=True)
    pages = captures.where("response.kind = 'response'").select(F.col("id").alias("refers_to"), F.col("metadata.page_id").alias("original")).distinct()
    return captures.join(pages, "refers_to", "left").select(
        "metadata.page_id", "url", "request", "response", "metadata", F.col("original").alias("refers_to")
    )
