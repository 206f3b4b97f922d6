"""Write pages as WARC archives in which repeated payloads are revisit records.

Headers are grouped by payload digest, copies are joined to the response that keeps
the payload, and every record gets fresh headers.  A record of text is itself text
that ends in two line breaks, so Spark's text writer lays the archives down (gzip)
and its commit protocol covers lost tasks.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.session import work_dir

#: Payloads of fewer bytes are cheaper to repeat than to refer to.
MIN_PAYLOAD = 100
#: Payload bytes of one archive file, which is read back whole.
FILE_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, payload string")
_END = "\r\n"


def resolve_revisits(pages: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """(page_id, digest, first): rows whose payload another row keeps, and that row's page_id.

    Only headers are shuffled, by payload digest; ``pages`` has page_id, payload and digest.
    """
    headers = pages.where(F.octet_length("payload") >= min_payload).select("page_id", "digest")
    shared = headers.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return headers.join(shared.drop("n"), "digest").where("page_id <> first").distinct()


def record_text(date: str) -> F.Column:
    """A WARC record without its closing line breaks, from page_id, url, payload, digest and first."""
    revisit = F.col("first").isNotNull()
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("payload"), F.lit(_END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    fields = [("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
              ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
              ("WARC-Date", F.lit(date)), ("WARC-Target-URI", address),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
              ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
              ("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
              ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block))]
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(_END))).otherwise("") for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{_END}"), *lines, F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_payload: int = MIN_PAYLOAD,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write a record for every row of (page_id, url, html) under ``path``.

    Of rows with equal payloads of ``min_payload`` bytes or more, that with the least
    page_id is the response and the others revisit it.  A null html is an empty payload.
    Rows that repeat the least page_id, and rows without one, are responses too.  Rows are
    dealt out so that a file holds about ``file_bytes`` of payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    total = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    revisits = resolve_revisits(pages, min_payload)
    (pages.repartition(1 + total // file_bytes, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
     .select(record_text(date).alias("value")).write
     .option("lineSep", _END * 2).option("compression", "gzip").text(path))


def parse_archive(data: bytes, payloads: bool = True) -> Iterator[tuple]:
    """Rows of RECORDS_SCHEMA from the bytes of a WARC file."""
    place, page = 0, re.compile(r"<urn:page:(-?\d+)>")
    while place < len(data):
        body = data.index(b"\r\n\r\n", place) + 4
        fields = dict(line.split(": ", 1) for line in data[place:body].decode().split(_END)[1:] if line)
        place = body + int(fields["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        number, refers = page.match(fields["WARC-Record-ID"]), page.match(fields.get("WARC-Refers-To", ""))
        kind, payload = fields["WARC-Type"], data[start:place]
        if kind == "response":
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        else:
            size = int(re.search(rb"Content-Length: (\d+)", data[body:start])[1])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        yield (int(number[1]) if number else None, fields["WARC-Target-URI"], kind, int(refers[1]) if refers else None,
               size, digest, payload.decode("utf-8", "replace") if payloads and kind == "response" else None)
        place += 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records under ``path``, one row each.

    Size and digest of a response are those of the payload as read; a revisit has those of
    the payload that it refers to and a null payload.  Without ``payloads`` no row has one.
    """
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = parse_archive(zlib.decompress(content.as_py(), 31), payloads)
                while part := list(islice(rows, 2000)):
                    yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*part), types)], schema=types)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS_SCHEMA)


def archive_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    path = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).drop("payload")
