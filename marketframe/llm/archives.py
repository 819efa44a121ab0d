"""WARC archives: writing web captures, reading records, and joining them into transactions.

A capture is three records. The request and the metadata record name the
response, or the revisit that stands for it, in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "concurrent_to": "warc-concurrent-to",
           "refers_to": "warc-refers-to", "target_uri": "warc-target-uri", "date": "warc-date",
           "stated_digest": "warc-payload-digest"}
RECORD = ", ".join(f"{name} string" for name in _FIELDS) + ", payload_digest string, payload_bytes long, payload binary"


def _record(kind: Column, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record as text, without the line ends that close it; headers with null values are left out."""
    lines = [F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), record_id, F.lit(">")]
    for name, value in headers.items():
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 100, captures_per_file: int = 10_000) -> None:
    """Write a request, a response and a metadata record per page below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id is a response and the others are revisits of it, without a
    body. Null html is an empty payload; a null url leaves out the target. Line
    ends in a url are percent-encoded. A repeated row is a capture of its own. Files are packed with gzip.
    """
    page = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
                        F.replace(F.replace(F.col(url_col).cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"))
    page = page.withColumn("digest", F.sha2("html", 256))
    first = (page.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    page = page.join(first, "digest", "left")
    name = lambda kind, id_: F.concat(F.lit("urn:capture:"), id_.cast("string"), F.lit(f":{kind}"))
    revisit = F.col("first_id") < F.col("id")
    own, stamp = name("response", F.col("id")), {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    linked = stamp | {"WARC-Concurrent-To": F.concat(F.lit("<"), own, F.lit(">"))}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    records = F.array(
        _record(F.lit("request"), name("request", F.col("id")), linked | {"Content-Type": F.lit("application/http; msgtype=request")},
                F.lit("GET / HTTP/1.1" + END)),
        _record(F.when(revisit, "revisit").otherwise("response"), own,
                stamp | {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
                         "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<"), name("response", F.col("first_id")), F.lit(">"))),
                         "Content-Type": F.lit("application/http; msgtype=response")},
                F.when(revisit, head).otherwise(F.concat(head, F.col("html")))),
        _record(F.lit("metadata"), name("metadata", F.col("id")), linked | {"Content-Type": F.lit("application/warc-fields")},
                F.concat(F.lit("capture-id: "), F.col("id").cast("string"), F.lit("\r\n"))))
    (page.select(F.explode(records).alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * captures_per_file).text(path))


def _parsed(data: memoryview, kinds: tuple[str, ...]):
    """Records of one archive, plain or packed with gzip, by their stated lengths."""
    data, at = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else bytes(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.index(END.encode(), at)
        fields = {k.strip().lower(): v.strip() for k, _, v in
                  (line.partition(":") for line in data[at:head].decode().split("\r\n")[1:])}
        start = head + len(END)
        at = start + int(fields["content-length"])
        if fields["warc-type"] not in kinds:
            continue
        block = data[start:at]
        if "application/http" in fields.get("content-type", ""):
            block = block.partition(END.encode())[2]
        yield [fields.get(f, "").strip("<>") or None for f in _FIELDS.values()] + [
            hashlib.sha256(block).hexdigest(), len(block), block]


def read_records(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    """Records of the given types in all archives below ``path``, with digest and size of the payload as read."""
    names = [f.split()[0] for f in RECORD.split(", ")]
    types = [pa.string()] * (len(_FIELDS) + 1) + [pa.int64(), pa.binary()]

    def read(batches):
        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for files in batches:
            for content in files.column(0):
                rows, size = [], 0
                for row in _parsed(content.as_buffer(), kinds):
                    rows.append(row)
                    size += row[-2]
                    if size > 8_000_000 or len(rows) >= 10_000:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def transactions(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: its id, the nested ``response``, ``request`` and ``metadata`` records, and the payload's origin.

    A revisit takes size and digest of the payload from the response it refers
    to. A missing request or metadata record is null. ``intact`` says whether the payload
    has the digest that its record states.
    """
    columns = F.struct("record_id", "record_type", "target_uri", "date", "payload")
    main = read_records(spark, path, "response", "revisit").withColumnRenamed("payload_digest", "own_digest") \
        .withColumnRenamed("payload_bytes", "own_bytes")
    part = lambda kind: read_records(spark, path, kind).select(F.col("concurrent_to").alias("record_id"), columns.alias(kind))
    origin = read_records(spark, path, "response").select(
        F.col("record_id").alias("refers_to"), F.col("payload_digest").alias("first_digest"), F.col("payload_bytes").alias("first_bytes"))
    joined = main.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left").join(origin, "refers_to", "left")
    revisit = F.col("record_type") == "revisit"
    digest = F.when(revisit, F.col("first_digest")).otherwise(F.col("own_digest"))
    return joined.select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"capture-id: (-?\d+)", 1).try_cast("long").alias("capture_id"),
        "record_type", "refers_to", digest.alias("payload_digest"),
        F.when(revisit, F.col("first_bytes")).otherwise(F.col("own_bytes")).alias("payload_bytes"),
        (F.concat(F.lit("sha256:"), digest) == F.col("stated_digest")).alias("intact"),
        columns.alias("response"), "request", "metadata")
