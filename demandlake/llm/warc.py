"""WARC archives of web pages in which repeated payloads are stored once.

The headers of all pages are shuffled by payload digest. Of equal payloads of some size, one
page keeps the response; the others become revisit records that refer to it. Archives are
written through Spark's text writer (a record ends with its own separator), so any storage
Spark can write to will do; the reader cuts them up by the length that each record states.

A null page body is an empty payload. Repeated rows give repeated records; pages that share an id but
not their payload keep both. An empty table
gives archives without records. Further columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def _record_id(page: Column) -> Column:
    """Named for the page and its payload, since different captures of a page may share its id."""
    name = F.md5(F.concat_ws(":", F.lit("page"), page.cast("string"), "digest"))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _first_of_each(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page``, ``digest`` and ``refers_to`` of the pages that repeat the payload of one with a larger id."""
    headers = pages.select("page", "digest", F.octet_length("payload").alias("size"))
    headers = headers.where(F.col("size") >= min_bytes)
    kept = headers.groupBy("digest", "size").agg(F.max("page").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return headers.join(kept, ["digest", "size"]).where("page <> refers_to").select("page", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame, path: str, *, id_column: str = "page_id", url: str = "url", html: str = "html",
    min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 5000,
) -> None:
    """Write one record per page to compressed archives under ``path``, a folder that must not exist yet."""
    chosen = pages.select(
        F.col(id_column).alias("page"), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]+", "%20").alias("url"),
        F.coalesce(html, F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    records = chosen.join(_first_of_each(chosen, min_bytes), ["page", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    body = F.when(again, F.lit("")).otherwise(F.col("payload").cast("string"))
    block = F.concat(F.lit(_HTTP + "\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(_END), body)
    fields = [
        F.lit("WARC/1.1"),
        F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.when(again, f"WARC-Profile: {_PROFILE}"),
        F.concat(F.lit("Page-ID: "), F.col("page").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    lines = records.withColumn("block", block).select(F.concat(F.concat_ws("\r\n", *fields), F.lit(_END), F.col("block")))
    lines.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        block = end + 4
        at = block + int(fields["Content-Length"]) + 4
        yield fields, content[block : at - 4]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("content"):
            content = bytes(packed.as_buffer())
            rows = []
            for fields, block in parse_records(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
                payload = block[block.index(b"\r\n\r\n") + 4 :]
                rows.append({
                    "record_id": fields["WARC-Record-ID"], "page": fields.get("Page-ID"), "url": fields["WARC-Target-URI"],
                    "record_type": fields["WARC-Type"], "refers_to": fields.get("WARC-Refers-To"),
                    "payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                })
            names = ["record_id", "page", "url", "record_type", "refers_to"]
            kinds = pa.schema([
                *[(name, pa.string()) for name in names], ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
            ])
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path`` as stored: a revisit has an empty payload."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(
        _parse,
        "record_id string, page string, url string, record_type string, refers_to string, payload binary, "
        "payload_bytes long, payload_digest string",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The records with every revisit given the payload of the response that it refers to, and that page."""
    wanted = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.where("record_type = 'response'").join(wanted, "record_id", "left_semi").dropDuplicates(["record_id"])
    original = originals.select(F.col("record_id").alias("refers_to"), F.struct(
        "page", *[name for name in records.columns if name.startswith("payload")]
    ).alias("original"))
    again = F.col("original").isNotNull()
    payload = [
        F.when(again, F.col("original")[name]).otherwise(F.col(name)).alias(name)
        for name in records.columns if name.startswith("payload")
    ]
    others = [name for name in records.columns if not name.startswith("payload")]
    return records.join(original, "refers_to", "left").select(*others, *payload, F.col("original.page").alias("original_page"))
