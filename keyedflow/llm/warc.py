"""Deduplicated WARC archives of web pages.

Pages with equal payloads are stored once: the page with the largest id is a
response record that holds the payload, and the others are revisit records that
refer to it. Only headers are grouped by payload digest. Archives are written and
read as ordinary Spark files, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored
from keyedflow.session import fresh_location

#: Payloads of fewer bytes are always stored: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
#: Payload bytes in an archive file, about; a reader holds one file at a time.
ARCHIVE_BYTES = 64 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROLS = r"[\x00-\x20\x7f]"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_digest, payload_bytes and refers_to:
    the page that holds the same payload, or null for pages that keep their own.

    A null html is an empty payload. A page without an id is never a revisit, as
    is every row that has the largest id of its group."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumns({"html": payload, "payload_digest": F.sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")})
    headers = pages.select("page_id", "payload_digest", "payload_bytes").where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    originals = originals.where("pages > 1").select("payload_digest", "original")
    return pages.join(originals, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", "payload_bytes", F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("refers_to")
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each page to gzipped archive files below ``path``.

    White space and controls in a URL are written as %20; a null URL has no header."""
    pages = resolve_revisits(pages.select("page_id", "url", "html"))
    mean = pages.agg(F.avg("payload_bytes")).first()[0] or 1
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))

    def line(name: str, *value: Column | str) -> Column:
        text = F.concat(*(F.lit(v) if isinstance(v, str) else v for v in (f"{name}: ", *value, "\r\n")))
        return F.coalesce(text, F.lit(""))  # a header without a value is left out

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", "<urn:page:", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">"),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", _CONTROLS, "%20")),
        line("WARC-Payload-Digest", "sha1:", F.col("payload_digest")),
        line("WARC-Refers-To", "<urn:page:", F.col("refers_to").cast("string"), ">"),
        line("WARC-Profile", F.when(revisit, _PROFILE)),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r"),  # the line feed after each row completes the end of a record
    )
    files = pages.select(record.alias("value")).write.option("compression", "gzip")
    files.option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / max(mean, 1)))).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    while version := stream.readline():
        if not version.strip():
            continue
        headers = {}
        while (row := stream.readline().rstrip(b"\r\n")):
            name, _, value = row.partition(b":")
            headers[name.decode().lower()] = value.strip().decode()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record below ``path``: page_id, record_type, url, payload_digest
    as written, refers_to and html. The html of a revisit is null."""
    fields = [("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())]
    schema = pa.schema(fields)

    def page(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for headers, block in parse_records(io.BufferedReader(stream)):
                        revisit = headers["warc-type"] == "revisit"
                        html = None if revisit else block.partition(b"\r\n\r\n")[2].decode()
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        rows.append((page(headers["warc-record-id"]), headers["warc-type"], headers.get("warc-target-uri"), digest, page(headers.get("warc-refers-to")), html))
                        size += len(block)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, record_type string, url string, payload_digest string, refers_to long, html string")


def payload_headers(records: DataFrame) -> DataFrame:
    """Size and digest of the payload behind every record. A revisit takes both from the
    response that it refers to, the one with its digest if pages share an id; a page
    archived more than once gives as many rows as it has records."""
    digest = F.coalesce(F.sha1("html"), F.col("payload_digest"))
    records = records.withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": digest}).drop("html", "url")
    records = stored(records, "headers")  # responses and revisits come from one reading of the archives
    responses = records.where("record_type = 'response'")
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes").join(originals, ["refers_to", "payload_digest"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(revisits.select(columns))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives and list what the archives hold."""
    path = fresh_location(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return payload_headers(read_archives(spark, path))
