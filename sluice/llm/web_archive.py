"""WARC archives with an index: write pages once, read any selection back by byte ranges.

Every task writes one archive of gzip members to shared storage and reports
file, offset, length, URL and payload digest of each record. The index is
stored before anything is read. Readers take the selected records of a file in
offset order and fetch neighbours with one read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.tables import arrow_fs, ensure_dir, read_table, ship_package, work_dir

INDEX = "page_id bigint, url string, file string, offset bigint, length bigint, payload_digest string, record_type string, refers_to bigint"
#: Bytes between two selected records that are read along rather than asked for apart.
MAX_GAP = 64 << 10
#: A reader's share of one archive.
SECTION = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date, "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": str(len(payload))}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        http += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode() + http + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns the stored index, one row per page.

    Payload is the html in UTF-8 (null: empty). Of pages with equal payloads
    the one with the smallest id is the response and the others revisit it;
    a page without id is always a response. Other columns are not read. An
    attempt that fails leaves a file that the index does not name.
    """
    spark = pages.sparkSession
    ship_package(spark)
    ensure_dir(f"{folder}/archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    own = own.withColumn("same", F.sha1(F.col("html").cast("binary")))
    first = own.groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = own.join(first, "same", "left").select("page_id", "url", "html", F.expr("nullif(first, page_id)").alias("refers_to"))
    marked = marked.withColumn("refers_to", F.when(F.col("page_id").isNotNull(), F.col("refers_to")))

    def written(batches):
        path = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"
        files, place = arrow_fs(path)
        out, at = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or files.open_output_stream(place, compression=None)
                payload = html.encode()
                digest = payload_digest(payload)
                record = _record(page_id, url, payload, digest, refers_to, date)
                out.write(record)
                rows.append((page_id, url, path, at, len(record), digest, "response" if refers_to is None else "revisit", refers_to))
                at += len(record)
            if rows:
                names = [part.split()[0] for part in INDEX.split(", ")]
                yield pa.record_batch([pa.array(c, pa.string() if n in ("url", "file", "payload_digest", "record_type") else pa.int64())
                                       for n, c in zip(names, zip(*rows))], names=names)
        if out:
            out.close()

    marked.mapInArrow(written, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_records(selected: DataFrame) -> DataFrame:
    """The records that the index rows ``selected`` name: page_id, record_type, refers_to, payload_digest, payload_bytes, payload.

    Type, reference, digest and full payload length are those that the archive
    states; a response whose payload does not fit its digest raises. A revisit
    has no payload of its own (null).
    """
    ship_package(selected.sparkSession)
    schema = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"

    def page(uri: str | None) -> int | None:
        name = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(name) if name.lstrip("-").isdigit() else None

    def fetched(table: pa.Table) -> pa.Table:
        files, place = arrow_fs(table.column("file")[0].as_py())
        spans = sorted(zip(table.column("offset").to_pylist(), table.column("length").to_pylist()))
        rows = []
        with files.open_input_file(place) as source:
            i = 0
            while i < len(spans):
                start, end, j = spans[i][0], sum(spans[i]), i + 1
                while j < len(spans) and spans[j][0] - end <= MAX_GAP:
                    end, j = max(end, sum(spans[j])), j + 1
                data = source.read_at(end - start, start)
                for offset, length in spans[i:j]:
                    fields, payload = _parsed(data[offset - start:offset - start + length])
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record at {offset} of {place}")
                    rows.append((page(fields["WARC-Record-ID"]), kind, page(fields.get("WARC-Refers-To")), digest,
                                 int(fields["X-Payload-Length"]), payload if kind == "response" else None))
                i = j
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[p.split()[0] for p in schema.split(", ")])

    places = selected.select("file", "offset", "length", F.floor(F.col("offset") / SECTION).alias("section"))
    # Index rows are tiny beside the records they name: one task per section, not per megabyte of index.
    sections = places.select("file", "section").distinct().count()
    return places.repartition(max(1, sections), "file", "section").groupBy("file", "section").applyInArrow(fetched, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read all records back and report what the archives hold for each."""
    index = write_archives(read_table(spark, base_dir, "pages"), work_dir(spark, "web_archive"))
    return read_records(index).select("page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                                      "payload_digest", "record_type", "refers_to")
