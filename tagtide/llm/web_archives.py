"""Web archives (WARC 1.1) that hold each payload once.

Pages whose payload was already archived become revisit records: their headers name the record that
holds it. Only headers are compared, by payload digest; payloads are never shuffled for that.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.shared_files import make_folder, open_for_reading, open_for_writing
from tagtide.session import fresh_path
from tagtide.sources.tables import table_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """The id of a page's record, which follows from the page and its payload."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def _headers(fields: dict[str, object]) -> bytes:
    """Header lines; fields without a value are left out, and line ends inside a value become blanks."""
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n"


def make_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: datetime) -> bytes:
    """A response record with the payload, or without it a revisit of page `original`'s record."""
    digest = base32_digest(payload)
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest), "WARC-Date": date.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url or None, "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Page-ID": page_id,
        "WARC-Refers-To": None if original is None else record_id(original, digest),
        "WARC-Profile": None if original is None else PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + _headers(fields) + block + b"\r\n\r\n"


def read_records(archive: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream."""
    while line := archive.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while line := archive.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = archive.read(int(fields["Content-Length"]))
        if len(block) < int(fields["Content-Length"]) or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is cut off")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime = EPOCH,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record per row to compressed archives in `folder`, and their names to `archives.json`.

    Of the rows whose payloads are equal and have at least `least_bytes`, the one with the smallest id is a
    response and the others revisit it. Null payloads are empty ones. Rows that repeat the response's id and
    payload, and rows without an id, are responses too. Other columns are ignored.
    """
    make_folder(folder)
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.encode(payload_col, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    headers = rows.filter(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    first = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    revisits = (headers.join(first.filter("n > 1").drop("n"), "digest")
                .filter("page_id <> original").distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, archive = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            archive = archive or open_for_writing(f"{folder}/{name}")
            for page_id, url, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                archive.write(gzip.compress(make_record(page_id, url, payload, original, date), 1, mtime=0))
        if archive:
            archive.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    names = (rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "original")
             .mapInArrow(write, "name string").collect())
    with open_for_writing(f"{folder}/archives.json") as f:  # names only what finished tasks wrote
        f.write(json.dumps(sorted(r["name"] for r in names)).encode())


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, revisits resolved to the response that holds their payload.

    Columns: page_id, payload_bytes, payload_digest (base32 SHA-1, checked against the payload), record_type,
    refers_to (page id of the response, null for responses).
    """
    with open_for_reading(f"{folder}/archives.json") as f:
        names = json.loads(f.read())
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, record string, target string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            found = []
            with open_for_reading(f"{folder}/{name}") as packed, gzip.open(packed) as archive:
                for fields, block in read_records(archive):
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
                    if fields["WARC-Type"] == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        if base32_digest(payload) != digest:
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                        size = len(payload)
                    page = fields.get("WARC-Page-ID")
                    found.append((page and int(page), size, digest, fields["WARC-Type"], fields["WARC-Record-ID"],
                                  fields.get("WARC-Refers-To")))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()))],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "record", "target"])

    if not names:
        records = spark.createDataFrame([], schema)
    else:
        records = spark.createDataFrame([(n,) for n in names], "name string").repartition(len(names)).mapInArrow(read, schema)
    responses = records.filter("record_type = 'response'").groupBy(F.col("record").alias("target")).agg(
        F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("full_bytes"))
    return records.join(responses, "target", "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of `pages` and return what the archives hold."""
    folder = fresh_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return read_archives(spark, folder)
