"""WARC archives: writing pages as records, and a splittable reader for compressed archives.

Every record is a gzip member of its own, so an archive can be read from the middle: a reading task
scans its byte range for the gzip magic number, accepts a place only if it decodes to a WARC header,
and owns the records that start inside its range.  A payload that was archived before becomes a
revisit record that names the earlier one.

Archives are reached through `pyarrow.fs`, so any shared store that it supports will do.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minuteflow.config import new_location, ship_package
from minuteflow.llm.text import stored

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 16
SPLIT_BYTES = 8 << 20
ARCHIVE_BYTES = 256 << 20
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit record that leaves the payload out.

    The HTTP header inside keeps the payload's length in both cases.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> tuple | None:
    """The columns of RECORD for one uncompressed record; None if it holds no HTTP response."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    plain = lambda x: None if x is None else x.strip("<>")
    return (plain(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"), plain(fields.get("warc-refers-to")),
            fields.get("warc-payload-digest", "").removeprefix("sha1:"), length, None if kind == "revisit" else payload)


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Uncompressed WARC records of the gzip members that start in [start, end) of an open archive."""
    at, size = start, file.size()
    known = start == 0
    while at < end:
        if not known:
            file.seek(at)
            window = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
            hit = window.find(MAGIC)
            if hit < 0:
                at += CHUNK
                continue
            at += hit
            if at >= end:
                return
        file.seek(at)
        unpacker, parts, read = zlib.decompressobj(31), [], 0
        try:
            while not unpacker.eof and at + read < size:
                chunk = file.read(CHUNK)
                read += len(chunk)
                parts.append(unpacker.decompress(chunk))
                if not b"".join(parts[:2]).startswith(b"WARC/"[: sum(map(len, parts[:2]))]):
                    raise zlib.error("not a WARC record")
        except zlib.error:
            at, known = at + 1, False
            continue
        if unpacker.eof and parts:
            yield b"".join(parts)
            at, known = at + read - len(unpacker.unused_data), True
        else:
            at, known = at + 1, False


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write rows (record_id, uri, payload, refers_to) as archives under `folder`; returns path and n_bytes.

    A null payload is an empty one.  Every attempt of a task writes files of its own name, and the
    returned list, stored before use, names only those of the attempts that counted.
    """
    ship_package(records.sparkSession)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, size, done = None, None, 0, []
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("record_id", "uri", "payload", "refers_to")]):
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(f"{root}/{name}", compression=None), 0
                record = encode_record(record_id, uri, (payload or "").encode(), refers_to, date)
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done, out = [*done, (name, size)], None
        if out is not None:
            out.close()
            done.append((name, size))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
                                          pa.array([s for _, s in done], pa.int64())], ["path", "n_bytes"])

    written = records.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "path string, n_bytes long")
    return stored(records.sparkSession, written, "warc-list")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Response and revisit records of archives (path, n_bytes), with the columns of RECORD."""
    ship_package(archives.sparkSession)

    def read(batches):
        for batch in batches:
            for path, start, end in zip(*[batch.column(c).to_pylist() for c in ("path", "start", "end")]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for data in members(file, start, end):
                        if (row := decode_record(data)) is not None:
                            rows.append(row)
                            held += len(data)
                        if held > SPLIT_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = (archives.select("path", "n_bytes", F.explode(starts).alias("start"))
              .select("path", "start", F.least(F.col("start") + split_bytes, "n_bytes").alias("end")))
    return ranges.repartition("path", "start").mapInArrow(read, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def page_records(pages: DataFrame) -> DataFrame:
    """Records for pages (page_id, url, html): of equal payloads, the smallest page_id is the response.

    A null html is an empty payload; a row without a page_id is a response without a number.  Rows that
    repeat a page_id are records of their own.  Repeats are found on digests alone; whole pages move only by page_id.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    digests = pages.select("page_id", digest)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = digests.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return (pages.select("page_id", digest, F.col("url").alias("uri"), F.col("html").alias("payload"))
            .join(repeats, ["page_id", "digest"], "left")
            .select(name("page_id").alias("record_id"), "uri", "payload", F.when(F.col("first").isNotNull(), name("first")).alias("refers_to")))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every record with its digest and type."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    records = read_archives(write_archives(page_records(pages), new_location(spark, "warc")))
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))
