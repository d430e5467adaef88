"""Web pages in WARC files: one gzip member per record, read back as a stream.

Pages with equal payloads are stored once: the one of the largest page_id as a
``response``, the others as ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.warehouse import written

#: A file is closed once it has so many bytes, so that later reads can share the work.
FILE_BYTES = 512 << 20
READ_BYTES = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "path string, page_id long, record_type string, target_uri string, refers_to long, payload_bytes long, payload_digest string, verified boolean, payload binary"


class ArchiveError(ValueError):
    """A file that does not hold whole records."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One page as a compressed record; a page that refers to another is stored without its payload."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        headers |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in headers.items()) + "\r\n"
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return b"".join([pack.compress(head.encode() + block + b"\r\n\r\n"), pack.flush()])


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a file, read in small steps."""
    unpack, parts = zlib.decompressobj(31), []
    begun = False
    while data := stream.read(READ_BYTES):
        while data:
            begun = True
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts, begun = zlib.decompressobj(31), [], False
    if begun:
        raise ArchiveError("the file ends inside a record")


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {key.lower(): value.strip() for key, _, value in pairs}


def parse(content: bytes) -> dict:
    """The fields of one record, with its payload's digest verified where the payload is there."""
    head, gap, rest = content.partition(b"\r\n\r\n")
    headers = _headers(head)
    length = int(headers.get("content-length", -1))
    if not head.startswith(b"WARC/") or not gap or rest[length:] != b"\r\n\r\n":
        raise ArchiveError("a record's length does not fit its content")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    whole = headers.get("warc-type") != "revisit"
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    page = lambda name: int(number) if (number := headers.get(name, "").strip("<>").rpartition(":")[2]) else None
    return {
        "page_id": page("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": page("warc-refers-to"),
        "payload_bytes": len(payload) if whole else int(_headers(http).get("content-length", 0)),
        "payload_digest": digest,
        "verified": payload_digest(payload) == digest if whole else None,
        "payload": payload if whole else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` to WARC files under ``folder``.

    ``folder`` must be on storage that all executors reach. Returns the finished files
    (path, records); a file that a failed task left behind is not among them. A null
    html is an empty payload. A page without page_id refers to an equal one that has
    one. Repeated rows are written as often as they occur. Other columns are not read.
    """
    data = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", data.alias("html"), F.sha1(data).alias("digest"))
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = written(copies, "copied-payloads")  # joined as a table, so that Spark can split a payload that very many pages have
    rows = pages.join(copies, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to")
    )

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, count = None, "", 0
        finished = []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                out.write(record(page_id, url, html, refers_to))
                count += 1
                if out.tell() > FILE_BYTES:
                    out.close()
                    finished.append((path, count))
                    out = None
        if out is not None:
            out.close()
            finished.append((path, count))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{path}" for path, _ in finished], pa.string()), pa.array([n for _, n in finished], pa.int64())],
            ["path", "records"],
        )

    return written(rows.mapInArrow(run, "path string, records long"), "archive-files")


def read_archives(files: DataFrame, payloads: bool = True, strict: bool = False) -> DataFrame:
    """Read all records of the WARC files in ``files(path)``, each file from start to end in one task.

    ``verified`` tells whether a stored payload has the digest that its record names;
    it is null for revisits. ``payloads`` false leaves the payload column null. With
    ``strict``, a payload without that digest is an ArchiveError.
    """

    def run(batches):
        names = [field.split(" ")[0] for field in _RECORD.split(", ")]
        kinds = pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kind) for name, kind in zip(names, kinds)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for content in members(stream):
                        row = parse(content) | {"path": path}
                        if strict and row["verified"] is False:
                            raise ArchiveError(f"the payload of page {row['page_id']} in {path} does not have the digest that its record names")
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if len(rows) >= 5000 or size > 16 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(run, _RECORD)


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages of a data folder, and list what reading the archives finds. Every stored payload must have its digest."""
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), fresh_location(spark, "archives"))
    return read_archives(files, payloads=False, strict=True).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
