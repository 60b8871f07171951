"""Web archives: writing gzipped WARC files and reading them in parallel.

Every record is a gzip member of its own. A reading task is given a byte range of a
file, looks for the magic bytes of a member, makes sure of each find by decoding its
record header, and owns the records that start in its range, wherever they end.

Writers put their files into a folder under names of their own and report them in a
manifest table. Spark commits the manifest, so files of lost or repeated tasks are left out.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrostream.llm.tables import slices

#: A gzip member that holds deflated data.
MAGIC = b"\x1f\x8b\x08"
HEADER = b"WARC/"
FIELDS = "WARC-Type WARC-Record-ID WARC-Target-URI WARC-Refers-To WARC-Payload-Digest".split()
RECORD_SCHEMA = ("record_type string, record_id string, url string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary, file string, offset long")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as web archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member. A record that refers to another leaves its payload out.

    Line breaks in the url are percent-encoded, as they would end the header line.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url.replace(chr(13), '%0D').replace(chr(10), '%0A')}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``_refers``: the smallest id with the same payload, or null on that row itself.

    Payloads under ``min_bytes`` bytes never refer to others. Only ids and hashes are grouped.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    hashed = pages.withColumn("_sha", F.unhex(F.sha1(payload.cast("binary"))))
    firsts = (
        hashed.where(F.octet_length(payload) >= min_bytes).groupBy("_sha")
        .agg(F.min(id_col).alias("_first"), F.count("*").alias("_n")).where("_n > 1").select(F.col("_sha").alias("_same"), "_first"))
    first = F.when(~F.col("_first").eqNullSafe(F.col(id_col)), F.col("_first"))
    return hashed.join(firsts, F.col("_sha") == F.col("_same"), "left").withColumn("_refers", first).drop("_sha", "_same", "_first")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for every row; returns the manifest ``(file, bytes, records)``, a table not yet computed.

    ``folder`` must be reachable from every worker. Files end near ``file_bytes``. Null
    payloads are written as empty ones. Of rows with equal payloads only that with the
    smallest id holds it. Write the manifest once and read the archives by it.
    """
    rows = with_revisits(pages, id_col, payload_col, min_revisit_bytes).select(
        F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"), F.col("_refers").cast("string").alias("refers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(folder)
        out, path, done = None, "", []
        size = count = 0
        for batch in slices(batches, "payload"):
            for page in batch.to_pylist():
                if out is None:
                    fs.create_dir(base, recursive=True)
                    path, size, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = fs.open_output_stream(path, compression=None)
                refers = f"urn:page:{page['refers']}" if page["refers"] is not None else None
                size += out.write(member := record(f"urn:page:{page['id']}", page["url"], page["payload"], refers)) or len(member)
                count += 1
                if size >= file_bytes:
                    out.close()
                    done.append((path, size, count))
                    out = None
        if out is not None:
            out.close()
            done.append((path, size, count))
        names = ["file", "bytes", "records"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], pa.schema([("file", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]))

    return rows.mapInArrow(run, "file string, bytes long, records long")


class _Window:
    """Reads a file from a position on and keeps only what is still needed.

    ``at`` is the place of interest within ``data``, which begins at ``start`` in the file.
    """

    def __init__(self, source: pa.NativeFile, start: int, step: int = 1 << 20):
        self.source, self.start, self.step, self.data, self.at = source, start, step, b"", 0
        source.seek(start)

    @property
    def position(self) -> int:
        return self.start + self.at

    def more(self) -> bool:
        """Read on, further each time if a long record needs it."""
        found = self.source.read(max(self.step, len(self.data) - self.at))
        self.data, self.start, self.at = self.data[self.at:] + found, self.position, 0
        return bool(found)


def _member(window: _Window, step: int = 1 << 15) -> tuple[bytes, int] | None:
    """The content and length of the member at the window's place; None if it is not a record.

    A false find is given up as soon as its first decoded bytes are not a record header.
    """
    unpack, parts, used, known = zlib.decompressobj(31), [], 0, False
    while True:
        fresh = window.data[window.at + used: window.at + used + step]
        if not fresh and not window.more():
            return None
        try:
            parts.append(unpack.decompress(fresh))
        except zlib.error:
            return None
        used += len(fresh) - len(unpack.unused_data)
        if not known:
            parts = [b"".join(parts)]
            known = len(parts[0]) >= len(HEADER)
            if not parts[0].startswith(HEADER[: len(parts[0])]):
                return None
        if unpack.eof:
            return (b"".join(parts), used) if known else None


def _parse(content: bytes, path: str, offset: int) -> dict:
    header, _, block = content.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in header.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields.get("content-length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    declared = [x.split(b":", 1)[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    kind, name, url, refers, digest = (fields.get(f.lower()) for f in FIELDS)
    return {"record_type": kind, "record_id": name and name.strip("<>"), "url": url, "refers_to": refers and refers.strip("<>"),
            "payload_digest": digest and digest.removeprefix("sha1:"), "payload_bytes": int(declared[0]) if declared else len(payload),
            "payload": payload if kind != "revisit" else None, "file": path, "offset": offset}


def records_in_range(fs: pafs.FileSystem, path: str, start: int, end: int) -> Iterator[dict]:
    """The records of a file that start at ``start`` or later and before ``end``."""
    with fs.open_input_file(path) as source:
        window = _Window(source, start)
        while True:
            at = window.data.find(MAGIC, window.at)
            # The magic bytes may lie across two reads.
            window.at = at if at >= 0 else max(window.at, len(window.data) - len(MAGIC) + 1)
            if window.position >= end:
                return
            if at < 0:
                if not window.more():
                    return
                continue
            offset, found = window.position, _member(window)
            if found:
                yield _parse(found[0], path, offset)
            window.at += found[1] if found else 1


def read_archives(spark: SparkSession, manifest: DataFrame, folder: str, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of the files in ``manifest`` (columns ``file`` and ``bytes``), see ``RECORD_SCHEMA``.

    ``folder`` names the file system. Each range of ``range_bytes`` is a task's work of its
    own, so one large file is read by many tasks. Records without a payload of their own
    have a null ``payload``. An empty manifest gives no records.
    """
    ranges = manifest.where("bytes > 0").select(
        "file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(folder)
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                for row in records_in_range(fs, part["file"], part["start"], min(part["start"] + range_bytes, part["bytes"])):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition("file", "start").mapInArrow(run, RECORD_SCHEMA)
