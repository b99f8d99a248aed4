"""Write pages as WARC archives in seekable Zstandard bundles, and read them back.

A bundle is one file of many small frames, each a Zstandard stream of its own with a few
records, so one record can be read without the rest. At its end come an index that maps
record ids to frames and offsets within them, and the seek table of Zstandard's seekable
format. Both are skippable frames: any Zstandard tool unpacks a bundle to a plain WARC.

Payloads that repeat are stored once, as the response with the smallest id; the others are
revisit records that refer to it. Each task writes its own bundles to a folder all
executors share, under names no other attempt uses, and reports them when it is done. Only
reported bundles are read, so a lost executor leaves nothing behind that counts.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources.tables import ensure_checkpoint_dir, read_input, shared_dir

FRAME_BYTES = 256 << 10  # before compression; a longer record is a frame of its own
BUNDLE_BYTES = 64 << 20
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    """The record id of a page; rows with equal ids have equal record ids."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record in WARC 1.1. The fields that begin with X- keep what revisits don't store."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["X-Page-ID"] = page_id
    if revisit:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page": refers_to}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Groups records into frames; ``finish`` returns the bundle's bytes."""

    def __init__(self):
        self.out, self.frame, self.sizes = io.BytesIO(), bytearray(), []
        self.index: dict[str, tuple[int, int, int]] = {}
        self.squeeze = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, key: str, record: bytes) -> None:
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self._end_frame()
        self.index[key] = (len(self.sizes), len(self.frame), len(record))
        self.frame += record

    def _end_frame(self) -> None:
        data = self.squeeze.compress(bytes(self.frame))
        self.out.write(data)
        self.sizes.append((len(data), len(self.frame)))
        self.frame.clear()

    def size(self) -> int:
        return sum(n for _, n in self.sizes) + len(self.frame)

    def finish(self) -> bytes:
        if self.frame:
            self._end_frame()
        index = self.squeeze.compress(json.dumps(self.index).encode())
        self.out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
        self.sizes.append((len(index) + 8, 0))
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SEEK_TABLE, len(table)) + table)
        return self.out.getvalue()


class BundleReader:
    """Reads single records or all of them from an open, seekable file."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, io.SEEK_END)
        file.seek(end - 9)
        n, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE:
            raise ValueError("not a seekable bundle")
        file.seek(end - 9 - 8 * n)
        self.sizes = list(struct.iter_unpack("<II", file.read(8 * n)))
        self.starts = [0]
        for size, _ in self.sizes:
            self.starts.append(self.starts[-1] + size)

    def frame(self, number: int) -> bytes:
        self.file.seek(self.starts[number])
        return zstandard.ZstdDecompressor().decompress(self.file.read(self.sizes[number][0]))

    def record(self, key: str) -> bytes:
        """The record with this id, read from its frame alone."""
        self.file.seek(self.starts[-2] + 8)
        index = json.loads(zstandard.ZstdDecompressor().decompress(self.file.read(self.sizes[-1][0] - 8)))
        number, offset, size = index[key]
        return self.frame(number)[offset : offset + size]

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """Header fields and payload of every record, frame by frame."""
        for number in range(len(self.sizes) - 1):
            data, at = self.frame(number), 0
            while at < len(data):
                fields, block, at = parse_record(data, at)
                yield fields, block.partition(b"\r\n\r\n")[2]


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """``(fields, block, end)`` of the record that begins at ``at``."""
    head = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
    end = head + 4 + int(fields["Content-Length"])
    return fields, data[head + 4 : end], end + 4


def write_archives(
    pages: DataFrame, folder: str, least_revisit: int = 0, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write all rows below ``folder``; returns ``path, n_records, n_bytes`` of each bundle.

    A null payload is empty. Of equal payloads of at least ``least_revisit`` bytes, rows
    with the smallest id are responses and the others revisits. Where no id is known, all
    are responses.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("content", F.sha2("html", 256))
    # One row for each payload that repeats. Written out, it leaves both sides of the join as
    # plain exchanges, which Spark splits where one payload has very many pages.
    first = rows.groupBy("content").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")) & (F.octet_length("html") >= least_revisit)
    rows = rows.join(first, "content", "left").select("page_id", "url", "html", "first", revisits.alias("revisit"))

    def write(batches):
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        task, number, bundle = TaskContext.get().taskAttemptId(), 0, BundleWriter()

        def close():
            path = f"{base}/pages-{task:08d}-{number:04d}.warc.zst"
            data = bundle.finish()
            with files.open_output_stream(path, compression=None) as out:
                out.write(data)
            return pa.RecordBatch.from_pylist([{"path": path, "n_records": n_records, "n_bytes": len(data)}])

        n_records = 0
        for batch in batches:
            for page_id, url, html, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle.add(record_id(page_id), warc_record(page_id, url, html.encode(), refers_to, revisit, date))
                n_records += 1
                if bundle.size() >= BUNDLE_BYTES:
                    yield close()
                    number, n_records, bundle = number + 1, 0, BundleWriter()
        if n_records:
            yield close()

    return rows.mapInArrow(write, "path string, n_records long, n_bytes long").checkpoint()


def read_archives(bundles: DataFrame, folder: str) -> DataFrame:
    """One row per record of the ``bundles`` that ``write_archives`` reported: ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and
    ``payload`` (null for revisits). A payload that doesn't match its digest is an error."""

    def read(batches):
        files, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_input_file(path) as file:
                    rows, size = [], 0
                    for fields, payload in BundleReader(file).records():
                        rows.append(_row(fields, payload))
                        size += len(payload)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    kind = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    spread = int(bundles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bundles.select("path").repartition(spread).mapInArrow(read, kind)


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _row(fields: dict[str, str], payload: bytes) -> dict:
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = {k: int(fields[f]) if f in fields else None for k, f in (("page_id", "X-Page-ID"), ("refers_to", "X-Refers-To-Page"), ("payload_bytes", "X-Payload-Length"))}
    return number | {"url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_digest": digest, "payload": None if revisit else payload}


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record says."""
    folder = shared_dir(spark, f"archives-{uuid.uuid4().hex}")
    bundles = write_archives(read_input(spark, data_dir, "pages"), folder)
    return read_archives(bundles, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
