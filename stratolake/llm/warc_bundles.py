"""Seekable Zstandard bundles of WARC records.

Records are grouped into independent compressed frames.  A seek table at the
end of each bundle (in a frame that ordinary decoders skip) lists the frames'
sizes, and an index maps every record to its frame and its offset inside, so
one record can be read without the rest.

Equal payloads are stored once: the page with the largest id keeps the
response, and the others are revisit records that refer to it.

Bundles go to a folder that driver and executors share, under names that no
other task or attempt uses.  Only files named in the index belong to the
archive; a task that is run again leaves an unnamed file behind.

Defined results: a null page is archived with an empty payload, and empty
payloads are equal to each other; a null address is written as an empty one;
rows without an id are left out; an empty table gives an archive without files.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.settings import shared_dir, staged
from stratolake.sources import tables

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 27
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id BIGINT, path STRING, frame_start BIGINT, frame_size BIGINT, offset BIGINT"
_RECORDS = "page_id BIGINT, record_type STRING, refers_to BIGINT, payload_digest STRING, payload_bytes BIGINT, payload BINARY"


def record_name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, which tell the payload's length, without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {urllib.parse.quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers += [f"WARC-Refers-To: {record_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def read_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at an offset of a decompressed frame, and where it ends."""
    split = data.index(b"\r\n\r\n", at)
    headers = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
    start, size = split + 4, int(headers["Content-Length"])
    http, _, payload = data[start : start + size].partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    number = lambda name: int(headers[name].rpartition(":")[2][:-1]) if name in headers else None
    record = {
        "page_id": number("WARC-Record-ID"),
        "record_type": headers["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": length,
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }
    return record, start + size + 4


class Bundle:
    """One bundle file being written: add records, then close it to get their index rows."""

    def __init__(self, folder: str):
        store, root = fs.FileSystem.from_uri(folder)
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self._file = store.open_output_stream(f"{root}/{self.path.rpartition('/')[2]}", compression=None)
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._frame, self._held, self._size = [], [], 0
        self._frames: list[tuple[int, int]] = []
        self._index: list[tuple] = []
        self.written = 0

    def add(self, page_id: int, record: bytes) -> None:
        self._held.append((page_id, self._size))
        self._frame.append(record)
        self._size += len(record)
        if self._size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self._frame:
            packed = self._compressor.compress(b"".join(self._frame))
            self._file.write(packed)
            self._index += [(page, self.path, self.written, len(packed), offset) for page, offset in self._held]
            self._frames.append((len(packed), self._size))
            self.written += len(packed)
            self._frame, self._held, self._size = [], [], 0

    def close(self) -> list[tuple]:
        """End the file with its seek table; returns (page_id, path, frame_start, frame_size, offset) per record."""
        self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames)
        table += struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._file.close()
        return self._index


def seek_table(path: str) -> list[tuple[int, int, int]]:
    """A bundle's frames as (start, compressed size, size), read from its last bytes."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        end = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.iter_unpack("<II", source.read_at(8 * count, end - 9 - 8 * count))
        frames, start = [], 0
        for packed, size in sizes:
            frames.append((start, packed, size))
            start += packed
        return frames


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """Pages whose payload another page keeps: page_id, refers_to."""
    digests = pages.select("page_id", F.sha2(F.coalesce(F.col("html"), F.lit("")).cast("binary"), 256).alias("digest"))
    keepers = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return digests.join(keepers, "digest").where(F.col("page_id") != F.col("refers_to")).select("page_id", "refers_to")


def write_archive(pages: DataFrame, folder: str, captured: dt.datetime) -> DataFrame:
    """Archive all pages into bundles under ``folder``; returns the index (page_id, path, frame_start, frame_size, offset)."""
    pages = pages.select("page_id", "url", "html").where(F.col("page_id").isNotNull())
    date = captured.strftime("%Y-%m-%dT%H:%M:%SZ")
    names = ["page_id", "path", "frame_start", "frame_size", "offset"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        bundle = None

        def finished(index: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c) for c in zip(*index)], names=names)

        for batch in batches:
            html = batch.column("html").cast(pa.binary())
            for page, url, refers_to, payload in zip(
                batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), batch.column("refers_to").to_pylist(), html
            ):
                bundle = bundle or Bundle(folder)
                bundle.add(page, write_record(page, url, payload.as_py() or b"", refers_to, date))
                if bundle.written >= BUNDLE_BYTES:
                    yield finished(bundle.close())
                    bundle = None
        if bundle:
            yield finished(bundle.close())

    return staged(pages.join(repeated_payloads(pages), "page_id", "left").mapInArrow(convert, _INDEX), "archive-index")


def read_archive(index: DataFrame) -> DataFrame:
    """Read all indexed records back, frame by frame on all executors; a revisit has no payload of its own."""
    frames = index.select("path", "frame_start", "frame_size").distinct()
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    data, at, records = decompressor.decompress(source.read_at(size, start)), 0, []
                while at < len(data):
                    record, at = read_record(data, at)
                    records.append(record)
                yield pa.record_batch([pa.array([r[n] for r in records], kind) for n, kind in kinds.items()], names=list(kinds))

    return frames.mapInArrow(convert, _RECORDS)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    pages = tables.read_table(spark, tables_dir, "pages")
    records = read_archive(write_archive(pages, folder, dt.datetime.now(dt.timezone.utc)))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
