"""Web archives: WARC records in seekable Zstandard bundles.

A bundle is a row group of WARC records, cut into independent Zstandard frames, with the seek table of Zstandard's
seekable format as its last frame. An index maps each record's id to its frame and its offset within that frame, so one
record is read by decompressing one frame. ``zstd -d`` turns a bundle into a plain WARC file.

Bundles are rows of a table, written by Spark: any store that Spark reaches will do, a lost task is run again without
leaving half a file, and :func:`record_at` needs only a bundle's bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of records after which a frame is closed, and after which a bundle is.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 16 << 20

#: Marks of the seekable format: the skippable frame that holds the table, and the table's last four bytes.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

BUNDLE = "bundle binary, records array<struct<page_id:long,frame:int,offset:int>>"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record holding the same payload.

    Headers that the payload's reader needs are kept in a revisit too: its digest and its length. ``date`` is in UTC, as
    ``2024-05-31T23:59:59Z``.
    """
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        payload = b""
    headers.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def read_record(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The headers and content of the record at an offset, and the offset of the next."""
    end = data.index(b"\r\n\r\n", offset)
    headers = dict(line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:])
    start = end + 4
    stop = start + int(headers["Content-Length"])
    return headers, data[start:stop], stop + 4


class BundleWriter:
    """Collects records into frames, and closes the bundle with its seek table."""

    def __init__(self) -> None:
        self.frames: list[tuple[int, int]] = []  # compressed and plain length of each
        self.done, self.open = bytearray(), bytearray()
        self.records: list[dict] = []
        self._compressor = zstandard.ZstdCompressor(level=3)

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append({"page_id": page_id, "frame": len(self.frames), "offset": len(self.open)})
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            frame = self._compressor.compress(bytes(self.open))
            self.frames.append((len(frame), len(self.open)))
            self.done += frame
            self.open = bytearray()

    def finish(self) -> bytes:
        self._close_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        return bytes(self.done) + struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer


def read_frames(bundle: bytes) -> list[tuple[int, int, int]]:
    """The start, compressed length and plain length of each frame, from the seek table at the bundle's end."""
    count, _, mark = struct.unpack("<IBI", bundle[-9:])
    if mark != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    start, frames = 0, []
    for compressed, plain in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        frames.append((start, compressed, plain))
        start += compressed
    return frames


def read_frame(bundle: bytes, frame: tuple[int, int, int]) -> bytes:
    """The records in one frame."""
    start, compressed, plain = frame
    return zstandard.ZstdDecompressor().decompress(bundle[start : start + compressed], max_output_size=plain)


def record_at(bundle: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; only its frame is decompressed."""
    return read_record(read_frame(bundle, read_frames(bundle)[frame]), offset)[:2]


def archive_pages(pages: DataFrame, date: datetime | None = None) -> DataFrame:
    """Write pages into bundles: ``bundle`` and the index of its ``records``.

    ``pages`` needs ``page_id, url, html``; other columns are ignored. The payload is the html in UTF-8, null being empty.
    Of the pages with equal payloads the one with the smallest ``page_id`` is the response and the others revisit it;
    rows that repeat that page's id as well are responses, too, and so are rows without an id if none has one.

    ``date`` is when the pages were fetched, by default now. All records carry it, also those that a repeated task writes.
    """
    written_at = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    # Only copies need the join's answer. Spark sends it to the pages if few payloads repeat, else it shuffles the pages.
    repeated = first.where(F.col("copies") > 1).select("digest", "first")
    marked = known.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, size = BundleWriter(), 0
        for batch in batches:
            for page_id, url, content, refers_to in zip(*(column for column in batch.columns)):
                record = write_record(page_id.as_py(), url.as_py(), content.as_py(), refers_to.as_py(), written_at)
                writer.add(page_id.as_py(), record)
                size += len(record)
                if size >= BUNDLE_BYTES:
                    yield _bundle_row(writer)
                    writer, size = BundleWriter(), 0
        if writer.records:
            yield _bundle_row(writer)

    return marked.mapInArrow(bundles, BUNDLE)


def _bundle_row(writer: BundleWriter) -> pa.RecordBatch:
    place = pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [pa.array([writer.finish()], pa.binary()), pa.array([writer.records], place)], ["bundle", "records"]
    )


def read_archive(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Length and digest are those of the full payload: measured on a response, and taken from the headers of a revisit.
    """

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.column(0):
                data, rows = bundle.as_py(), []
                for frame in read_frames(data):
                    plain, at = read_frame(data, frame), 0
                    while at < len(plain):
                        headers, content, at = read_record(plain, at)
                        kind = headers["WARC-Type"]
                        revisit = kind == "revisit"
                        rows.append(
                            {
                                "page_id": page(headers["WARC-Record-ID"]),
                                "payload_bytes": int(headers["X-Payload-Length"]) if revisit else len(content),
                                "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:")
                                if revisit
                                else payload_digest(content),
                                "record_type": kind,
                                "refers_to": page(headers.get("WARC-Refers-To")),
                            }
                        )
                yield pa.RecordBatch.from_pylist(rows, schema)

    number, text = pa.int64(), pa.string()
    schema = pa.schema(
        [("page_id", number), ("payload_bytes", number), ("payload_digest", text), ("record_type", text), ("refers_to", number)]
    )
    return bundles.select("bundle").mapInArrow(
        records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
