"""Web archives in seekable Zstandard bundles.

Pages become WARC records, and records are grouped into Zstandard frames that
decompress on their own. A bundle is one file of such frames. Its footer is a
seek table in a skippable frame, so any Zstandard tool can still read the file
from start to end, while a reader that wants one record opens only its frame.
An index maps every record to its bundle, frame and place within the frame.

A page whose payload equals an earlier one is stored as a ``revisit`` record
that names the earlier record instead of repeating the bytes.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers of the skippable frame that holds the seek table, and of the table's own footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

#: Uncompressed bytes after which a frame is closed, and compressed bytes after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

#: Payloads shorter than this are always stored, since a revisit record would save nothing.
MIN_REVISIT_BYTES = 100

_CRLF = b"\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def _header_text(value: str) -> bytes:
    """A header value on one line, whatever the input holds."""
    return " ".join(value.split()).encode("utf-8", "replace")


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record. ``original`` is the page whose response this one revisits, if any."""
    lines = [
        b"WARC/1.1",
        b"WARC-Type: " + (b"response" if original is None else b"revisit"),
        b"WARC-Record-ID: <urn:page:%s>" % str(page_id).encode(),
        b"WARC-Date: " + date.encode(),
        b"WARC-Payload-Digest: sha256:" + digest.encode(),
        b"X-Payload-Length: %d" % len(payload),
        b"Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append(b"WARC-Target-URI: " + _header_text(url))
    if original is not None:
        lines.append(b"WARC-Refers-To: <urn:page:%d>" % original)
        lines.append(b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    block = _HTTP + (payload if original is None else b"")
    lines.append(b"Content-Length: %d" % len(block))
    return _CRLF.join(lines) + 2 * _CRLF + block + 2 * _CRLF


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the HTTP payload of one record."""
    head, _, rest = record.partition(2 * _CRLF)
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(2 * _CRLF)[2]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer of a bundle: compressed and uncompressed bytes of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """The frames that a bundle's footer lists; ``data`` may be the whole file or just its end."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    return list(struct.iter_unpack("<II", data[-9 - 8 * count : -9]))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class _Bundle:
    """A bundle being written. It gets its final name only once it is whole, so a task that dies leaves none."""

    def __init__(self, folder: str):
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.files, self.path = _open(self.name)
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = self.files.open_output_stream(self.path + ".part", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.written = 0
        self.pending: list[tuple[int | None, bytes]] = []

    def close_frame(self) -> Iterator[tuple]:
        """Write the pending records as one frame, and yield their index rows."""
        if self.pending:
            raw = b"".join(record for _, record in self.pending)
            frame = self.compressor.compress(raw)
            self.out.write(frame)
            start = 0
            for page_id, record in self.pending:
                yield page_id, self.name, self.written, len(frame), start, len(record)
                start += len(record)
            self.frames.append((len(frame), len(raw)))
            self.written += len(frame)
            self.pending = []

    def close(self) -> None:
        self.out.write(seek_table(self.frames))
        self.out.close()
        self.files.move(self.path + ".part", self.path)


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record into bundles under ``folder``, and return the index.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads
    of at least ``MIN_REVISIT_BYTES``, the smallest page_id is stored as a
    response and the others revisit it. ``folder`` is one that all executors
    share. The index is lazy: write it once, next to the bundles. Only bundles
    that the index names count; a retried task may leave others.

    A null html is an empty payload and a null url is left out. A null page_id
    is archived as a response, never revisited. Of rows that repeat a page_id
    and its payload, each becomes a response.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    repeated = (
        rows.where((F.octet_length("payload") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    marked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("original")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, size = None, 0
        for batch in batches:
            index = []
            for page_id, url, payload, digest, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bundle = bundle or _Bundle(folder)
                record = write_record(page_id, url, payload, digest, original, date)
                bundle.pending.append((page_id, record))
                size += len(record)
                if size >= FRAME_BYTES:
                    index += bundle.close_frame()
                    size = 0
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield _index_batch(index)
        if bundle:
            yield _index_batch(list(bundle.close_frame()))
            bundle.close()

    return marked.mapInArrow(write, _INDEX)


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), *[pa.int64()] * 4]
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    names = [field.split()[0] for field in _INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)


def read_archives(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, each from its own frame.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (of the full payload, also for revisits) and ``payload``
    (null for revisits). A response whose bytes do not match its digest raises.
    """
    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source, at, frame = None, None, None, b""
        for batch in batches:
            out = []
            for page_id, bundle, frame_start, frame_bytes, start, length in zip(
                *(c.to_pylist() for c in batch.columns), strict=True
            ):
                if bundle != path:
                    files, name = _open(bundle)
                    path, source, at = bundle, files.open_input_file(name), None
                if frame_start != at:
                    source.seek(frame_start)
                    frame, at = zstandard.ZstdDecompressor().decompress(source.read(frame_bytes)), frame_start
                headers, payload = read_record(frame[start : start + length])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                original = headers.get("WARC-Refers-To")
                if original is None and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"page {page_id} in {bundle} does not match its digest")
                refers_to = None if original is None else int(original.removeprefix("<urn:page:").removesuffix(">"))
                out.append((page_id, headers["WARC-Type"], refers_to, int(headers["X-Payload-Length"]), digest, payload if original is None else None))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in schema.split(", ")]
            )

    # Rows of one frame stay together and in order, so each frame is read once.
    by_frame = index.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "record_start")
    return by_frame.select(*[f.split()[0] for f in _INDEX.split(", ")]).mapInArrow(read, schema)
