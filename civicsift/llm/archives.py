"""Web archives in seekable Zstandard files.

Records are WARC 1.1.  An archive groups them into independent Zstandard
frames of about ``FRAME_BYTES`` and ends in a seek table (a skippable frame
with the size of every frame before and after decompression), so any tool that
reads Zstandard reads the whole file and a reader with the index opens one
frame.  The index maps each record to its archive, its frame, and its offset
and length within the decompressed frame.

Of records with equal payloads of at least ``MIN_REVISIT_BYTES``, only the one
with the smallest id stores the payload; the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.storage import byte_slices, new_file, open_folder, run_folder, stored

FRAME_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100
WARC_DATE = "2024-01-01T00:00:00Z"

# Magic numbers of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

INDEX_SCHEMA = (
    "page_id long, archive string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def find_revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload another page with a smaller id already holds.

    ``pages`` has ``page_id``, ``digest`` and ``payload_bytes``.
    """
    large = pages.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("page_id", "digest").agg(
        F.first("payload_bytes").alias("payload_bytes")
    )
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return large.join(first, "digest").where(F.col("page_id") > F.col("refers_to")).select(
        "page_id", "digest", "refers_to"
    )


def warc_record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One record: the HTTP response, or for a revisit its headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {WARC_DATE}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record; a payload that does not match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    found = {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }
    if found["payload"] is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {found['page_id']} does not match its digest")
    return found


class ArchiveWriter:
    """Writes records into frames and ends the file with the seek table."""

    def __init__(self, folder: str):
        self.name, self.out = new_file(folder, "pages", ".warc.zst")
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.start = 0
        self.held: list[bytes] = []
        self.size = 0
        self.waiting: list[tuple] = []

    def add(self, page_id, record: bytes) -> Iterator[tuple]:
        """Add a record; yields index rows of the frame that it fills."""
        self.waiting.append((page_id, self.size, len(record)))
        self.held.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            yield from self.end_frame()

    def end_frame(self) -> Iterator[tuple]:
        if not self.held:
            return
        packed = self.packer.compress(b"".join(self.held))
        self.out.write(packed)
        for page_id, start, length in self.waiting:
            yield page_id, self.name, len(self.frames), self.start, len(packed), start, length
        self.frames.append((len(packed), self.size))
        self.start += len(packed)
        self.held, self.waiting, self.size = [], [], 0

    def close(self) -> Iterator[tuple]:
        yield from self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """(packed size, plain size) of each frame, from the end of an archive."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    return list(struct.iter_unpack("<II", data[-9 - 8 * count : -9]))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` and return the stored index.

    Needs ``page_id``, ``url`` and ``html``; other columns are left out.  Null
    html is an empty payload, a null id gives a record without one, and rows
    that share an id each get a record.  An empty table gives an empty index.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest")
    )
    revisits = find_revisits(rows.select("page_id", "digest", F.octet_length("html").alias("payload_bytes")))
    revisits = stored(revisits, f"{folder}/revisits")
    records = rows.join(revisits, ["page_id", "digest"], "left")
    names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
    places = pa.schema([(n, pa.string() if n == "archive" else pa.int32() if n == "frame" else pa.int64()) for n in names])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        packed = lambda found: pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in found], schema=places)
        for batch in batches:
            for part in byte_slices(batch, "html"):
                writer = writer or ArchiveWriter(f"{folder}/archives")
                found: list[tuple] = []
                for page_id, url, text, digest, refers_to in zip(
                    *(part.column(n).to_pylist() for n in ("page_id", "url", "html", "digest", "refers_to"))
                ):
                    found += writer.add(page_id, warc_record(page_id, url, text.encode(), digest, refers_to))
                yield packed(found)
        if writer:
            yield packed(list(writer.close()))

    return stored(records.mapInArrow(write, INDEX_SCHEMA), f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names: all of them, or any selection of its rows.

    Each task opens only the frames that its rows need.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_frame = index.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame", "record_start")
    long, text = pa.int64(), pa.string()
    fields = pa.schema([
        ("page_id", long), ("url", text), ("record_type", text), ("refers_to", long),
        ("payload_bytes", long), ("payload_digest", text), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(f"{folder}/archives")
        opened, frame, plain = (None, None), None, b""
        for batch in batches:
            found, size = [], 0
            for row in batch.to_pylist():
                if opened[0] != row["archive"]:
                    opened, frame = (row["archive"], files.open_input_file(f"{path}/{row['archive']}")), None
                if frame != row["frame"]:
                    opened[1].seek(row["frame_start"])
                    plain = zstandard.ZstdDecompressor().decompress(opened[1].read(row["frame_bytes"]))
                    frame = row["frame"]
                found.append(parse_record(plain[row["record_start"] : row["record_start"] + row["record_bytes"]]))
                size += row["record_bytes"]
                if size >= 4 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema=fields)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=fields)

    return by_frame.mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame) -> tuple[DataFrame, str]:
    """Write ``pages`` to new archives in shared storage: the index, and the folder."""
    folder = run_folder(pages.sparkSession, "archives")
    return write_archives(pages, folder), folder
