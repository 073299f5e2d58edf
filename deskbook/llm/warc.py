"""Web archives in WARC format, each with its own Zstandard dictionary.

An archive starts with a skippable frame that holds a dictionary trained on its
own records; every record after it is one frame compressed with that
dictionary, so a reader can jump to any record and needs no other file. Pages
with the payload of an earlier page become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.llm.shared import slices, stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10

#: Bytes of records that a dictionary is trained on, spread evenly over the archive.
TRAINING_BYTES = 4 << 20

#: Bytes of records before compression after which an archive is closed.
ARCHIVE_BYTES = 32 << 20

_RECORD_ID = "<urn:page:{}>"


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, size: int, refers_to: int | None,
            date: str) -> bytes:
    """A response record with the page's payload, or a revisit record with its HTTP headers alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_RECORD_ID.format('' if page_id is None else page_id)}", f"WARC-Date: {date}",
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}"]
        html = b""
    head.append(f"Content-Length: {len(http) + len(html)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + html + b"\r\n\r\n"


def _write_archive(out: io.RawIOBase, records: list[bytes]) -> None:
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step])
    except zstandard.ZstdError:  # too few or too uniform records to learn from
        trained = zstandard.ZstdCompressionDict(b"", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held = zstandard.ZstdCompressor().compress(trained.as_bytes())
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained if len(trained) else None)
    for record in records:
        out.write(packer.compress(record))


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Archive every row of ``pages`` under ``folder``; returns ``path, records``, one row per archive.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with
    the smallest key is the response and the others refer to it; rows that
    repeat that key are responses too. A null payload is empty, a null URL is
    ``about:blank``, and a row without key is a response without a number. A
    task that runs again writes the same files under the same names.
    """
    payload = F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))
    sums = pages.select(F.col(key).alias("page"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    sums = sums.where(F.col("size") >= revisit_from)
    shared = stored(sums.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "refers_to"), "shared-payloads")
    copies = sums.join(shared, "digest").where("page > refers_to").select("page", "digest", "refers_to").distinct()
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"), F.col(html).alias("html"),
                        F.sha1(payload).alias("digest")).join(copies, ["page", "digest"], "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        part, records, size, done = TaskContext.get().partitionId(), [], 0, []

        def close() -> None:
            name = f"part-{part:06d}-{len(done):04d}.warc.zst"
            draft = f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"
            with target.open_output_stream(draft, compression=None) as out:
                _write_archive(out, records)
            target.move(draft, f"{root}/{name}")
            done.append((f"{folder}/{name}", len(records)))

        for batch in batches:
            for piece in slices(batch, "html"):
                for page, address, text, refers_to in zip(*(c.to_pylist() for c in piece.columns)):
                    body = (text or "").encode()
                    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    records.append(_record(page, address, body, digest, len(body), refers_to, date))
                    size += len(records[-1])
                    if size >= ARCHIVE_BYTES:
                        close()
                        records, size = [], 0
        if records:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    return stored(rows.select("page", "url", "html", "refers_to").mapInArrow(write, "path string, records long"),
                  "archives")


def _records(data: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, read as a stream."""
    magic, size = struct.unpack("<II", data.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    held = zstandard.ZstdDecompressor().decompress(data.read(size), max_output_size=1 << 26)
    known = zstandard.ZstdCompressionDict(held) if held else None
    with zstandard.ZstdDecompressor(dict_data=known).stream_reader(data, read_across_frames=True) as frames:
        lines = io.BufferedReader(frames, 1 << 20)
        while version := lines.readline():
            if version.strip() != b"WARC/1.1":
                raise ValueError("a record begins with something else than its version")
            head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(lines.readline, b"\r\n"))
            block = lines.read(int(head["Content-Length"]))
            lines.read(4)
            yield head, block


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives (column ``path``) back.

    Returns one row per record: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to, url, html``. A revisit has no payload of its own,
    so its ``html`` is null and its size comes from the HTTP headers. A payload
    that does not have the digest it was stored with fails the job.
    """
    def number(record_id: str | None) -> int | None:
        digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(),
                                                             pa.int64(), pa.string(), pa.string()))],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"])

        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            source, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with source.open_input_stream(name, compression=None) as data:
                for head, block in _records(data):
                    http, _, html = block.partition(b"\r\n\r\n")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and base64.b32encode(hashlib.sha1(html).digest()).decode() != digest:
                        raise ValueError(f"{path}: {head['WARC-Record-ID']} does not match its digest")
                    rows.append((number(head["WARC-Record-ID"]), length, digest, kind, number(head.get("WARC-Refers-To")),
                                 head["WARC-Target-URI"], html.decode() if kind == "response" else None))
                    size += len(html)
                    if size > 8 << 20:
                        yield emit(rows)
                        rows, size = [], 0
            if rows:
                yield emit(rows)

    return (archives.select("path").repartition(max(1, archives.count()), "path")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                              "refers_to long, url string, html string"))
