"""Web archives packed in ZIP files, written and read in place.

An archive is a ZIP file whose members are stored without further packing:
``archive/data.warc.gz``, with each WARC record compressed by itself, and
``indexes/index.cdxj``, one line for each record with its offset and length.
Because the members are stored, a record can be read from the middle of the
ZIP file: the directory at its end gives the member's place, the index the
record's.

Of pages with the same payload, the one with the smallest id is written as a
``response`` and the others as ``revisit`` records that name it, without the
payload. Pages without an id refer to the smallest id there is, and are
responses if there is none. A null payload is an empty one.

Archives lie in a folder that all executors share. Each attempt at a task
writes files of its own name, and only the files of attempts that succeeded
are passed on, so lost executors leave no half-written archive in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payload bytes after which a task starts a new archive, and bytes read at once.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 4 << 20

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_PAGE_URN = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """Bare base32 SHA-1, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit if ``refers_to`` is given.

    The HTTP header of a revisit keeps the length of the payload it leaves out.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_PAGE_URN}{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <{_PAGE_URN}{refers_to}>")
        head.append("WARC-Profile: "
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Id, type, digest, payload length and reference of a record, and its payload if it has one."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, rest = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    length = int(http.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0])

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(_PAGE_URN)
        return int(number) if number else None

    response = fields["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "payload_digest": payload_digest(rest) if response
            else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": len(rest) if response else length,
            "refers_to": page("WARC-Refers-To"), "payload": rest if response else None}


class StoredMembers:
    """The members of a ZIP file that are stored as they are, for reading in place.

    Reads the directory at the end of the file, in its 64-bit form where the
    file is large, and nothing else until a member is asked for.
    """

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        tail_at = max(0, size - 65_557)
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, offset = struct.unpack("<HII", tail[end + 10:end + 20])
        locator = tail[end - 20:end] if end >= 20 else b""
        if locator[:4] == b"PK\x06\x07":
            end64 = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
            count, length, offset = struct.unpack("<QQQ", end64[32:56])
        self.places = self._directory(file.read_at(length, offset), count)

    @staticmethod
    def _directory(data: bytes, count: int) -> dict[str, tuple[int, int]]:
        """Header offset and size of each stored member."""
        places, at = {}, 0
        for _ in range(count):
            method, = struct.unpack("<H", data[at + 10:at + 12])
            packed, size, name, extra, comment = struct.unpack("<IIHHH", data[at + 20:at + 34])
            offset, = struct.unpack("<I", data[at + 42:at + 46])
            more, fields = data[at + 46 + name:at + 46 + name + extra], 0
            while fields + 4 <= len(more):
                kind, length = struct.unpack("<HH", more[fields:fields + 4])
                if kind == 1:  # sizes and offset that need 64 bits, in this order
                    wide = iter(struct.unpack(f"<{length // 8}Q", more[
                        fields + 4:fields + 4 + length // 8 * 8]))
                    size = next(wide) if size == 0xFFFFFFFF else size
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    offset = next(wide) if offset == 0xFFFFFFFF else offset
                fields += 4 + length
            if method == 0:
                places[data[at + 46:at + 46 + name].decode("utf-8", "replace")] = offset, size
            at += 46 + name + extra + comment
        return places

    def span(self, member: str) -> tuple[int, int]:
        """Where in the file the member's bytes begin, and how many there are."""
        offset, size = self.places[member]
        name, extra = struct.unpack("<HH", self.file.read_at(4, offset + 26))
        return offset + 30 + name + extra, size


class _ArchiveWriter:
    """Writes records into one archive and its index behind them."""

    def __init__(self, folder: str, date: str):
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        self.path, self.date, self.lines, self.at = f"{folder.rstrip('/')}/{name}", date, [], 0
        self.sink = system.open_output_stream(f"{base}/{name}")
        self.archive = zipfile.ZipFile(self.sink, "w", zipfile.ZIP_STORED)
        self.data = self.archive.open(DATA, "w", force_zip64=True)

    def add(self, page_id: int | None, url: str | None, payload: bytes, first: int | None) -> None:
        packed = gzip.compress(record(page_id, url, payload, first, self.date), 6, mtime=0)
        self.data.write(packed)
        self.lines.append(json.dumps({"offset": self.at, "length": len(packed)}))
        self.at += len(packed)

    def close(self) -> tuple[str, int]:
        self.data.close()
        self.archive.writestr(INDEX, "\n".join(self.lines))
        self.archive.close()
        self.sink.close()
        return self.path, len(self.lines)


def write_archives(pages: DataFrame, folder: str,
                   date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as archives in ``folder``; returns their ``path`` and number of ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Which page of a payload
    is the response is settled on digests and ids alone; the pages themselves
    then meet only the rows that name their own id.

    Writing happens whenever the result is computed, so keep it before using
    it more than once.
    """
    content = F.coalesce("html", F.lit(""))
    digests = pages.select(F.col("page_id").cast("long").alias("page_id"),
                           F.sha2(content, 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = (digests.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("first"))
                                                     & F.col("first").isNotNull())
                .select(F.concat_ws("/", "digest", "page_id").alias("key"), "first").distinct())
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         content.alias("html"))
            .withColumn("key", F.concat_ws("/", F.sha2("html", 256), "page_id"))
            .join(revisits, "key", "left").select("page_id", "url", "html", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for page_id, url, html, first in zip(*(batch.column(i) for i in range(4)),
                                                 strict=True):
                writer = writer or _ArchiveWriter(folder, date)
                writer.add(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(),
                           first.as_py())
                if writer.at >= ARCHIVE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())],
                                         ["path", "records"])

    return rows.mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path``, without unpacking an archive.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (both of the
    whole payload, also for revisits), ``record_type``, ``refers_to`` and
    ``payload``, null for revisits. One task reads an archive's directory and
    index; the records are then read range by range, spread over all tasks.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with closing(_open(path)) as file:
                    members = StoredMembers(file)
                    start, size = members.span(INDEX)
                    base, _ = members.span(DATA)
                    lines = io.BytesIO(file.read_at(size, start))
                    spans = [(e["offset"], e["length"]) for e in map(json.loads, lines)]
                rows, first = [], 0
                for i, (at, length) in enumerate(spans):
                    if i + 1 == len(spans) or at + length - spans[first][0] >= READ_BYTES:
                        rows.append((path, base + spans[first][0],
                                     [n for _, n in spans[first:i + 1]]))
                        first = i + 1
                columns = list(zip(*rows, strict=True)) or [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.list_(pa.int64()))], ["path", "start", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with closing(_open(row["path"])) as file:
                    data = memoryview(file.read_at(sum(row["lengths"]), row["start"]))
                records, at = [], 0
                for length in row["lengths"]:
                    records.append(parse_record(gzip.decompress(data[at:at + length])))
                    at += length
                yield pa.RecordBatch.from_pylist(records, schema=pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload", pa.binary())]))

    spans = archives.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>")
    # The ranges are tiny rows that stand for much data, so their number of
    # partitions is fixed: merged by size, they would all go to one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spans.repartition(tasks, "path", "start").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def _open(path: str) -> pa.NativeFile:
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)
