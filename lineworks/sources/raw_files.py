"""Whole files held as bytes, split into lines.

For files that arrive as rows of ``path`` and ``content``, from an archive
table or from Spark's ``binaryFile`` source, where Spark's own text reader
can't be used. Files are unpacked and split in the tasks that hold them, a
piece at a time, so a small compressed file may expand to any size.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import is_hidden_path

PIECE_BYTES = 4 << 20


def _bzip2_pieces(content: bytes) -> Iterator[bytes]:
    """All members. Whatever follows the last one must be a member too."""
    while content:
        member = bz2.BZ2Decompressor()
        piece = member.decompress(content, PIECE_BYTES)
        while not member.eof:
            if not piece:
                raise EOFError("the last member has no end")
            yield piece
            piece = member.decompress(b"", PIECE_BYTES)
        yield piece
        content = member.unused_data


def unpacked(path: str, content: bytes) -> Iterator[bytes]:
    """The bytes of a file, decompressed if its name ends in ``.gz`` or ``.bz2``."""
    if path.endswith(".bz2"):
        return _bzip2_pieces(content)
    file = io.BytesIO(content)
    file = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
    return iter(lambda: file.read(PIECE_BYTES), b"")


def split_lines(pieces: Iterator[bytes]) -> Iterator[list[str]]:
    """The lines of a UTF-8 file that comes in pieces, some at a time.

    A line ends at LF, CR or CR LF and nowhere else. A byte-order mark is
    dropped at the very start only.
    """
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8-sig")("replace"), translate=True)
    open_line: list[str] = []
    last = False
    while not last:
        piece = next(pieces, None)
        last = piece is None
        first, *more = decoder.decode(piece or b"", final=last).split("\n")
        open_line.append(first)
        if more:
            yield ["".join(open_line), *more[:-1]]
            open_line = [more[-1]]
    if any(open_line):
        yield ["".join(open_line)]


def _lines_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, path, content in zip(*batch.columns, strict=True):
            path = path.as_py()
            try:
                for lines in split_lines(unpacked(path, content.as_py())):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(file_id, len(lines)), pa.array(lines, pa.string())],
                        ["file_id", "line"])
            except (EOFError, OSError, ValueError) as error:
                raise ValueError(f"can't unpack {path}: {error}") from error


def raw_file_lines(files: DataFrame) -> DataFrame:
    """One row ``file_id, line`` for each line of the files that a directory reader would see.

    ``files`` has ``file_id``, ``path`` and ``content``. Files that are hidden,
    missing or empty have no lines. A compressed file that can't be unpacked
    fails the job.
    """
    seen = files.where(~is_hidden_path("path") & (F.octet_length("content") > 0))
    return seen.select(F.col("file_id").cast("long").alias("file_id"), "path", "content").mapInArrow(
        _lines_of_files, "file_id long, line string")
