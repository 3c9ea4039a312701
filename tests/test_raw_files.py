"""Whole files as lines, compressed or not, against splitting them in plain Python."""

from __future__ import annotations

import bz2
import gzip
import os
import re

import pytest

from lineworks.plans import reports
from lineworks.sources.raw_files import raw_file_lines, split_lines

FILES = "file_id long, path string, content binary"


def lines_of(path, content):
    if path.endswith(".gz"):
        content = gzip.decompress(content)
    elif path.endswith(".bz2"):
        content = bz2.decompress(content)
    text = content.decode().removeprefix("\ufeff")
    found = re.split("\r\n|\r|\n", text)
    return found[:-1] if found[-1] == "" else found


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_stored_files(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = []
    for r in spark.read.parquet(f"{base}/text_files.parquet").collect():
        if not re.search("/[_.]", re.sub("^[a-z]+://[^/]*", "", r.path)) and r.content:
            want += [(r.file_id, line) for line in lines_of(r.path, bytes(r.content))]
    got = [tuple(r) for r in reports.read_raw_text_files(spark, base).collect()]
    assert len(got) > 100 and sorted(got) == sorted(want)


TEXT = "\ufeffone\r\n\r\ntwo\rthree\n\n four\x0b\x0c\x85\u2028 \ufeff\r\r\nlast"
LINES = ["one", "", "two", "three", "", " four\x0b\x0c\x85\u2028 \ufeff", "", "last"]


def test_line_ends_whatever_the_compression(spark):
    data = TEXT.encode()
    half = len(data) // 2
    files = [(1, "h://x/a", data), (2, "h://x/a.gz", gzip.compress(data[:half]) + gzip.compress(data[half:])),
             (3, "h://x/a.bz2", bz2.compress(data[:half]) + bz2.compress(b"") + bz2.compress(data[half:])),
             (4, "h://_x/b", b"\n"), (5, "h://x/_b/c", b"hidden"), (6, "h://x/.c", b"hidden"),
             (7, "h://x/d", None), (8, "h://x/d", b""), (9, "h://x/e.gz", gzip.compress(b"")),
             (10, "h://x/f", b"\xef\xbb\xbf"), (11, "h://x/g", b"\r"), (12, "h://x/h", "é".encode() * 9)]
    got: dict[int, list] = {}
    for r in raw_file_lines(spark.createDataFrame(files, FILES)).collect():
        got.setdefault(r.file_id, []).append(r.line)
    assert got == {1: LINES, 2: LINES, 3: LINES, 4: [""], 11: [""], 12: ["é" * 9]}


@pytest.mark.parametrize("size", range(1, 12))
def test_pieces_may_cut_anywhere(size):
    data = TEXT.encode()
    pieces = iter([data[at:at + size] for at in range(0, len(data), size)])
    assert [line for lines in split_lines(pieces) for line in lines] == LINES


@pytest.mark.parametrize("path, content", [
    ("a.gz", gzip.compress(b"text" * 99)[:-9]), ("a.gz", b"text"), ("a.bz2", bz2.compress(b"text")[:-3]),
    ("a.bz2", b"text"), ("a.bz2", bz2.compress(b"text") + b"damaged"), ("a.gz", gzip.compress(b"x") + b"?")])
def test_damaged_files_fail_the_job(spark, path, content):
    with pytest.raises(Exception, match=f"can't unpack {path}"):
        raw_file_lines(spark.createDataFrame([(1, path, content)], FILES)).collect()
