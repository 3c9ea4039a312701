"""Finding benchmark items inside documents, with a few edits allowed.

Texts are compared in lower case, with every run of characters other than
letters and digits as one space. An item of ``n`` characters may differ in
``n // CHARS_PER_EDIT`` places. Cut it into one piece more than that: however
the edits fall, one piece is left whole. All pieces of all items are looked up
in one pass over a document, and around each hit the edit distance between
the item and the best matching part of the text decides.

Items without letters or digits, null ones among them, match nothing. Short
items may not be edited and match whole words only. Null texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARS_PER_EDIT = 20
# Characters of benchmark items looked up in one pass over the documents.
BLOCK_CHARS = 8_000_000

# Spaces and punctuation beyond ASCII; within ASCII, all but letters and digits are gaps.
_WIDE_GAPS = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f"
                        "\u3000-\u3003\u3008-\u301f\ufeff\uff00-\uff0f]+")
_ASCII_GAPS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> str:
    """The compared form: lower case, one space for each gap and at both ends."""
    text = (text or "").lower()
    if not text.isascii():
        text = _WIDE_GAPS.sub(" ", text)
    words = text.encode("utf-8", "replace").translate(_ASCII_GAPS).split()
    return f" {b' '.join(words).decode()} "


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length that make up the item, with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """Smallest edit distance between ``item`` and any part of ``text``, and the part's end.

    None if it exceeds ``most``. One column of the distance table is kept as
    two bit vectors, the places where it rises and falls by one (Myers), so a
    character of the text costs a few operations on integers of len(item) bits.
    """
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, distance = full, 0, len(item)
    best: tuple[int, int] | None = None
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(level | rises) & full, rises & level
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(level | up) & full, up & level
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


class ItemIndex:
    """The pieces of a block of items, ready to be found in one pass over a text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.found_by = ahocorasick.Automaton()
        for number, (_, item) in enumerate(items):
            for place, piece in pieces(item, len(item) // CHARS_PER_EDIT):
                owners = self.found_by.get(piece, None)
                if owners is None:
                    owners = []
                    self.found_by.add_word(piece, owners)
                owners.append((number, place + len(piece)))
        self.found_by.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        """The best match of each item in a text in compared form: edits, start and end."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, owners in self.found_by.iter(text):
            for number, place in owners:
                item = self.items[number][1]
                start, most = last + 1 - place, len(item) // CHARS_PER_EDIT
                if found.get(number, (1,))[0] == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if text.startswith(item, max(start, 0)) and start >= 0:
                    found[number] = 0, start, start + len(item)
                elif most:
                    low = max(0, start - most)
                    part = text[low:start + len(item) + most]
                    best = best_match(item, part, most)
                    if best and best[0] < found.get(number, (most + 1,))[0]:
                        end = low + best[1]
                        back = best_match(item[::-1], text[max(0, end - len(item) - most):end][::-1],
                                          most)
                        found[number] = best[0], end - (back[1] if back else len(item)), end
        return found


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every item found in every document: ``doc_id``, ``item_id``, ``edits``, ``start``, ``end``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. One row per pair, with the match of fewest edits; ``start`` and
    ``end`` count characters of the compared form. The items are the fixed
    side: they go to all tasks in blocks of at most ``BLOCK_CHARS``
    characters, and each block is one pass over the documents, which stay
    where they are.
    """
    spark, schema = docs.sparkSession, "doc_id long, item_id long, edits int, start int, end int"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    given = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = given.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_CHARS * 2 + 1)
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = given.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        known = sorted(((r.item_id, plain(r.text)) for r in rows if plain(r.text).strip()),
                       key=lambda x: (x[1], x[0] is None, x[0] or 0))
        if known:
            out = out.union(_scan(texts, spark.sparkContext.broadcast(known), schema))
    return out


def _scan(texts: DataFrame, known, schema: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(known.value)
        for batch in batches:
            ids, rows = batch.column(0), []
            for i, text in enumerate(batch.column(1)):
                for number, match in index.matches(plain(text.as_py())).items():
                    rows.append((ids[i].as_py(), index.items[number][0], *match))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()],
                    strict=True)], ["doc_id", "item_id", "edits", "start", "end"])

    return texts.mapInArrow(search, schema)
