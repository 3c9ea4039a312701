"""Removing long passages that occur more than once, to the byte.

A passage of ``SHORTEST`` bytes is repeated when the same bytes also start
anywhere else, in another document or in the same one. All such passages are
found, wherever they begin, without comparing documents with each other:

1. Of the short strings in a passage, the one with the smallest hash is its
   anchor. Equal passages have equal anchors at the same place, so passages
   are only looked for among equal anchors. Neighbouring passages mostly share
   an anchor and are handled together, as one stretch.
2. A stretch that occurs again as a whole is settled by its hash.
3. Other stretches with the same anchor may agree in part. Sorted by the text
   that follows the anchor they form a suffix array. A scan with a stack over
   the common prefix lengths of neighbours gives the intervals of suffixes that
   share a prefix, as a tree. Within an interval, the same scan over the text
   before the anchor shows how far its members extend to the left alike and
   where they begin to differ: that is a maximal repeat, reported with all its
   occurrences.
4. Anchors with very many different stretches, such as the borders of a
   passage that a third of all documents share, would make one huge array.
   Their passages are compared through hashes instead, which spreads them over
   all tasks: first a few neighbouring ones together, and one by one where
   those differ.

Null texts are empty. Rows repeated in the table repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.shingles import _BASE, _DOWN, _UP, _powers, mixed, slices
from lineworks.llm.tables import stored

SHORTEST = 200
ANCHOR = 64
# Different stretches at one anchor up to which they are sorted together, about 4 MB of text.
ARRAY_ROWS = 10_000
# Places are packed into 24 bits beside 40 bits of hash.
# Neighbouring passages at a crowded anchor that are compared together.
TOGETHER = 16
LONGEST_PART = (1 << 24) - SHORTEST

_STRETCH = "key long, anchor long, at int, low int, high int, content long"
_FLAGS = "key long, anchor long, at int, low int, high int, whole boolean, sorted boolean, crowded boolean"
_SPANS = "key long, start int, stop int"


class Hashes:
    """Hashes of any part of a byte string, by differences of running sums."""

    def __init__(self, data: np.ndarray):
        self.down = _DOWN if len(data) < len(_DOWN) else _powers(len(data) + 1, _DOWN[1])
        up = _UP if len(data) < len(_UP) else _powers(len(data) + 1, _BASE)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.down[starts])

    def of_length(self, n: int) -> np.ndarray:
        """Hashes of the strings of ``n`` bytes from every place."""
        last = max(0, len(self.sums) - n)
        return mixed((self.sums[n:] - self.sums[:last]) * self.down[:last])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of passages with a common anchor, in texts laid end to end.

    Returns for each run its text, anchor hash, the places of the anchor and
    of the first and the last passage in the text, and a hash of all bytes the
    run covers.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < SHORTEST:
        return (empty,) * 6
    hashes = Hashes(data)
    grams = hashes.of_length(ANCHOR)
    places = np.arange(len(grams), dtype=np.uint64)
    least = _smallest((grams & ~np.uint64(0xFFFFFF)) | places, SHORTEST - ANCHOR + 1)
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[:len(at)]
    inside = np.arange(len(at)) + SHORTEST <= borders[text + 1]
    new = np.append(True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1]))
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(at)) - 1
    low, high = low[inside[low]], high[inside[low]]
    at, text = at[low], text[low]
    content = mixed(hashes.of(low, high + SHORTEST) + (at - low).astype(np.uint64) * _BASE)
    start = borders[text]
    return text, grams[at].astype(np.int64), at - start, low - start, high - start, content.astype(
        np.int64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _STRETCH.split(", ")]
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for first, data, borders in slices(batch.column(1)):
            for base in range(0, max(1, len(data)), LONGEST_PART):
                part = data[base:base + LONGEST_PART + SHORTEST - 1]
                ends = borders if len(data) <= LONGEST_PART else np.array([0, len(part)])
                text, anchor, *places, content = stretches(part, ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first + text]), pa.array(anchor),
                     *[pa.array((p + base).astype(np.int32)) for p in places], pa.array(content)],
                    names)


def _settle(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Flag the stretches that occur again or share their anchor with different ones.

    Rows come sorted by anchor and content. An anchor is looked at as a whole
    while it has few rows; beyond that its rows are passed on as they come.
    ``most`` is the number of different stretches that are sorted together.
    """
    rest, before, crowded = None, None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        anchor = rows["anchor"].to_numpy()
        cut = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if anchor[0] != anchor[-1] else 0
        if len(anchor) - cut > 4 * most or anchor[-1] == crowded:
            crowded, cut = anchor[-1], len(anchor) - 1
        if cut:
            yield _flag(rows.slice(0, cut), before, rows.slice(cut, 1), crowded, most)
            before = rows.slice(cut - 1, 1)
        rest = rows.slice(cut)
    if rest is not None and rest.num_rows:
        yield _flag(rest, before, None, crowded, most)


def _flag(rows: pa.Table, before: pa.Table | None, after: pa.Table | None,
          crowded: int | None, most: int) -> pa.RecordBatch:
    anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()

    def equal(name: str, values: np.ndarray) -> np.ndarray:
        """Whether each row and the next agree, with the rows around these at both ends."""
        first = before is not None and before[name][0].as_py() == values[0]
        last = after is not None and after[name][0].as_py() == values[-1]
        return np.concatenate([[first], values[1:] == values[:-1], [last]])

    with_next = equal("anchor", anchor)
    same = with_next & equal("content", content)
    whole, first = same[:-1] | same[1:], ~same[:-1]
    group = np.cumsum(np.append(True, ~with_next[1:-1])) - 1
    variants = np.bincount(group, first)[group]
    crowd = (variants > most) | (anchor == crowded if crowded is not None else False)
    several = (variants > 1) | crowd
    keep = whole | (first & several)
    columns = [rows[c].combine_chunks() for c in ("key", "anchor", "at", "low", "high")]
    flags = [pa.array(f) for f in (whole, first & several & ~crowd, first & crowd)]
    out = pa.RecordBatch.from_arrays([*columns, *flags], [c.split()[0] for c in _FLAGS.split(", ")])
    return out.filter(pa.array(keep))


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals of a sorted list: prefix length, first and last place.

    ``common[i]`` is the length of the prefix that places ``i`` and ``i + 1``
    share. An interval is as wide as its prefix allows; intervals of less than
    ``least`` are left out. One pass with a stack of open intervals.
    """
    open_now: list[tuple[int, int]] = []
    for place, length in enumerate([*common, -1]):
        start = place
        while open_now and open_now[-1][0] > length:
            depth, start = open_now.pop()
            if depth >= least:
                yield depth, start, place
        if length >= 0 and (not open_now or open_now[-1][0] < length):
            open_now.append((length, start))


def _alike(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def maximal_repeats(after: list[bytes], before: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Repeats of at least ``SHORTEST`` bytes around one anchor, at each of their occurrences.

    ``after`` holds the suffixes from the anchor on, in order; ``before`` the
    text in front of each, reversed. All members of an interval share what
    follows the anchor. Put in order of what precedes it, each is next to the
    member with which it goes on longest to the left, before the two differ.
    Yields the place of a member and how far its repeat reaches before and
    after the anchor. Longer prefixes come first, so a repeat that reaches no
    further left than a former one lies within it and is left out.
    """
    common = [_alike(a, b) for a, b in zip(after, after[1:], strict=False)]
    rank = {i: n for n, i in enumerate(sorted(range(len(before)), key=before.__getitem__))}
    reach = [-1] * len(after)
    for right, first, last in intervals(common, ANCHOR):
        members = sorted(range(first, last + 1), key=rank.__getitem__)
        lefts = [-1, *(_alike(before[i], before[j])
                       for i, j in zip(members, members[1:], strict=False)), -1]
        for i, left, other in zip(members, lefts, lefts[1:], strict=False):
            left = max(left, other)
            if left + right >= SHORTEST and left > reach[i]:
                reach[i] = left
                yield i, left, right


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the suffix arrays, one for each anchor, as their rows come in."""
    held: list[tuple] = []
    spans: list[tuple[int, int, int]] = []

    def finish() -> None:
        for i, left, right in maximal_repeats([h[2] for h in held], [h[3] for h in held]):
            spans.append((held[i][1], held[i][4] - left, held[i][4] + right))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[0][0] != row[0]:
                finish()
                held.clear()
            held.append(row)
        yield _span_batch(spans)
        spans.clear()
    finish()
    yield _span_batch(spans)


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*spans, strict=True)) or [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)],
        ["key", "start", "stop"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around the flagged anchors; for crowded ones cut into parts, each with its hash."""
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        sorted_rows = []
        for key, text, marks in zip(keys, texts, batch.column(2), strict=True):
            data = text.as_buffer().to_pybytes()
            for m in marks.as_py():
                at, low, high = m["at"], m["low"], m["high"]
                if not m["crowded"]:
                    sorted_rows.append((m["anchor"], key, data[at:high + SHORTEST],
                                        data[low:at][::-1], at))
                    continue
                # Cut at fixed distances from the anchor, so that equal parts are cut alike.
                for near in range((at - high) // TOGETHER * TOGETHER, at - low + 1, TOGETHER):
                    start, stop = max(low, at - near - TOGETHER + 1), min(high, at - near)
                    part = data[start:stop + SHORTEST]
                    name = blake2b(part, digest_size=8).digest()
                    sorted_rows.append((int.from_bytes(name, "little", signed=True), key, part, None,
                                        start))
        columns = list(zip(*sorted_rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
            ["anchor", "key", "after", "before", "at"])


def _again(found: np.ndarray, known: int | None) -> np.ndarray:
    """Which values of a sorted list, but for the last, equal a neighbour; ``known`` came before."""
    same = found[1:] == found[:-1]
    return np.append(found[0] == known, same)[:-1] | same


def _meet_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the parts that occur again, and the single passages of the others.

    Passages have their hash as ``passage``. One of several equal parts also
    gives its passages, as settled ones, for others to meet.
    """
    rest, known = None, None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([batch]) if batch is not None else None
        if rest is not None:
            rows = rest if rows is None else pa.concat_tables([rest, rows])
        if rows is None:
            return
        name = rows["anchor"].to_numpy()
        again = _again(np.append(name, name[-1] + 1) if batch is None else name, known)
        out: list[tuple] = []
        for i, repeated in enumerate(again.tolist()):
            key, start, part = rows["key"][i].as_py(), rows["at"][i].as_py(), rows["after"][i].as_py()
            if repeated:
                out.append((None, key, start, start + len(part), True))
            if not repeated or name[i] != (name[i - 1] if i else known):
                hashes = Hashes(np.frombuffer(part, np.uint8)).of_length(SHORTEST).astype(np.int64)
                out += [(h, key, start + j, start + j + SHORTEST, repeated)
                        for j, h in enumerate(hashes.tolist())]
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
            ["passage", "key", "start", "stop", "settled"])
        known = name[len(again) - 1] if len(again) else known
        rest = rows.slice(len(again))


def _meet_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open passages whose hash the row before or after has too; only one row is ever held."""
    rest, known = None, None
    for batch in chain(batches, [None]):
        rows = pa.Table.from_batches([batch]) if batch is not None else None
        if rest is not None:
            rows = rest if rows is None else pa.concat_tables([rest, rows])
        if rows is None:
            return
        name = rows["passage"].to_numpy()
        again = _again(np.append(name, name[-1] + 1) if batch is None else name, known)
        keep = again & ~rows["settled"].to_numpy()[:len(again)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[c].to_numpy()[:len(again)][keep]) for c in ("key", "start", "stop")],
            ["key", "start", "stop"])
        known = name[len(again) - 1] if len(again) else known
        rest = rows.slice(len(again))


def repeated_spans(texts: DataFrame, array_rows: int = ARRAY_ROWS) -> DataFrame:
    """All parts of the texts that belong to a repeated passage: ``key``, ``start``, ``stop``.

    ``texts`` has ``key`` (long) and ``text``. Places count bytes. The spans
    of a text may overlap; together they cover its repeated bytes and no others.
    ``array_rows`` bounds the suffix arrays; it changes how a repeat is found,
    not whether.
    """
    found = texts.select("key", "text").mapInArrow(_scan, _STRETCH)
    flags = stored(found.repartition("anchor").sortWithinPartitions("anchor", "content")
                   .mapInArrow(partial(_settle, most=array_rows), _FLAGS), "repeats")
    whole = flags.where("whole").select("key", F.col("low").alias("start"),
                                        (F.col("high") + SHORTEST).alias("stop"))
    open_marks = (flags.where("sorted or crowded").groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "at", "low", "high", "crowded")).alias("marks")))
    around = stored(texts.join(open_marks.hint("shuffle_hash"), "key").select("key", "text", "marks")
                    .mapInArrow(_surroundings, "anchor long, key long, after binary, before binary, at int"),
                    "surroundings")
    in_part = (around.where("before is not null").repartition("anchor")
               .sortWithinPartitions("anchor", "after")
               .select("anchor", "key", "after", "before", "at").mapInArrow(_sort_out, _SPANS))
    parts = stored(around.where("before is null").repartition("anchor").sortWithinPartitions("anchor")
                   .select("anchor", "key", "after", "at").mapInArrow(
        _meet_parts, "passage long, key long, start int, stop int, settled boolean"), "parts")
    in_full = parts.where("passage is null").select("key", "start", "stop")
    by_hash = (parts.where("passage is not null").repartition("passage")
               .sortWithinPartitions("passage").mapInArrow(_meet_again, _SPANS))
    return whole.union(in_part).union(in_full).union(by_hash)


def remove_repeats(docs: DataFrame, array_rows: int = ARRAY_ROWS) -> DataFrame:
    """Take all repeated passages out of the documents.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes``
    before, ``n_removed``, ``n_spans`` (unbroken runs taken out),
    ``kept_sha256`` and the remaining bytes, ``kept``.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts.select("key", "text"), array_rows).groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes()
                kept, at, runs = [], 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, stop)
                left = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(left), runs, sha256(left).hexdigest(), left))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (texts.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                             "kept_sha256 string, kept binary"))
