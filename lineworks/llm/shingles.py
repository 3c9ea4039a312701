"""Sets of word sequences of texts, as hashes, computed for many texts at once.

A to Z count as small letters. Words are separated by space, tab, line feed,
vertical tab, form feed and carriage return only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; the arrays for them take about 60 times as much.
SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(SLICE_BYTES + 1, _BASE)
_DOWN = _powers(SLICE_BYTES + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of a string column of about ``SLICE_BYTES``: first row, bytes, and row borders.

    Null texts are empty. A longer text is a part of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + SLICE_BYTES, "right")) - 1)
        yield (first, data[borders[first]:borders[last]],
               borders[first:last + 1] - borders[first])
        first = last


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word. A word's hash does not depend on where it stands."""
    gap = _SPACE[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    edge = np.concatenate([[0] if len(data) and not gap[0] else [], edge,
                           [len(data)] if len(data) and not gap[-1] else []]).astype(np.int64)
    starts, ends = edge[::2], edge[1::2]
    up, down = _UP, _DOWN
    if len(data) >= len(up):
        up, down = _powers(len(data) + 1, _BASE), _powers(len(data) + 1, _DOWN[1])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its sequences of ``words`` words.

    A text of fewer words counts as one sequence, a text without words has none.
    """
    for _, data, borders in slices(column):
        # A separator between texts keeps words from running together.
        rows = len(borders) - 1
        apart = np.insert(data, borders[1:-1], 32) if rows > 1 else data
        at = borders + np.arange(rows + 1)
        starts, hashes = _word_hashes(apart)
        first = np.searchsorted(starts, at)
        first[-1] = len(starts)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs = runs * _BASE + hashes[k:k + len(runs)]
        runs = mixed(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                found = np.sort(runs[a:b - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                powers = _UP[1:b - a + 1]
                yield mixed((hashes[a:b] * powers).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
