"""Groups of near-duplicate texts, by an exact join of their word-sequence sets.

Two texts are linked when their sets of word sequences overlap by a given
share of their union. Sequences have one global order, rare ones first. Two
sets that overlap enough must share a sequence among the first few of each,
so only sets that meet there are compared:

1. Texts with equal sets are taken together from here on.
2. Each set is compared with one of those that it meets most often at its
   first sequences, then with one of a group it meets but is not in. That
   joins most groups of copies.
3. Sets that meet but are still in different groups are compared too, if the
   place where they meet can be the first that a linked pair shares. Within a
   group nothing is compared again, so a group of a million copies does not
   cost its pairs.

Every set has an outline, a few bits for each sequence. Two outlines tell how
far their sets differ at least, so most pairs that are not linked are dropped
before any set is moved.

To compare, the sets that face one set are laid into a prefix tree, frequent
sequences first, so that copies share most of their path and each shared part
is compared once. A branch is left as soon as the sequences that remain
cannot lift the overlap high enough.

Texts without words are linked with nothing. Null texts have no words.
Sequences are compared as hashes of 55 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.components import connected_components
from lineworks.llm.shingles import mixed, shingle_sets
from lineworks.llm.tables import stored
from lineworks.operators.joins import join_small

WORDS = 5
# Linked from 75 of 100 on: overlap * SHARE[1] >= union * SHARE[0].
SHARE = (3, 4)
# Counters of how many texts hold a sequence. They are shared by hash, so their
# number is fixed; they only order the sequences, any order gives the same links.
COUNTERS = 1 << 18
COUNTER_PARTS = 16
# How many others a set's outline is compared with before pairs are looked for.
HUBS = 4
# Length of a badge. For sets of up to some hundred sequences it tells most strangers apart.
BADGE_BYTES = 64
# How many of a set's meetings before one are known there.
BEFORE = 3
# How often sets are compared with one of another group that they meet.
ROUNDS = 2
# How many members of a meeting a set looks at to find one that it can be linked with.
TRIES = 16
# Meetings are looked for in so many shares, one after another. Only one share of the
# sequences is on the disks at a time; each share costs a pass over the texts.
SHARES = 2


def _needed(a, b):
    """The smallest overlap of two linked sets of these sizes."""
    p, q = SHARE
    return -(-p * (a + b) // (p + q))


def _rest(n):
    """How many of the last sequences of a set are not among its first ones."""
    p, q = SHARE
    return -(-p * n // q) - 1


def _key(found: np.ndarray) -> int:
    return int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _outline(found: np.ndarray) -> bytes:
    """For each of some bits, four or more to a sequence, whether an odd number falls on it."""
    bits = max(8 * BADGE_BYTES, 4 << len(found).bit_length())
    places = ((found >> np.uint64(9)) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool),
                       bitorder="little").tobytes()


def _badge(outline: bytes) -> bytes:
    """An outline folded to a fixed length, small enough to go wherever its set is named."""
    return np.bitwise_xor.reduce(np.frombuffer(outline, np.uint8).reshape(-1, BADGE_BYTES)).tobytes()


def _apart(a: bytes, b: bytes) -> int:
    """How many sequences only one of two sets has, at least, by their outlines."""
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    folded, bits = int.from_bytes(longer, "little"), 8 * len(longer)
    while bits > 8 * len(shorter):
        bits //= 2
        folded = (folded >> bits) ^ (folded & ((1 << bits) - 1))
    return (folded ^ int.from_bytes(shorter, "little")).bit_count()


def _row_key() -> Column:
    """Finds a text again. Never null, and tells texts under one id apart."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def text_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Size, ``key``, ``outline`` and ``badge`` of every text's set, and how common the sequences are.

    ``row_key`` is for finding the text again.

    One pass over the texts. Every task also counts in how many texts its
    sequences occur; the counters are added up part by part.
    """
    columns = "doc_id long, row_key long, n long, key long, outline binary, badge binary, part int, counts binary"
    names = [c.split()[0] for c in columns.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, keys, outlines = [], [], []
            for found in shingle_sets(batch.column(2), WORDS):
                sizes.append(len(found))
                keys.append(_key(found) if len(found) else None)
                outlines.append(_outline(found) if len(found) else None)
                counts += np.bincount((found % COUNTERS).astype(np.int64), minlength=COUNTERS) if (
                    len(found) > COUNTERS // 8) else 0
                if len(found) <= COUNTERS // 8:
                    counts[(found % COUNTERS).astype(np.int64)] += 1
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(outlines, pa.binary()),
                 pa.array([o and _badge(o) for o in outlines], pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        parts = np.split(counts.astype(np.int32), COUNTER_PARTS)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(COUNTER_PARTS, pa.int64())] * 4 + [pa.nulls(COUNTER_PARTS, pa.binary())] * 2
            + [pa.array(range(COUNTER_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])],
            names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                    strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["part", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key(), "text")
    both = stored(texts.mapInArrow(scan, columns), "text-sets")
    parts = (both.where("part is not null").select("part", "counts").repartition("part")
             .mapInArrow(add, "part int, counts binary").collect())
    counts = np.zeros(COUNTERS, np.int64)
    for row in parts:
        width = COUNTERS // COUNTER_PARTS
        counts[row.part * width:(row.part + 1) * width] += np.frombuffer(row.counts, np.int64)
    return both.where("part is null").drop("part", "counts"), counts


def _ordered(found: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Sequences as numbers that sort rare ones first: 8 bits of how common, 55 of the hash."""
    return np.sort((grades[(found % COUNTERS).astype(np.int64)] << np.uint64(55))
                   | (found >> np.uint64(9))).astype(np.int64)


def meetings(docs: DataFrame, grades, share: int) -> DataFrame:
    """Where different sets share one of their first sequences, for one of ``SHARES`` shares of these.

    Returns ``token`` (the sequence), ``key`` and ``n`` of each set that has
    it, its ``place`` there, and ``hub``, another set that it can be linked with there, or
    itself if none was found. Left out are sequences that only one set has, and sets that
    can be linked with none of the others there. A task passes on equal sets once.
    """
    def first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, places, keys, sizes = [], [], [], []
            for found in shingle_sets(batch.column(0), WORDS):
                key = _key(found) if len(found) else None
                if key is not None and key not in seen:
                    seen.add(key)
                    first = _ordered(found, grades.value)[:len(found) - _rest(len(found))]
                    places.append(np.flatnonzero(first % SHARES == share))
                    tokens.append(first[places[-1]])
                    keys.append(key)
                    sizes.append(len(found))
            lengths = [len(t) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*tokens, np.zeros(0, np.int64)])),
                 pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                 pa.array(np.concatenate([*places, np.zeros(0)]).astype(np.int32))],
                ["token", "key", "n", "place"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row of a batch waits for the next: it may be the first of a meeting.
        rest, hub = None, (None, None)
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(4)]
            if rest is not None:
                rows = [np.append(a, b) for a, b in zip(rest, rows, strict=True)]
            token, key = rows[:2]
            new = np.append(True, (token[1:] != token[:-1]) | (key[1:] != key[:-1]))
            rows = [c[new] for c in rows]
            rest = [c[-1:] for c in rows]
            out, hub = _mark(*rows, hub, last=False)
            yield out
        if rest is not None:
            yield _mark(*rest, hub, last=True)[0]

    firsts = docs.select("text").mapInArrow(
        first_tokens, "token long, key long, n int, place int")
    return (firsts.repartition("token").sortWithinPartitions("token", "key")
            .mapInArrow(shared, "token long, key long, n int, place int, hub long"))


def _can_link(rows: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether sets that meet are in different groups and this can be the first place they share.

    Two linked sets have their first common sequence so early in both that
    the overlap they need still fits behind it. Where they meet later on, they
    can only be linked if they have met before.
    """
    _, group, _, n, place = rows
    need = _needed(n[i], n[j])
    return (group[i] != group[j]) & (place[i] <= n[i] - need) & (place[j] <= n[j] - need)


def _partners(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each set at a meeting, the row of one that it can be linked with, and how many meet.

    The row is its own if none of ``TRIES`` members will do. Which is taken depends on a
    hash: sets that share many tokens then face several others, and a group does not
    depend on one of them being close to all.
    """
    token, _, key = rows[:3]
    starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    sizes = np.diff(np.append(starts, len(token)))
    first, width = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    step = (mixed((key ^ token).astype(np.uint64)) % width.astype(np.uint64)).astype(np.int64)
    found, left = np.arange(len(key)), np.arange(len(key))
    for more in range(TRIES):
        left = left[width[left] > more]
        other = first[left] + (step[left] + more) % width[left]
        fit = _can_link(rows, left, other)
        found[left[fit]] = other[fit]
        left = left[~fit]
    return found, width


def _mark(token, key, n, place, hub, last: bool):
    """Rows of meetings, each with a hub; the last row is held back unless it is the ``last``.

    ``hub`` is the token and a member of the meeting that a former batch left open.
    """
    found, width = _partners([token, key, key, n, place])
    hubs, lone = key[found], width == 1
    # Of a meeting that is not all here, nothing can be left out.
    torn = (token == token[-1]) & (not last)
    if hub[0] is not None and token[0] == hub[0]:
        hubs[0], lone[0] = hub[1], False
        torn |= token == token[0]
    open_hub = (token[-1], hubs[-1]) if not lone[-1] else (None, None)
    keep = ~lone & (torn | (width > TRIES) | (hubs != key))
    if not last:
        keep[-1] = False
    return pa.RecordBatch.from_arrays(
        [pa.array(c[keep]) for c in (token, key, n, place, hubs)],
        ["token", "key", "n", "place", "hub"]), open_hub


class PrefixTree:
    """Sets laid out as paths of a tree, compared with one set after another.

    The sets are sorted, so each continues the path of the one before from
    the point where they part.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
        self.sets = [sets[i] for i in self.order]
        self.shared = [0]
        for a, b in zip(self.sets, self.sets[1:], strict=False):
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            self.shared.append(int(differ[0]) if len(differ) else n)

    def linked(self, probe: np.ndarray, step: int = 64) -> np.ndarray:
        """Which of the sets overlap the sorted ``probe`` enough, in the order given."""
        out = np.zeros(len(self.sets), bool)
        path, known = np.zeros(0, np.int64), 0
        for place, (tokens, shared) in enumerate(zip(self.sets, self.shared, strict=True)):
            need, known = _needed(len(tokens), len(probe)), min(known, shared)
            if len(path) < len(tokens) + 1:
                path = np.append(path, np.zeros(len(tokens) + 1 - len(path), np.int64))
            # Overlap so far is path[known]; leave once the rest of the branch cannot make up.
            while known < len(tokens) and path[known] + len(tokens) - known >= need:
                part = tokens[known:known + step]
                at = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
                path[known + 1:known + 1 + len(part)] = path[known] + np.cumsum(probe[at] == part)
                known += len(part)
            out[self.order[place]] = known == len(tokens) and path[known] >= need
        return out


def among(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``sets`` whose ``key`` is in one of the stored pairs (``a``, ``b``)."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    return join_small(sets, stored(keys, "wanted"), "key")


def possible(pairs: DataFrame, sets: DataFrame, by: str) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of set keys that can be linked by their outlines.

    ``sets`` has ``key``, ``n`` and the column ``by``, which holds outlines or badges.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            apart = [_apart(a, b) for a, b in zip(batch.column(4).to_pylist(),
                                                  batch.column(5).to_pylist(), strict=True)]
            need = _needed(batch.column(2).to_numpy(), batch.column(3).to_numpy())
            fit = size - np.array(apart, np.int64) >= 2 * need
            yield batch.select(["a", "b"]).filter(pa.array(fit))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col(by).alias(f"{by}_{side}")), side)
    return pairs.select("a", "b", "n_a", "n_b", f"{by}_a", f"{by}_b").mapInArrow(
        check, "a long, b long")


def compare(pairs: DataFrame, docs: DataFrame, standing: DataFrame, grades) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of set keys that are linked."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row keys are hashes: only a text that has the wanted set is taken.
            right = [bool(len(found)) and _key(found) == key
                     for key, found in zip(batch.column(0).to_pylist(),
                                           shingle_sets(batch.column(1), WORDS), strict=True)]
            yield batch.filter(pa.array(right, pa.bool_()))

    def sets(texts: pa.Array, keys: np.ndarray) -> dict[int, np.ndarray]:
        """The set of each key, frequent sequences first."""
        once, rows = np.unique(keys, return_index=True)
        return {key: _ordered(found, grades.value)[::-1] for key, found in zip(
            once.tolist(), shingle_sets(texts.take(pa.array(rows)), WORDS), strict=True)}

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            probes, facing = sets(batch.column(2), a), sets(batch.column(3), b)
            linked = np.zeros(len(a), bool)
            for key, probe in probes.items():
                rows = np.flatnonzero(a == key)
                linked[rows] = PrefixTree([facing[other] for other in b[rows].tolist()]).linked(
                    np.sort(probe))
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], ["a", "b"])

    # One text stands for all that have its set.
    wanted = among(standing.select("key", "row_key"), pairs)
    texts = join_small(docs.select(_row_key(), "text"), stored(wanted, "wanted"), "row_key")
    # Texts travel, not their sets: they take half the room.
    loaded = texts.select("key", "text").mapInArrow(load, "key long, text string").dropDuplicates(["key"])
    facing = pairs.join(loaded.select(F.col("key").alias("b"), F.col("text").alias("b_text")), "b")
    both = facing.join(loaded.select(F.col("key").alias("a"), F.col("text").alias("a_text")), "a")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(check, "a long, b long")


def open_meetings(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The meetings of sets that are still in different groups, with the ``component`` of each.

    All rows of a meeting are in one partition.
    """
    grouped = met.select("token", "key", "n", "place").join(
        groups.select(F.col("node").alias("key"), "component"), "key", "left").select(
        "token", F.coalesce("component", "key").alias("component"), "key", "n", "place")
    # Both ends come from one pass over each meeting, so its rows are moved once.
    whole = Window.partitionBy("token")
    return (grouped.select("*", F.min("component").over(whole).alias("lo"),
                           F.max("component").over(whole).alias("hi"))
            .where("lo <> hi").drop("lo", "hi"))


def most_met(faced: DataFrame, standing: DataFrame) -> DataFrame:
    """A pair for each ``key``: one of the ``HUBS`` hubs it faces most often that it can be linked with.

    A set has at most as many hubs as it has first sequences. Which of the hubs
    is taken depends on a hash, so that the pairs hold large groups together.
    """
    # Dealt by key alone, the rows are in place for both groupings.
    hubs = (faced.select("key", "hub").repartition("key")
            .groupBy("key", "hub").agg(F.count("*").alias("times")).groupBy("key")
            .agg(F.collect_list(F.struct("times", F.xxhash64("key", "hub").alias("order"), "hub"))
                 .alias("hubs")))
    chosen = hubs.select(F.col("key").alias("a"), F.explode(F.slice(F.sort_array(
        "hubs", False), 1, HUBS)).alias("hub")).select("a", F.col("hub.hub").alias("b"))
    # Badges are small. Outlines are only moved for the pairs that these leave.
    alike = stored(possible(chosen, standing, "badge"), "alike")
    near = possible(alike, among(standing.select("key", "n", "outline"), alike), "outline")
    return (near.groupBy("a").agg(F.min_by("b", F.xxhash64("a", "b")).alias("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _face_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set at a meeting, one of another group that it can be linked with, picked by hash."""
    for batch in batches:
        rows = [batch.column(i).to_numpy() for i in range(5)]
        found, key = _partners(rows)[0], rows[2]
        linked = found != np.arange(len(key))
        yield pa.RecordBatch.from_arrays([pa.array(key[linked]), pa.array(key[found[linked]])],
                                         ["key", "hub"])


def open_pairs(met: DataFrame, groups: DataFrame, standing: DataFrame) -> DataFrame:
    """Pairs of sets in different groups that can still be linked by where they meet.

    ``met`` is the output of :func:`meetings`, ``groups`` has ``node`` and
    ``component``, ``standing`` has ``key`` and ``badge`` of each different set.
    Strangers that meet at a passage which many texts share are told apart by
    their badges on the spot, so their pairs never leave the task.
    """
    earlier = Window.partitionBy("key").orderBy("place")
    badged = open_meetings(met, groups).join(standing.select("key", "badge"), "key").select(
        "token", "component", "key", "n", "place",
        *[F.coalesce(F.lag("token", i).over(earlier), "key").alias(f"before_{i}") for i in range(1, BEFORE + 1)],
        "badge")
    return (badged.repartition("token").sortWithinPartitions("token", "n", "key")
            .mapInArrow(_across, "a long, b long"))


def _badges(column: pa.Array) -> np.ndarray:
    """One row of numbers for each badge."""
    fixed = column.cast(pa.binary(BADGE_BYTES))
    return np.frombuffer(fixed.buffers()[1], np.uint64).reshape(len(fixed) + fixed.offset, -1)[fixed.offset:]


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of sets that can be linked and meet at a token, seldom more than once.

    If one of the last few meetings of two sets was the same, they are left out:
    they have been paired there, or even before.

    Rows come sorted by token and size. A set is paired with those before it as
    long as they are not too small for it, so only these are held.
    """
    held = [np.zeros(0, np.int64)] * (5 + BEFORE) + [np.zeros((0, BADGE_BYTES // 8), np.uint64)]
    for batch in batches:
        new = [batch.column(i).to_numpy() for i in range(5 + BEFORE)] + [
            _badges(batch.column(5 + BEFORE))]
        rows = [np.concatenate(both) for both in zip(held, new, strict=True)]
        old, (token, _, key, n, _, *before, badge) = len(held[0]), rows
        # Each row looks back one row, then two, and so on.
        back, later, out = 1, np.arange(max(old, 1), len(token)), [np.zeros((2, 0), np.int64)]
        while len(later):
            later = later[(token[later] == token[later - back])
                          & (n[later - back] * SHARE[1] >= n[later] * SHARE[0])]
            met = later[_can_link(rows[:5], later - back, later)]
            apart = np.bitwise_count(badge[met - back] ^ badge[met]).sum(axis=1, dtype=np.int64)
            both = n[met - back] + n[met]
            met = met[both - apart >= 2 * _needed(n[met - back], n[met])]
            again = [a[met - back] == b[met] for a in before for b in before]
            met = met[~np.any(again, axis=0)]
            out.append(np.sort([key[met - back], key[met]], axis=0))
            back += 1
            later = later[later >= back]
        held = [c[(token == token[-1]) & (n * SHARE[1] >= n[-1] * SHARE[0])] for c in rows]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(out, axis=1))), ["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` of every document.

    ``docs`` has ``doc_id`` and ``text``. The component is the smallest
    ``doc_id`` that can be reached by links.
    """
    sets, counts = text_sets(docs)
    grades = docs.sparkSession.sparkContext.broadcast(
        np.minimum(np.log2(counts + 1) * 8, 255).astype(np.uint64))
    standing = stored(sets.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("n").alias("n"),
        F.first("outline").alias("outline"), F.first("badge").alias("badge")), "sets")
    met = reduce(DataFrame.union, [stored(meetings(docs, grades, share), "meetings")
                                   for share in range(SHARES)])
    faced = stored(most_met(met.where("key <> hub"), standing), "faced")
    groups = connected_components(compare(faced, docs, standing, grades))
    for _ in range(ROUNDS):
        others = (open_meetings(met, groups).sortWithinPartitions("token")
                  .mapInArrow(_face_others, "key long, hub long"))
        faced = stored(most_met(others, standing), "faced")
        # Nodes linked to their component stand for the links found so far.
        groups = connected_components(groups.union(compare(faced, docs, standing, grades)))
    met_again = stored(open_pairs(met, groups, standing).distinct(), "open-pairs")
    pairs = stored(possible(met_again, among(standing.select("key", "n", "outline"), met_again),
                            "outline"), "near-pairs")
    groups = connected_components(groups.union(compare(pairs, docs, standing, grades)))
    named = (standing.join(groups.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = named.join(least, "component").select("key", "component_id")
    return sets.join(members, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
