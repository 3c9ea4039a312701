"""Damaged conversations put back into order with the fewest changes.

A usable conversation may open with a system turn; after that user and
assistant take turns, and the assistant has the last word. Turns that are
blank, repeated or broken off, and turns under the wrong role, break that
order. Every turn is kept (K), given another role (R) or deleted (D), and
empty turns are inserted (I), such that the costs are as low as they can be.
Of equally cheap repairs the one whose letters come first is taken.

What a repair may do next depends only on the last turn so far: none, system,
user or assistant. The cheapest way is found by Hirschberg's method. Costs for
these four states are carried forward to the middle of the conversation and
backward to it, the best state there is fixed, and both halves are treated
likewise. So only a few numbers are held at any time, not a table of all turns.

A conversation can be longer than a task should take. The turns of all
conversations are numbered and cut into blocks. For a conversation that a
border cuts, each block first reports what passing through its part costs from
any state to any other. These reports are steps like single turns, and the same
search over them fixes the states at the borders.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.tables import stored
from lineworks.operators.joins import join_small
from lineworks.operators.sort import with_positions

BLOCK_TURNS = 1 << 16
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
BROKEN_OFF = 3
# The last turn so far.
NONE, SYSTEM, USER, ASSISTANT = range(4)
# What ends a conversation in each state.
_ENDINGS = {NONE: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
_WHITE = " \t\n\x0b\x0c\r"

# For each state, the states that a step can lead to: (state, cost, order). Of two ways
# from the same state, the one of smaller order has the letters that come first.
Step = tuple[tuple[tuple[int, int, object], ...], ...]


def _answer(state: int) -> int:
    """Who speaks in a new turn."""
    return ASSISTANT if state == USER else USER


def _turn_step(initial: str, broken: bool, must_go: bool) -> Step:
    """What can be done with one turn, up to two empty turns inserted before it."""
    step = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            ways = [("D", state)]
            if not must_go:
                ways.append(("R", _answer(state)))
                if initial == "s" and state == NONE:
                    ways.append(("K", SYSTEM))
                elif initial == "ua"[_answer(state) - USER]:
                    ways.append(("K", _answer(state)))
            for edit, after in ways:
                letters = "I" * inserted + edit
                cost = sum(map(COSTS.get, letters)) + BROKEN_OFF * (broken and edit != "D")
                best[after] = min(best.get(after, (cost, letters)), (cost, letters))
            state = _answer(state)
        step.append(tuple((after, *found) for after, found in best.items()))
    return tuple(step)


# Kinds of turns: those that must go, then by first letter of the role and whether broken off.
_INITIALS = ["", "s", "u", "a"]
_STEPS = [_turn_step("", False, True)] + [
    _turn_step(initial, broken, False) for initial in _INITIALS for broken in (False, True)]


def _forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state, and the order of the cheapest ways' letters.

    Each way ends with what happened to the same last turn, so none is the
    beginning of another, and their order can't change later.
    """
    now = {start: (0, 0)}
    for step in steps:
        found: dict[int, tuple] = {}
        for state, (cost, rank) in now.items():
            for after, more, order in step[state]:
                way = cost + more, rank, order
                found[after] = min(found.get(after, way), way)
        ranks = {way: rank for rank, way in enumerate(sorted({f[1:] for f in found.values()}))}
        now = {after: (f[0], ranks[f[1:]]) for after, f in found.items()}
    return now


def _backward(steps: Sequence[Step], end: int) -> list[float]:
    """Cost of reaching ``end`` from each state."""
    costs = [0 if state == end else float("inf") for state in range(4)]
    for step in reversed(steps):
        costs = [min(more + costs[after] for after, more, _ in ways) for ways in step]
    return costs


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step of the best way from ``start`` to ``end``."""
    if len(steps) == 1:
        return [end]
    middle = len(steps) // 2
    left, right = _forward(steps[:middle], start), _backward(steps[middle:], end)
    across = min(left, key=lambda state: (left[state][0] + right[state], left[state][1]))
    return crossings(steps[:middle], start, across) + crossings(steps[middle:], across, end)


def best_end(steps: Sequence[Step], start: int) -> int:
    """The state in which the best repair leaves the last turn."""
    ends = _forward(steps, start)
    return min(ends, key=lambda state: (ends[state][0] + COSTS["I"] * len(_ENDINGS[state]),
                                        ends[state][1]))


def _edits(kinds: bytes, start: int, end: int | None) -> list[tuple[str, str]]:
    """What is done with each turn, and who speaks in new turns and those of a new role.

    ``start`` is the state before the first turn, ``end`` the one after the last
    turn if the conversation goes on there.
    """
    steps = [_STEPS[kind] for kind in kinds]
    states = [start, *crossings(steps, start, best_end(steps, start) if end is None else end)]
    out = []
    for n, (step, state, after) in enumerate(zip(steps, states, states[1:], strict=False), 1):
        letters, voices = next(way[2] for way in step[state] if way[0] == after), ""
        if end is None and n == len(steps):
            letters += _ENDINGS[after]
        for letter in letters:
            state = _answer(state) if letter in "RI" else after
            voices += " sua"[state] if letter in "RI" else "-"
        out.append((letters, voices))
    return out


# Most conversations are short, and many are alike.
_edits_of_short = lru_cache(1 << 14)(_edits)
SHORT = 16


def inspect_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, with the first ``fault`` of each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. A missing role or text counts as one space, which is no role
    and a blank text. Turns stand by number, missing ones first, and under the
    same number by role and text.

    Adds ``place``, the number of the turn among all turns of all conversations,
    and ``fault``: blank, duplicate (role and text occurred before), truncated
    (ends in none of ``.!?``) or null.
    """
    given = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    marked = given.withColumn("digest", F.sha2("text", 256)).withColumn(
        "fault", F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated"))
    ordered = with_positions(turns.sparkSession, marked.orderBy(
        F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "digest"), "place")
    said = ordered.where("fault IS NULL OR fault <> 'blank'")
    firsts = said.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    again = stored(said.select("place").join(firsts, "place", "left_anti")
                   .withColumn("again", F.lit(True)), "repeated-turns")
    return join_small(ordered, again, "place", "left").select(
        "place", "conv_id", "turn", "role", "text",
        F.when(F.col("again"), "duplicate").otherwise(F.col("fault")).alias("fault"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """The turns of one conversation in one block at a time, and whether it touches a border.

    Rows come by place, ``block`` first and ``conv_id`` second among the columns.
    """
    held: list[pa.RecordBatch] = []
    last_block = None

    def keys(batch: pa.RecordBatch, row: int) -> tuple:
        return batch.column(0)[row].as_py(), batch.column(1)[row].as_py()

    def close(following: int | None) -> tuple[pa.RecordBatch, bool]:
        nonlocal last_block
        whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        block = keys(whole, 0)[0]
        touches, last_block = block != last_block or block != following, block
        return whole, touches

    for batch in batches:
        blocks = batch.column(0).to_numpy()
        convs = batch.column(1).fill_null(0).to_numpy()
        known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        new = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(convs) != 0)
                                   | (known[1:] != known[:-1])) + 1).tolist()] if len(blocks) else []
        for a, b in zip(new, [*new[1:], batch.num_rows], strict=True):
            if held and keys(held[-1], 0) != keys(batch, a):
                yield close(int(blocks[a]))
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield close(None)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What passing through each part of a cut conversation costs, and in which order ways stand."""
    for part, touches in _parts(batches):
        if touches:
            steps = [_STEPS[kind] for kind in part.column(3).to_pylist()]
            ways = [[(after, cost, rank) for after, (cost, rank) in _forward(steps, start).items()]
                    for start in range(4)]
            yield pa.RecordBatch.from_pydict({
                "conv_id": part.column(1)[:1], "place": part.column(2)[:1],
                "ways": pa.array([[[list(way) for way in found] for found in ways]],
                                 pa.list_(pa.list_(pa.list_(pa.int64()))))})


def _cross_borders(table: pa.Table) -> pa.Table:
    """The states in which a conversation enters and leaves each of its parts."""
    table = table.sort_by("place")
    steps = [tuple(tuple(map(tuple, found)) for found in ways) for ways in table["ways"].to_pylist()]
    after = crossings(steps, NONE, best_end(steps, NONE))
    return pa.table({"place": table["place"], "enter": pa.array([NONE, *after[:-1]], pa.int32()),
                     "leave": pa.array([*after[:-1], None], pa.int32())})


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit: its turn's place, number there, letter and new speaker."""
    for part, _ in _parts(batches):
        kinds = bytes(part.column(3).to_pylist())
        done = (_edits_of_short if len(kinds) <= SHORT else _edits)(
            kinds, part.column(4)[0].as_py() or NONE, part.column(5)[0].as_py())
        lengths = [len(letters) for letters, _ in done]
        yield pa.RecordBatch.from_arrays(
            [part.column(2).take(pa.array(np.repeat(np.arange(len(done)), lengths))),
             pa.array(np.concatenate([np.arange(n) for n in lengths]).astype(np.int32)),
             pa.array(list("".join(letters for letters, _ in done))),
             pa.array(list("".join(voices for _, voices in done)))], ["place", "step", "edit", "voice"])


def repair_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every edit that the cheapest repair of the conversations takes, in the order of ``place, step``.

    ``turns`` is what :func:`inspect_turns` returns. Each of its rows comes back
    once, and inserted turns come with the ``place`` of the turn they stand
    next to. ``edit`` is K, R, D or I. ``new_role`` and ``new_text`` are those of
    the repaired conversation, null for deleted turns. A task decides on
    ``block_turns`` turns at a time; the result does not depend on it.
    """
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        2 * F.array_position(F.array(*map(F.lit, _INITIALS[1:])), F.left("role", F.lit(1)))
        + F.when(F.col("fault") == "truncated", 2).otherwise(1)).cast("int")
    facts = turns.select(F.floor(F.col("place") / block_turns).alias("block"), "conv_id", "place",
                         kind.alias("kind"))
    cut = stored(_in_blocks(facts).mapInArrow(
        _report, "conv_id long, place long, ways array<array<array<long>>>"), "cut-conversations")
    borders = stored(cut.groupBy("conv_id").applyInArrow(
        _cross_borders, "place long, enter int, leave int"), "borders")
    known = join_small(facts, borders, "place", "left").select(*facts.columns, "enter", "leave")
    edits = _in_blocks(known).mapInArrow(_repair, "place long, step int, edit string, voice string")
    said = F.col("edit") != "I"
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("voice") == "u", "user").when(
        F.col("voice") == "a", "assistant")
    text = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text"))
    return edits.join(turns, "place").select(
        "conv_id", "place", "step", "edit", role.alias("new_role"), text.alias("new_text"),
        *[F.when(said, F.col(c)).alias(c) for c in ("turn", "role", "text", "fault")])


def _in_blocks(facts: DataFrame) -> DataFrame:
    return facts.repartition("block").sortWithinPartitions("place")


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; edits come in order, and none is held."""
    def start() -> dict:
        return dict.fromkeys(_COUNTS, 0) | {"audit": [], "digest": sha256(), "lines": 0, "turns": 0,
                                            "first": None, "last": None, "initial": None}

    def close(conv: int | None, s: dict) -> dict:
        if s["turns"]:
            s["gaps"] = s["last"] - s["first"] + 1 - s["turns"]
        return {"conv_id": conv, **{c: s[c] for c in _COUNTS}, "audit": "".join(s["audit"]),
                "repaired_sha256": s["digest"].hexdigest()}

    conv, now = None, None
    for batch in batches:
        done = []
        for of, edit, role, text, turn, initial, fault in zip(
                *[column.to_pylist() for column in batch.columns], strict=True):
            if now is None or of != conv:
                if now:
                    done.append(close(conv, now))
                conv, now = of, start()
            now["audit"].append(edit)
            now["cost"] += COSTS[edit] + BROKEN_OFF * (fault == "truncated" and edit != "D")
            if edit != "D":
                now["digest"].update(f"{chr(10) * bool(now['lines'])}{role}:{text}".encode())
                now["lines"] += 1
            if edit == "I":
                continue
            if fault:
                now[fault] += 1
            if now["initial"] is not None and now["initial"] + initial not in ("su", "ua", "au"):
                now["illegal"] += 1
            now["initial"] = initial
            if turn is not None and turn != now["last"]:
                now["first"] = turn if now["first"] is None else now["first"]
                now["last"], now["turns"] = turn, now["turns"] + 1
        yield pa.RecordBatch.from_pylist(done, _SUMMARY)
    if now:
        yield pa.RecordBatch.from_pylist([close(conv, now)], _SUMMARY)


_SUMMARY = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS],
                      ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_summary(turns: DataFrame, conversations: DataFrame,
                   block_turns: int = BLOCK_TURNS) -> DataFrame:
    """What was wrong with each conversation, and what its repair does.

    ``conversations`` lists every ``conv_id`` to report, also those of which no
    turn is left. Returns ``gaps`` (missing turn numbers), the turns that are
    ``blank``, ``duplicate`` and ``truncated``, the ``illegal`` changes of
    speaker, the ``cost`` of the repair, its letters as ``audit``, and a digest
    of the repaired conversation. The digest needs a conversation's turns one
    after another, so one task passes over them, holding only the letters.
    """
    edits = repair_turns(inspect_turns(turns), block_turns).withColumn("initial", F.left("role", F.lit(1)))
    found = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(
        "conv_id", "edit", "new_role", "new_text", "turn", "initial", "fault").mapInArrow(
        _summaries, ", ".join(f"{c} long" for c in ["conv_id", *_COUNTS])
        + ", audit string, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").cast("long").alias("of")).distinct()
    return every.join(found, every["of"].eqNullSafe(found["conv_id"]), "left").select(
        F.col("of").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
