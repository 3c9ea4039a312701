"""Repaired conversations against a search through all repairs, cheapest first."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from lineworks.llm.turn_repair import inspect_turns, repair_summary, repair_turns

TURNS = "conv_id long, turn long, role string, text string, place string"
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows):
    """Cost, letters and lines of the best repair of (role, text, fault) rows."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, lines = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, letters, lines
        if (i, last) in seen:
            continue
        seen.add((i, last))
        ways = [("I", 3, i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways += [("K", more, i + 1, role, text)] + [
                    ("R", 3 + more, i + 1, new, text) for new in ("user", "assistant")]
        for letter, more, at, role, text in ways:
            if (last, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + more, letters + letter, at, role[:1],
                                      (*lines, f"{role}:{text}")))


def summary(turns):
    """The expected report on one conversation, whose turns come in order."""
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or " " * (role is None), " " if text is None else text
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen |= {(role, text)} if said else set()
        rows.append((role, text, fault))
    numbers = {turn for turn, *_ in turns} - {None}
    faults = Counter(fault for *_, fault in rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, letters, lines = cheapest(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"],
            faults["duplicate"], faults["truncated"], illegal, cost, letters,
            sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block_turns", [3, 1 << 16])
def test_repairs_are_the_cheapest(spark, block_turns):
    # Made-up turns, damaged on purpose.
    pick, rows = random.Random(7), []
    for conv in range(120):
        for turn in sorted(pick.sample(range(40), pick.randrange(1, 12 if conv else 40))):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "critic", None, ""])
            rows.append((conv or None, turn if turn else None, role,
                         pick.choice(["Yes.", f"Is it {turn}?", "and then", " \n", None, "Done! "]), "clash"))
    turns = spark.createDataFrame(rows, TURNS)
    conversations = turns.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {r[0]: tuple(r[1:]) for r in repair_summary(turns, conversations, block_turns).collect()}
    want = {999: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}
    for conv in {r[0] for r in rows}:
        want[conv] = summary([r[1:4] for r in rows if r[0] == conv])
    assert got == want


def test_edits_carry_the_texts(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "Hello.", ""), (1, 2, "user", "", ""),
            (1, 3, "user", "Bye.", "")]
    edits = repair_turns(inspect_turns(spark.createDataFrame(rows, TURNS))).orderBy("place", "step").collect()
    assert [(r.edit, r.new_role, r.new_text, r.turn) for r in edits] == [
        ("K", "user", "Hi.", 0), ("I", "assistant", "", None), ("K", "user", "Hello.", 1),
        ("D", None, None, 2), ("R", "assistant", "Bye.", 3)]


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert repair_summary(empty, empty).count() == 0
