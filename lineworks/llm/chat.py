r"""Turning conversations into token sequences with a loss mask.

A conversation becomes, turn by turn, the reserved id of the role, the tokens
of the text, and the reserved id that ends a turn. Every text is encoded by
itself, so no token spans a border, and reserved ids lie beyond the
vocabulary, so no text can produce one. Roles without an id of their own are
spelled out between two reserved ids.

In readable form a turn is ``### Role: text``, a new line and ``</turn>``.
Where a text contains such control strings itself they are escaped by a
backslash, which is taken off again on reading. Only texts of the trained
role count for the loss; the mask is the running sum of +1 at the first token
of such a text and -1 after its last.

Turns are ordered by ``turn``, null first, then by role and text. Null texts
and roles are empty ones; rows with a null ``conv_id`` form a conversation.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ROLES = ("system", "user", "assistant", "tool")
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"\\*(?:### [^\n:]*:|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### [^\n:]*:|</turn>))")


def escape(text: str) -> str:
    """Put a backslash before each control string and the backslashes in front of it."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1", text)


class Template:
    """Encodes turns with a byte-pair vocabulary and reserved ids behind it."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.words = tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=table,
                                       special_tokens={})
        first = max(table.values()) + 2
        self.roles = {role: first + i for i, role in enumerate(ROLES)}
        self.named = {number: role for role, number in self.roles.items()}
        self.other_role, self.role_end, self.turn_end = (first + len(ROLES) + i for i in range(3))
        self.first_reserved = first

    def turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and loss mask of one turn."""
        head = ([self.roles[role]] if role in self.roles else
                [self.other_role, *self.words.encode_ordinary(role), self.role_end])
        body = self.words.encode_ordinary(escape(text))
        ids = np.array([*head, *body, self.turn_end], np.int32)
        steps = np.zeros(len(ids) + 1, np.int8)
        if role == TRAINED_ROLE:
            steps[len(head)] += 1
            steps[len(head) + len(body)] -= 1
        return ids, np.cumsum(steps)[:-1].astype(bool)

    def read(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str, str]]:
        """Role, text, text under the loss mask and readable form of each turn in a sequence."""
        start = 0
        for end in np.flatnonzero(ids == self.turn_end):
            part, under = ids[start:end], mask[start:end]
            if part[0] == self.other_role:
                cut = int(np.flatnonzero(part == self.role_end)[0])
                role = self._text(part[1:cut])
            else:
                cut, role = 0, self.named[int(part[0])]
            text = self._text(part[cut + 1:])
            learned = unescape(self._text(part[under])) if under.any() else ""
            yield role, unescape(text), learned, f"### {role.capitalize()}: {text}\n</turn>\n"
            start = end + 1

    def _text(self, ids: np.ndarray) -> str:
        return self.words.decode_bytes(ids.tolist()).decode("utf-8", "surrogatepass")


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Token sequences: ``conv_id``, ``input_ids`` and ``loss_mask``, one row for each turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The rows of a
    conversation follow each other in order within one partition, to be laid
    end to end; so even a conversation that is larger than a task's memory
    passes through it turn by turn. ``vocabulary`` is a file of base64 tokens
    and their ranks, read here and sent to the tasks.
    """
    with open(vocabulary, "rb") as file:
        ranks = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = None
        for batch in batches:
            template = template or Template(ranks.value)
            rows = [template.turn(role.as_py(), text.as_py())
                    for role, text in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([ids for ids, _ in rows], pa.list_(pa.int32())),
                 pa.array([mask for _, mask in rows], pa.list_(pa.bool_()))],
                ["conv_id", "input_ids", "loss_mask"])

    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))
    return ordered.mapInArrow(encode, "conv_id long, input_ids array<int>, loss_mask array<boolean>")


def conversation_digests(sequences: DataFrame, vocabulary: str) -> DataFrame:
    """What the token sequences say when read back, one row for each conversation.

    ``sequences`` is the output of :func:`format_conversations`. Counts and
    digests grow turn by turn, so no conversation is held in memory.
    """
    with open(vocabulary, "rb") as file:
        ranks = sequences.sparkSession.sparkContext.broadcast(file.read())
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(ranks.value)
        rows = ((conv, ids, mask) for batch in batches for conv, ids, mask in zip(
            batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True))
        done = []
        for conv, parts in groupby(rows, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = formatted = 0
            for _, ids, mask in parts:
                mask = mask.values.to_numpy(zero_copy_only=False)
                for role, text, learned, readable in template.read(ids.values.to_numpy(), mask):
                    turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    loss.update(learned.encode("utf-8", "surrogatepass"))
                    n, loss_chars = n + 1, loss_chars + len(learned)
                    formatted += len(readable)
            done.append((conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted))
            if len(done) == 10_000:
                yield _digest_batch(done)
                done = []
        yield _digest_batch(done)

    return sequences.mapInArrow(summarize, schema)


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 6
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
