"""Finding credentials in texts, the parts of split credentials included.

Three kinds of secret are reported wherever they stand: values assigned to a
name such as ``password`` (``assign``), access key identifiers (``access``)
and long runs of hex digits (``hex``).

Other parts mean little alone: a long random-looking string, a login name, a
service address. They are weak candidates, and are reported only when the
parts that complete them stand in the same scope, within ``SCOPE_CHARS``
characters: a string (``key``) with an identifier, a login name (``login``)
with a secret, an address (``endpoint``) with both. An interval join of the
parts within each document decides that.

Null texts hold nothing. Repeated rows each get the spans of their text.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.tables import free_name, stored
from lineworks.operators.joins import join_small

SCOPE_CHARS = 300
# Texts with secrets whose spans are sent to all tasks. Beyond that, texts are shuffled.
MAX_MASKED = 200_000

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_CHARS = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

# Weak parts: a 40-character string with a digit, a capital and a small letter,
# also right behind an equals sign, the value of a login setting, the address of a service.
KEY = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
       r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")
LOGIN = r"""(?i)(?<![a-z0-9])(?:user(?:name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
ENDPOINT = r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._~:/?#@!$&*+,;=%-]+"

# Order among spans that start at the same place.
KINDS = ("assign", "access", "hex", "key", "login", "endpoint")

_SPANS = "array<struct<start: bigint, rank: int, end: bigint>>"


# An array that grows element by element is copied each time, so long ones are built in parts.
PART = 256


def _parts(values: Column) -> Column:
    """An array that is not empty, cut into arrays of at most ``PART``."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / PART).cast("int")),
                       lambda i: F.slice(values, i * PART + 1, PART))


def _running(values: Column, first: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each value the total of those before it, in time that grows with their number."""
    def totals(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, value: F.concat(
            done, F.array(join(F.element_at(done, -1), value))))

    def by_parts(parts: Column) -> Column:
        starts = totals(F.transform(parts, lambda part: F.aggregate(part, first, join)), first)
        return F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), lambda part, start: F.slice(
            totals(part, start), 1, F.size(part))))

    return F.when(F.size(values) > 0, _with(_parts(values), by_parts)).otherwise(F.slice(F.array(first), 1, 0))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: str, pattern: str, hint: Column, keep: int = 0) -> Column:
    """Spans of the leftmost matches of a pattern that do not overlap.

    The text between the matches and the matches themselves, laid end to end,
    give the positions. ``hint`` is a cheaper condition that holds wherever
    the pattern matches. With ``keep``, matches whose second group is shorter
    are dropped after matching.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if keep else matches
    found = F.zip_with(
        F.zip_with(matches, values, lambda match, value: F.struct(
            F.length(match).cast("long").alias("length"), (F.length(value) >= keep).alias("kept"))),
        F.slice(F.split(text, pattern, -1), 1, F.size(matches)),
        lambda match, before: F.struct(match["length"].alias("length"), match["kept"].alias("kept"),
                                       F.length(before).cast("long").alias("gap")))

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda m: m["gap"] + m["length"]), F.lit(0).cast("long"),
                        lambda a, b: a + b)
        return F.transform(F.filter(F.zip_with(found, ends, lambda m, at: F.struct(
            m["kept"].alias("kept"), F.struct(
                (at + m["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                (at + m["gap"] + m["length"]).alias("end")).alias("span"))), lambda m: m["kept"]),
            lambda m: m["span"])

    return F.when(hint, _with(found, placed)).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def plain_secrets(text: Column) -> Column:
    """Spans of the secrets that are reported wherever they stand, in order."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        _spans(text, "assign", ASSIGN, text.rlike(ASSIGN), keep=ASSIGNED_CHARS),
        _spans(text, "access", ACCESS, F.contains(text, F.lit("AKIA"))),
        _spans(text, "hex", HEX, text.rlike(HEX))))


def weak_parts(text: Column) -> Column:
    """Spans that are part of a credential only in the right company."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(_spans(text, "key", KEY, text.rlike(r"[A-Za-z0-9+/]{40}")),
                    _spans(text, "login", LOGIN, text.rlike(LOGIN)),
                    _spans(text, "endpoint", ENDPOINT, F.contains(text, F.lit("://"))))


def linked_parts(parts: DataFrame) -> DataFrame:
    """Weak parts whose complements stand in the same scope.

    ``parts`` has ``text_key``, ``start``, ``rank`` and ``end``, strong and
    weak ones. Each part stands in every cell of ``SCOPE_CHARS`` characters
    that it covers, and a candidate looks into every cell that its scope
    covers, so parts in the same scope share a cell however long they are;
    within a cell, the distance decides. These are semi joins: they keep or
    drop a candidate and never list the pairs.
    """
    rank = {kind: i for i, kind in enumerate(KINDS)}

    def cells(margin: int) -> Column:
        return F.explode(F.sequence(F.floor((F.col("start") - margin) / SCOPE_CHARS),
                                    F.floor((F.col("end") - 1 + margin) / SCOPE_CHARS)))

    identifiers = parts.where(F.col("rank").isin(rank["access"], rank["login"]))
    secrets = parts.where(F.col("rank").isin(rank["assign"], rank["hex"], rank["key"]))

    def near(candidates: DataFrame, others: DataFrame) -> DataFrame:
        looking = candidates.withColumn("cell", cells(SCOPE_CHARS)).alias("a")
        standing = others.select("text_key", cells(0).alias("cell"), "start", "end").alias("b")
        found = looking.join(standing, (F.col("a.text_key") == F.col("b.text_key"))
                             & (F.col("a.cell") == F.col("b.cell"))
                             & (F.col("b.start") < F.col("a.end") + SCOPE_CHARS)
                             & (F.col("a.start") < F.col("b.end") + SCOPE_CHARS), "left_semi")
        return found.drop("cell").distinct()

    keys = near(parts.where(F.col("rank") == rank["key"]), identifiers)
    logins = near(parts.where(F.col("rank") == rank["login"]), secrets)
    endpoints = near(near(parts.where(F.col("rank") == rank["endpoint"]), identifiers), secrets)
    return keys.union(logins).union(endpoints)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, and the spans found: ``plain`` and ``spans``.

    ``docs`` has ``doc_id`` and ``text``; one row comes out for each row.
    ``plain`` holds the secrets that need no company, ``spans`` also the
    linked parts that do not overlap them; both are arrays of (start, rank,
    end) in order, where ``rank`` is the place of the kind in ``KINDS``.
    ``text_key`` tells rows with different texts under one id apart.
    """
    key = F.xxhash64("doc_id", "text").alias("text_key")
    plain = docs.select("doc_id", key, plain_secrets(F.col("text")).alias("plain"))
    weak = docs.select(key, weak_parts(F.col("text")).alias("weak"),
                       plain_secrets(F.col("text")).alias("plain")).where(F.size("weak") > 0)
    loose = F.filter("weak", lambda w: ~F.exists(
        "plain", lambda p: (p["start"] < w["end"]) & (w["start"] < p["end"])))
    # Few rows, used by several joins: kept, so that the texts are scanned for them once.
    parts = stored(weak.select("text_key", F.explode(F.concat("plain", loose)).alias("part"))
                   .select("text_key", "part.*").distinct(), "credential-parts")
    linked = linked_parts(parts).groupBy("text_key").agg(
        F.collect_list(F.struct("start", "rank", "end")).alias("linked"))
    return plain.join(linked, "text_key", "left").select(
        "doc_id", "text_key", "plain", F.array_sort(F.concat("plain", F.coalesce(
            "linked", F.expr(f"cast(array() as {_SPANS})")))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``.

    Rows, columns and all other text stay as they are. Overlapping spans are
    replaced together.
    """
    key, spans = free_name(docs, "text_key"), free_name(docs, "spans")
    found = stored(find_secrets(docs.select("doc_id", "text")).where(F.size("spans") > 0)
                   .select(F.col("text_key").alias(key), F.col("spans").alias(spans))
                   .dropDuplicates([key]), "secrets")
    text = F.col("text")

    def between(source: Column, start: Column, end: Column) -> Column:
        return F.substr(source, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    def masked(part: Column) -> Column:
        """What stands before each span, and the mask; nothing for spans within earlier ones."""
        base = F.element_at(part, 1)["at"]
        # Finding a place takes time that grows with the text before it, so look in a piece.
        return _with(between(text, base, F.element_at(part, -1)["start"]), lambda near: F.array_join(
            F.transform(part, lambda span: F.when(span["start"] >= span["at"], F.concat(
                between(near, span["at"] - base, span["start"] - base), F.lit(mask)))), ""))

    def pieces(ends: Column) -> Column:
        placed = F.zip_with(spans, ends, lambda span, at: F.struct(span["start"].alias("start"), at.alias("at")))
        end = F.greatest(F.element_at(ends, -1), F.element_at(spans, -1)["end"])
        return F.concat(F.array_join(F.transform(_parts(placed), masked), ""),
                        F.substr(text, (end + 1).cast("int")))

    ends = _running(F.transform(spans, lambda span: span["end"]), F.lit(0).cast("long"),
                    lambda a, b: F.greatest(a, b))
    # Few texts hold secrets, so the others can mostly stay where they are.
    joined = join_small(docs.withColumn(key, F.xxhash64("doc_id", "text")), found, key, "left", MAX_MASKED)
    return joined.withColumn("text", F.when(F.col(spans).isNull(), text).otherwise(_with(ends, pieces))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
