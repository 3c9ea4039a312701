"""Mixing document sources to target weights along a training curriculum.

Every source has a weight schedule over training time, from 0 to 1. Its
integral says how much of the mix the source supplies; its shape says when.
The documents of a source stand in a fixed shuffled order and are taken in
that order, again from the start once all are used. The words taken before a
document are inverted through the schedule's integral to the moment at which
the source's demand reaches it: that is the document's training position.

Null sources form one source of their own, null or blank texts have no words,
an empty table gives an empty mix. Repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows aimed at in one cell of a source: the largest group sorted in one task.
CELL_ROWS = 20_000

WORD = r"[^ \t-\r]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A key that is never null, so that null sources join like any other."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cyclic_schedules(sources: DataFrame, pattern: list[tuple[float, float]]) -> DataFrame:
    """Schedules dealt to the sources in code point order, null last.

    ``pattern`` lists (weight at the start, weight at the end) and repeats;
    the weight changes evenly in between. Returns ``source``, ``t``, ``weight``.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    ends = F.array(*[F.array(F.lit(float(a)), F.lit(float(b))) for a, b in pattern])
    dealt = (sources.select("source").distinct()
             .withColumn("ends", F.get(ends, (F.row_number().over(order) - 1) % len(pattern))))
    return dealt.select("source", F.posexplode("ends").alias("t", "weight")).select(
        "source", F.col("t").cast("double").alias("t"), "weight")


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float,
                   max_repeats: int) -> DataFrame:
    """How many words each source supplies, and when.

    ``sizes`` has ``key``, which stands for a source, and ``source_size``. The sources share ``share``
    times all words in proportion to the integrals of their schedules; none
    supplies more than ``max_repeats`` times its size, and what it cannot
    supply goes to the others by weight. Sources without a schedule supply
    nothing. Adds ``target`` and ``pieces``, the schedule's linear pieces with
    the integral up to each of them.

    There is one row per source here, however many documents it has.
    """
    knots = Window.partitionBy("key").orderBy("t")
    steps = (schedules.withColumn("key", _source_key(F.col("source")))
             .withColumn("t1", F.lead("t").over(knots))
             .withColumn("w1", F.lead("weight").over(knots))
             .where(F.col("t1") > F.col("t"))
             .withColumn("area", (F.col("t1") - F.col("t")) * (F.col("weight") + F.col("w1")) / 2)
             .withColumn("before", F.sum("area").over(knots) - F.col("area")))
    curves = steps.groupBy("key").agg(
        F.sum("area").alias("weight_total"),
        F.sort_array(F.collect_list(F.struct(
            "before", "t", F.col("weight").alias("w0"),
            ((F.col("w1") - F.col("weight")) / (F.col("t1") - F.col("t"))).alias("slope"))))
        .alias("pieces"))
    rows = (sizes.join(curves, "key", "left")
            .withColumn("weight_total", F.coalesce("weight_total", F.lit(0.0)))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))

    # Raise one water level over all sources: those with the least room per
    # weight fill up first and leave the rest of the demand to the others.
    room = F.when(F.col("weight_total") > 0, F.col("cap") / F.col("weight_total"))
    by_room = Window.orderBy(F.col("room").asc_nulls_last(), "key")
    before, everywhere = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = (rows.withColumn("room", room)
              .withColumn("demand", F.sum("source_size").over(everywhere) * F.lit(float(share)))
              .withColumn("cap_before", F.coalesce(F.sum(
                  F.when(F.col("room").isNotNull(), F.col("cap"))).over(before), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight_total").over(
                  by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("full", F.coalesce(
                  F.col("cap_before") + F.col("room") * F.col("weight_left") <= F.col("demand"),
                  F.lit(False))))
    supplied = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everywhere)
    weight_open = F.sum(F.when(~F.col("full"), F.col("weight_total")).otherwise(0.0)).over(
        everywhere)
    share_of_rest = F.coalesce(F.try_divide(F.col("weight_total"), weight_open), F.lit(0.0))
    target = F.when(F.col("full"), F.col("cap")).otherwise(
        (F.col("demand") - supplied) * share_of_rest)
    return filled.select("key", "source_size", target.alias("target"), "weight_total", "pieces")


def _moment(words: Column) -> Column:
    """The training time at which a source's demand reaches ``words``.

    Within a linear piece the integral is a quadratic; this is its inverse in
    the form that stays exact for level pieces.
    """
    area = words / F.col("target") * F.col("weight_total")
    piece = F.get(F.filter("pieces", lambda p: p["before"] <= area), F.size(
        F.filter("pieces", lambda p: p["before"] <= area)) - 1)
    rest = area - piece["before"]
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return piece["t"] + F.coalesce(F.try_divide(2 * rest, piece["w0"] + root), F.lit(0.0))


def plan_mix(docs: DataFrame, size: Column, schedules: DataFrame, share: float = 1.0,
             max_repeats: int = 2) -> DataFrame:
    """Decide how often each document is used, and when.

    Returns the columns of ``docs`` (``doc_id`` and ``source`` among them) and
    a struct ``mix``, which replaces a column of that name: the document's ``size``, its ``source_size``, the
    source's ``target``, ``copies`` taken and the ``positions`` of the copies.
    A copy is taken when at least half of it lies before the source's target,
    so what a source supplies differs from its target by at most half of one
    document.

    Running totals need no task that sees a whole source: documents are cut
    into cells by a hash, cells are added up first, and only the documents of
    one cell are sorted together.
    """
    docs = docs.drop("mix")
    cells = docs.count() // CELL_ROWS + 1
    shuffled = F.xxhash64(F.col("doc_id"), F.lit("order"))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        _source_key(F.col("source")).alias("key"), size.alias("size"),
        shuffled.alias("place"), F.pmod(shuffled, F.lit(cells)).alias("cell"),
        F.col("doc_id").alias("tie"))
    totals = keyed.groupBy("key", "cell").agg(F.sum("size").alias("cell_size"))
    sizes = totals.groupBy("key").agg(F.sum("cell_size").alias("source_size"))
    starts = totals.select("key", "cell", (F.sum("cell_size").over(
        Window.partitionBy("key").orderBy("cell")) - F.col("cell_size")).alias("cell_start"))
    plan = starts.join(source_targets(sizes, schedules, share, max_repeats), "key")
    placed = keyed.join(plan, ["key", "cell"]).withColumn(
        "start", F.col("cell_start") - F.col("size") + F.sum("size").over(
            Window.partitionBy("key", "cell").orderBy("place", "tie", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    starts_of_copies = F.filter(
        F.transform(rounds, lambda r: r * F.col("source_size") + F.col("start")),
        lambda at: at + F.col("size") / 2 < F.col("target"))
    taken = placed.withColumn("copies_at", starts_of_copies)
    return taken.select("doc.*", F.struct(
        "size", "source_size", "target", F.size("copies_at").alias("copies"),
        F.transform("copies_at", _moment).alias("positions")).alias("mix"))


def mix_documents(docs: DataFrame, size: Column, schedules: DataFrame, share: float = 1.0,
                  max_repeats: int = 2) -> DataFrame:
    """The training mix itself: one row per copy taken, in order of training position.

    Returns the columns of ``docs`` and ``training_position`` (0 to 1).
    """
    planned = plan_mix(docs, size, schedules, share, max_repeats)
    return (planned.withColumn("training_position", F.explode("mix.positions")).drop("mix")
            .orderBy("training_position", "doc_id"))
