"""Word operators: tokens, counts and token statistics.

A token is a maximal run of characters other than space, tab, LF, CR and
form feed; case, punctuation and Unicode form are kept, and tokens compare
by exact code points. Counts aggregate with a map-side partial step, so a
very frequent word never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import TOKEN_PATTERN, token_count, tokens, utf16_length
from lineworks.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from lineworks.session import scratch_path


def emit_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``(word, 1)`` row per token occurrence; blank lines give no rows."""
    return lines.select(F.explode(tokens(line_col)).alias("word"),
                        F.lit(1).cast("long").alias("n"))


def word_counts(lines: DataFrame, line_col: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each distinct token, optionally per group ``by``.

    Returns ``*by, word STRING, n BIGINT``; 64-bit sums fail on overflow
    rather than wrap.
    """
    exploded = lines.select(*by, F.explode(tokens(line_col)).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).cast("long").alias("n"))


def sum_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Re-aggregate partial ``(word, n)`` counts to one total per word and group."""
    return counts.groupBy(*by, "word").agg(F.sum("n").cast("long").alias("n"))


def word_counts_by_file_group(lines: DataFrame, groups: DataFrame, group_col: str,
                              max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                              line_col: str = "line") -> DataFrame:
    """Word counts per group of files: ``group_col, word, n``.

    ``groups`` maps ``file_id`` to the group (a landing day, say); files it
    does not list fall in the NULL group. When it fits the broadcast bound,
    each line is tagged in place and counted once per (group, word);
    otherwise words are counted per file first and the per-file counts, one
    join row per file, are tagged and summed.
    """
    side = groups.select("file_id", group_col)
    if fits_broadcast(side, max_broadcast_rows):
        return word_counts(lines.join(F.broadcast(side), "file_id", "left"), line_col,
                           by=(group_col,))
    per_file = word_counts(lines, line_col, by=("file_id",))
    return sum_counts(per_file.join(side, "file_id", "left"), by=(group_col,)).select(
        group_col, "word", "n")


def token_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: token occurrences, their total UTF-16 length and the mean length.

    Tokens are extracted once per line; their count and summed length come
    from that array, so no row is exploded. With no tokens the row is
    ``(0, 0, NULL)``.
    """
    per_line = lines.select(tokens(line_col).alias("t")).select(
        F.size("t").cast("long").alias("c"),
        F.aggregate("t", F.lit(0).cast("long"), lambda acc, t: acc + utf16_length(t))
        .alias("l"))
    totals = per_line.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("count"),
                          F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("length"))
    return totals.select("count", "length",
                         F.try_divide(F.col("length").cast("double"),
                                      F.col("count").cast("double")).alias("mean"))


def word_length_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Token occurrences per token length: ``len BIGINT, tokens BIGINT``."""
    lengths = lines.select(
        F.explode(F.transform(tokens(line_col), lambda t: utf16_length(t))).alias("len"))
    return lengths.groupBy("len").agg(F.count(F.lit(1)).cast("long").alias("tokens"))


def tokens_per_line_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per number of tokens: ``tokens BIGINT, lines BIGINT`` (0 for blank lines)."""
    return (lines.select(token_count(line_col).alias("tokens"))
            .groupBy("tokens").agg(F.count(F.lit(1)).cast("long").alias("lines")))


def frequent_words(lines: DataFrame, min_share: float = 0.001,
                   line_col: str = "line") -> DataFrame:
    """Words making up at least ``min_share`` of all token occurrences.

    Counts are exact: the distributed count is already partially aggregated,
    and the total token count enters as a scalar subquery, so no row set
    passes through the driver. Returns ``word STRING, n DOUBLE``.
    """
    counts = word_counts(lines, line_col)
    total = counts.agg(F.sum("n").alias("t")).scalar()
    return (counts.where(F.col("n") >= F.lit(min_share) * total)
            .select("word", F.col("n").cast("double").alias("n")))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01,
                          line_col: str = "line") -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++), as ``words DOUBLE``."""
    exploded = lines.select(F.explode(tokens(line_col)).alias("word"))
    return exploded.agg(F.approx_count_distinct("word", rsd).cast("double").alias("words"))


def pair_associations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often one token directly follows another, against chance: ``first, second, n, lift``.

    ``lift`` is 1 if the second token follows the first as often as it would
    in random order, and above 1 if the two belong together. The counts of the
    pairs are stored in the work folder, as both sides are summed from them.
    """
    row = lines.select(tokens(line_col).alias("t")).where(F.size("t") > 1)
    pairs = row.select(F.explode(F.arrays_zip(
        F.slice("t", 1, F.size("t") - 1).alias("first"), F.slice("t", 2, F.size("t") - 1)
        .alias("second"))).alias("pair")).select("pair.first", "pair.second")
    path = scratch_path(lines.sparkSession, "pair-counts")
    pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = lines.sparkSession.read.parquet(path)
    leads = counts.groupBy("first").agg(F.sum("n").alias("a"))
    follows = counts.groupBy("second").agg(F.sum("n").alias("b"))
    total = counts.agg(F.sum("n").alias("total")).scalar()
    lift = F.col("n").cast("double") * total / (F.col("a").cast("double") * F.col("b"))
    return counts.join(leads, "first").join(follows, "second").select(
        "first", "second", "n", lift.alias("lift"))


__all__ = ["TOKEN_PATTERN", "emit_tokens", "word_counts", "sum_counts", "token_totals",
           "word_counts_by_file_group",
           "word_length_histogram", "tokens_per_line_histogram", "frequent_words",
           "approx_distinct_words", "pair_associations"]
