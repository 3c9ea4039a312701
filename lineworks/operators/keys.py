"""Regex-keyed lines: key extraction, key statistics and deduplication.

A line's key is the first capture of a pattern (by default the text of an
``"eventId":"..."`` field), or a fallback key when the pattern is absent, so
all unmatched lines share one key. Every per-key reduction here is an
associative aggregate (count, min, min of a struct) and so is computed
partially on the map side: a hot key holding a large share of the lines is
reduced in every task before the shuffle, never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import EVENT_KEY_PATTERN, NO_MATCH_KEY, extract_key
from lineworks.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast


def with_key(lines: DataFrame, pattern: str = EVENT_KEY_PATTERN,
             fallback: str = NO_MATCH_KEY, line_col: str = "line") -> DataFrame:
    """Add ``key``: the first capture of ``pattern`` or ``fallback``."""
    return lines.withColumn("key", extract_key(line_col, pattern, fallback))


def key_line_counts(keyed: DataFrame) -> DataFrame:
    """Lines per key: ``key STRING, lines BIGINT``."""
    return keyed.groupBy("key").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def distinct_key_count(keyed: DataFrame) -> DataFrame:
    """Number of distinct keys as ``keys BIGINT`` (one row)."""
    return keyed.select("key").distinct().agg(F.count(F.lit(1)).cast("long").alias("keys"))


def approx_distinct_keys(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct keys (HyperLogLog++) as ``keys DOUBLE``."""
    return keyed.agg(F.approx_count_distinct("key", rsd).cast("double").alias("keys"))


def hot_keys(keyed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of all lines: ``key STRING, lines DOUBLE``.

    Per-key counts are exact and partially aggregated; the line total enters
    as a scalar subquery.
    """
    counts = key_line_counts(keyed)
    total = counts.agg(F.sum("lines").alias("t")).scalar()
    return (counts.where(F.col("lines") >= F.lit(min_share) * total)
            .select("key", F.col("lines").cast("double").alias("lines")))


def smallest_line_per_key(keyed: DataFrame, line_col: str = "line") -> DataFrame:
    """For each key its smallest line in UTF-8 byte order: ``key, line``.

    Independent of row order, file split and partitioning, and idempotent.
    """
    return keyed.groupBy("key").agg(F.min(line_col).alias("line"))


def arrival_order(modified_at: str = "modified_at") -> list:
    """Sort fields of arrival: landing time with unknown times last, then file, then offset."""
    return [F.col(modified_at).isNull().alias("late"), F.col(modified_at).alias("at"),
            F.col("file_id").alias("file_id"), F.col("byte_offset").alias("byte_offset")]


def first_line_by_arrival(keyed: DataFrame, input_files: DataFrame,
                          max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """For each key the line that arrived first: ``key, file_id, byte_offset, line``.

    Arrival order is the file's landing time (NULL last), then ``file_id``,
    then ``byte_offset``; the choice is a ``min`` over an ordered struct,
    which aggregates partially. When the landing-time table fits the
    broadcast bound each line is dated in place and one aggregation does the
    work; otherwise lines are first reduced to one per (key, file), so the
    landing time is joined per file rather than per line.
    """
    landed = input_files.select("file_id", "modified_at")
    if fits_broadcast(landed, max_broadcast_rows):
        return first_by_order(keyed.join(F.broadcast(landed), "file_id", "left"))
    per_file = (keyed.groupBy("key", "file_id")
                .agg(F.min(F.struct("byte_offset", "line")).alias("f"))
                .select("key", "file_id", "f.byte_offset", "f.line"))
    return first_by_order(per_file.join(landed, "file_id", "left"))


def first_by_order(timed: DataFrame) -> DataFrame:
    """Reduce rows carrying ``modified_at`` to the first per key in arrival order."""
    best = timed.groupBy("key").agg(
        F.min(F.struct(*arrival_order(), F.col("line"))).alias("b"))
    return best.select("key", F.col("b.file_id").alias("file_id"),
                       F.col("b.byte_offset").alias("byte_offset"),
                       F.col("b.line").alias("line"))
