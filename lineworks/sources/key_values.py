"""Stored ``key<TAB>value`` result lines read back as typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.text import parse_long_or_null

TAB = "\t"


def parse_key_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at its first tab; add ``key``, ``value`` and ``valid``.

    A valid line has a tab and, after it, a signed 64-bit integer in ASCII
    digits (so a second tab, spaces or letters make it invalid). ``key`` may
    be empty. Invalid lines get NULL ``key`` and ``value``.
    """
    line = F.col(line_col)
    tab_at = F.instr(line, TAB)
    value = F.when(tab_at > 0, parse_long_or_null(F.substr(line, tab_at + 1)))
    key = F.when(value.isNotNull(), F.substring_index(line, TAB, 1))
    return (lines.withColumn("value", value)
            .withColumn("key", key)
            .withColumn("valid", F.col("value").isNotNull()))


def valid_key_values(lines: DataFrame) -> DataFrame:
    """``file_id, byte_offset, key, value`` of the valid lines."""
    return (parse_key_values(lines).where("valid")
            .select("file_id", "byte_offset", "key", "value"))


def rejected_key_values(lines: DataFrame) -> DataFrame:
    """``file_id, byte_offset, line`` of the lines that are not valid."""
    return parse_key_values(lines).where(~F.col("valid")).select("file_id", "byte_offset", "line")


def long_sum(value: Column) -> Column:
    """Sum of integers that fails only if the total does not fit in 64 bits."""
    return F.sum(value.cast("decimal(38,0)")).cast("long")


def sum_by_key(kv: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """64-bit sum of values per key (partial, then final); overflow fails the job.

    Only the total has to fit in 64 bits, whatever order the values come in.
    """
    return kv.groupBy(key).agg(long_sum(F.col(value)).alias("total"))


def stored_totals_mean(kv: DataFrame, count_key: str = "count",
                       length_key: str = "length") -> DataFrame:
    """One row ``count, length, mean`` from stored tagged totals.

    Sums the values of the keys exactly equal to ``count_key`` and
    ``length_key``; other keys are ignored. ``mean`` is NULL when the count
    is 0, and no such lines give ``(0, 0, NULL)``.
    """
    totals = kv.agg(
        F.coalesce(long_sum(F.when(F.col("key") == count_key, F.col("value"))), F.lit(0))
        .cast("long").alias("count"),
        F.coalesce(long_sum(F.when(F.col("key") == length_key, F.col("value"))), F.lit(0))
        .cast("long").alias("length"))
    return totals.select("count", "length",
                         F.try_divide(F.col("length").cast("double"),
                                      F.col("count").cast("double")).alias("mean"))


def changes_between_runs(kv: DataFrame) -> DataFrame:
    """Keys whose totals differ from those of the run before: ``run, key, n, previous``.

    ``kv`` has ``run``, ``key`` and ``value``. Runs follow by name. A total is
    NULL where the run lacks the key. The first run has nothing to differ from.
    """
    totals = kv.groupBy("run", "key").agg(long_sum(F.col("value")).alias("n"))
    # One row for each run, so a window over all of them stays small.
    runs = totals.select("run").distinct().select("run", F.lead("run").over(
        Window.orderBy("run")).alias("next")).where("next IS NOT NULL")
    earlier = totals.join(F.broadcast(runs), "run").select(
        F.col("next").alias("run"), "key", F.col("n").alias("previous"))
    later = totals.join(F.broadcast(runs.select(F.col("next").alias("run"))), "run", "left_semi")
    return later.join(earlier, ["run", "key"], "full").where(
        ~F.col("n").eqNullSafe(F.col("previous"))).select("run", "key", "n", "previous")
