"""Delimited records: last field, field counts, date filters and padding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import (PAD_SUFFIX, RECORD_DATE_PATTERN, RECORD_DELIMITER,
                                      append_suffix, field_count, last_field, matches)


def filter_last_field(lines: DataFrame, pattern: str = RECORD_DATE_PATTERN,
                      delimiter: str = RECORD_DELIMITER, line_col: str = "line") -> DataFrame:
    """Records whose last field contains a match of ``pattern`` (unanchored)."""
    return lines.where(matches(last_field(line_col, delimiter), pattern))


def pad(lines: DataFrame, suffix: str = PAD_SUFFIX, line_col: str = "line") -> DataFrame:
    """Append ``suffix`` to each line, keeping every other column."""
    return lines.withColumn(line_col, append_suffix(line_col, suffix))


def filter_pad(lines: DataFrame, pattern: str = RECORD_DATE_PATTERN, suffix: str = PAD_SUFFIX,
               delimiter: str = RECORD_DELIMITER, line_col: str = "line") -> DataFrame:
    """The line-edit job's variant: keep records dated by ``pattern``, then pad them."""
    return pad(filter_last_field(lines, pattern, delimiter, line_col), suffix, line_col)


def field_count_histogram(lines: DataFrame, delimiter: str = RECORD_DELIMITER) -> DataFrame:
    """Lines per number of fields (trailing delimiters removed): ``fields, lines``."""
    return (lines.select(field_count("line", delimiter).alias("fields"))
            .groupBy("fields").agg(F.count(F.lit(1)).cast("long").alias("lines")))


def split_by_patterns(lines: DataFrame, patterns: Sequence[str], suffix: str = PAD_SUFFIX,
                      delimiter: str = RECORD_DELIMITER) -> DataFrame:
    """One row per line and pattern its last field matches: ``pattern, line`` (padded).

    Each pattern is a literal regex, compiled once; a line matching several
    patterns appears under each.
    """
    field = last_field("line", delimiter)
    hits = F.array(*[F.when(matches(field, p), F.lit(p)) for p in patterns])
    return (lines.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("pattern"),
                         append_suffix("line", suffix).alias("line")))


def _width(line_col: str, delimiter: str) -> Column:
    """Fields of a line, empty ones at its end included."""
    line = F.col(line_col)
    return (F.length(line) - F.length(F.replace(line, F.lit(delimiter), F.lit("")))
            + F.lit(len(delimiter))) / F.lit(len(delimiter))


def pad_to_full_width(lines: DataFrame, all_lines: DataFrame, marker: str = PAD_SUFFIX,
                      delimiter: str = RECORD_DELIMITER, line_col: str = "line") -> DataFrame:
    """Append ``marker`` to each line for every field it lacks to the widest of ``all_lines``.

    The width is one number, found in a pass of its own that moves no text.
    ``all_lines`` may hold copies, which don't change it.
    """
    widest = all_lines.agg(F.max(_width(line_col, delimiter)).alias("width")).scalar()
    missing = (widest - _width(line_col, delimiter)).cast("int")
    return lines.withColumn(line_col, F.concat(line_col, F.repeat(F.lit(marker), missing)))
