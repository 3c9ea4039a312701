"""The text jobs, from input paths to an output directory.

Each job reads every input path as lines of text (several paths form one
bag), computes its result with the operators of this package and replaces
the output directory with ``key<TAB>value`` text lines. An output path that
equals or contains an input path is refused before anything is deleted.

Run one from a shell with ``python -m lineworks JOB [options] INPUT... OUTPUT``.
With ``--table NAME`` the inputs are dataset folders and the lines are the
visible lines of that line table (see :mod:`lineworks.sources.tables`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import (EVENT_KEY_PATTERN, NO_MATCH_KEY, PAD_SUFFIX,
                                      RECORD_DATE_PATTERN, utf16_length)
from lineworks.operators import events, integers, keys, lengths, records, words
from lineworks.operators.replicate import replicate_side
from lineworks.operators.sort import counting_sort, total_sort
from lineworks.sources.text_files import (check_output_path, read_key_value_text,
                                          read_text_lines, write_key_values, write_lines,
                                          write_named_outputs, write_no_lines)
from lineworks.sources.key_values import parse_key_values, stored_totals_mean
from lineworks.sources.raw_files import raw_file_lines
from lineworks.sources.tables import load_visible, read_input_files


def _lines(spark: SparkSession, inputs: Sequence[str], output: str,
           table: str | None = None) -> DataFrame:
    """The input lines: text files, or with ``table`` the visible lines of that
    line table in each input dataset folder."""
    check_output_path(output, inputs)
    if table is None:
        return read_text_lines(spark, inputs)
    return reduce(DataFrame.unionByName,
                  [load_visible(spark, d, table).select("line") for d in inputs])


def key_value_results_job(spark: SparkSession, dataset: str, output: str) -> None:
    """Stored result lines of a dataset folder, split into accepted and rejected rows.

    One pass writes ``output=accepted/`` (``file_id, byte_offset, key,
    value``) and ``output=rejected/`` (``file_id, byte_offset, line``) as
    Parquet.
    """
    check_output_path(output, [dataset])
    parsed = parse_key_values(load_visible(spark, dataset, "result_lines"))
    rows = parsed.select(
        F.when(F.col("valid"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("output"),
        "file_id", "byte_offset", "key", "value",
        F.when(~F.col("valid"), F.col("line")).alias("line"))
    (rows.write.mode("overwrite").partitionBy("output").parquet(output))


def sort_number_lines_job(spark: SparkSession, dataset: str, output: str,
                          quarantine: str) -> None:
    """Valid number lines ascending as text; the others, with a reason, to ``quarantine``."""
    check_output_path(output, [dataset])
    check_output_path(quarantine, [dataset, output])
    lines = load_visible(spark, dataset, "number_lines")
    (integers.invalid_integer_lines(lines).select("file_id", "byte_offset", "line", "reason")
     .write.mode("overwrite").parquet(quarantine))
    values = integers.valid_integers(lines)
    write_lines(total_sort(values, "n"), output, F.col("n").cast("string"), [dataset])


def event_table_job(spark: SparkSession, dataset: str, output: str, rejected: str) -> None:
    """Event log lines as a table of events partitioned by day; lines without one to ``rejected``."""
    check_output_path(output, [dataset])
    check_output_path(rejected, [dataset, output])
    files = read_input_files(spark, dataset)
    lines = events.with_event(load_visible(spark, dataset, "event_lines", input_files=files))
    (lines.where("event IS NULL").drop("event").write.mode("overwrite").parquet(rejected))
    (events.event_table(lines, files).write.mode("overwrite").partitionBy("day").parquet(output))


def raw_files_job(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
    """Lines of whole files, read as bytes, to text. Every compressed member counts."""
    check_output_path(output, inputs)
    files = spark.read.format("binaryFile").load(list(inputs)).select(
        F.lit(0).alias("file_id"), "path", "content")
    write_lines(raw_file_lines(files), output, "line", inputs)


def pad_records_job(spark: SparkSession, inputs: Sequence[str], output: str, suffix: str = PAD_SUFFIX,
                    table: str | None = None) -> None:
    """Records padded with ``suffix`` to the width of the widest, one text line per record."""
    lines = _lines(spark, inputs, output, table)
    write_lines(records.pad_to_full_width(lines, lines, suffix), output, "line", inputs)


def emit_tokens_job(spark: SparkSession, inputs: Sequence[str], output: str,
                    table: str | None = None) -> None:
    """One ``word<TAB>1`` line per token, not summed (a map-only job)."""
    tokens = words.emit_tokens(_lines(spark, inputs, output, table))
    write_key_values(tokens, output, "word", "n", inputs)


def word_count_job(spark: SparkSession, inputs: Sequence[str], output: str,
                   named_outputs: Sequence[str] = (),
                   table: str | None = None) -> None:
    """``word<TAB>n`` per distinct token; also copied to each named output.

    With named outputs, every name (the main output being ``part``) gets its
    own ``output=<name>/`` folder holding the final counts.
    """
    counts = words.word_counts(_lines(spark, inputs, output, table))
    if named_outputs:
        write_named_outputs(counts, output, ["part", *named_outputs], "word", "n", inputs)
    else:
        write_key_values(counts, output, "word", "n", inputs)


def line_stats_job(spark: SparkSession, inputs: Sequence[str], output: str,
                   table: str | None = None) -> None:
    """``count<TAB>N`` and ``length<TAB>L`` in one file; no data file for no lines."""
    lens = _lines(spark, inputs, output, table).select(utf16_length("line").alias("len"))
    write_key_values(lengths.line_stats(lens), output, "metric", "total", inputs,
                     single_file=True, order_by="metric", lazy=True)


def mean_line_length_job(spark: SparkSession, inputs: Sequence[str], output: str,
                         table: str | None = None) -> DataFrame:
    """The length job, then its read-back step: the mean from the stored totals.

    Returns one row ``count, length, mean`` (``(0, 0, NULL)`` for no lines).
    """
    line_stats_job(spark, inputs, output, table)
    stored = read_key_value_text(spark, output)
    return stored_totals_mean(stored)


def mean_word_length_job(spark: SparkSession, inputs: Sequence[str], output: str,
                         table: str | None = None) -> DataFrame:
    """Token ``count`` and total ``length`` as key/value lines, then the mean read back.

    Returns one row ``count, length, mean`` (``(0, 0, NULL)`` with no tokens).
    """
    totals = words.token_totals(_lines(spark, inputs, output, table))
    tagged = totals.select(F.explode(F.array(
        F.struct(F.lit("count").alias("k"), F.col("count").alias("v")),
        F.struct(F.lit("length").alias("k"), F.col("length").alias("v")))).alias("t"))
    write_key_values(tagged.select("t.k", "t.v"), output, "k", "v", inputs,
                     single_file=True, order_by="k")
    return stored_totals_mean(read_key_value_text(spark, output))


def sort_lengths_job(spark: SparkSession, inputs: Sequence[str], output: str,
                     table: str | None = None) -> None:
    """Line lengths ascending, one per line, across part files in name order.

    Lengths have few distinct values, so this is a counting sort: only the
    histogram is shuffled and the output is generated in order.
    """
    lens = _lines(spark, inputs, output, table).select(utf16_length("line").alias("len"))
    write_lines(counting_sort(spark, lens, "len"), output, F.col("len").cast("string"), inputs)


def sort_integers_job(spark: SparkSession, inputs: Sequence[str], output: str,
                      strict: bool = True, rejected: str | None = None,
                      table: str | None = None) -> None:
    """Integer lines ascending by value; strict mode fails on any bad line.

    A failed run leaves no output, not even that of an earlier one. In lenient
    mode the bad lines, with a reason, can go to ``rejected``.
    """
    lines = _lines(spark, inputs, output, table)
    if strict:
        write_no_lines(spark, output, inputs)
    values = integers.parse_integers_strict(lines) if strict else integers.valid_integers(lines)
    if rejected and not strict:
        bad_lines = integers.invalid_integer_lines(lines)
        write_key_values(bad_lines, rejected, "reason", "line", [*inputs, output])
    write_lines(total_sort(values, "n"), output, F.col("n").cast("string"), inputs)


def sort_lines_job(spark: SparkSession, inputs: Sequence[str], output: str,
                   table: str | None = None) -> None:
    """All lines in ascending order of their UTF-8 bytes, across part files in name order."""
    write_lines(total_sort(_lines(spark, inputs, output, table), "line"), output, "line", inputs)


def dedup_job(spark: SparkSession, inputs: Sequence[str], output: str,
              pattern: str = EVENT_KEY_PATTERN, fallback: str = NO_MATCH_KEY,
              table: str | None = None) -> None:
    """``key<TAB>line``: one line per regex key (its smallest), in key order."""
    keyed = keys.with_key(_lines(spark, inputs, output, table), pattern, fallback)
    firsts = keys.smallest_line_per_key(keyed)
    write_key_values(firsts, output, "key", "line", inputs, order_by="key")


def side_file_job(spark: SparkSession, inputs: Sequence[str], output: str, side: str,
                  table: str | None = None) -> None:
    """Every line of the side file repeated once per input line, sorted."""
    lines = _lines(spark, inputs, output, table)
    side_lines = read_text_lines(spark, side)
    rows = replicate_side(spark, lines, side_lines)
    write_lines(rows, output, "line", [*inputs, side])


def filter_pad_job(spark: SparkSession, inputs: Sequence[str], output: str,
                   pattern: str = RECORD_DATE_PATTERN, suffix: str = PAD_SUFFIX,
                   table: str | None = None) -> None:
    """Records whose last field matches ``pattern``, padded with ``suffix``, sorted."""
    kept = records.filter_pad(_lines(spark, inputs, output, table), pattern, suffix)
    write_lines(total_sort(kept, "line"), output, "line", inputs)


def split_by_patterns_job(spark: SparkSession, inputs: Sequence[str], output: str,
                          patterns: Sequence[str], suffix: str = PAD_SUFFIX,
                          table: str | None = None) -> None:
    """One ``pattern=<p>/`` folder per date pattern; none for a pattern without rows."""
    rows = records.split_by_patterns(_lines(spark, inputs, output, table), patterns, suffix)
    write_lines(rows.sortWithinPartitions("pattern"), output, "line", inputs,
                partition_by="pattern")


JOBS = {
    "tokens": emit_tokens_job,
    "wordcount": word_count_job,
    "linestats": line_stats_job,
    "linemean": mean_line_length_job,
    "wordmean": mean_word_length_job,
    "sortlengths": sort_lengths_job,
    "sortints": sort_integers_job,
    "sortlines": sort_lines_job,
    "dedup": dedup_job,
    "sidefile": side_file_job,
    "filterpad": filter_pad_job,
    "splitpatterns": split_by_patterns_job,
    "padwidth": pad_records_job,
}

DATASET_JOBS = {
    "kvresults": key_value_results_job,
    "sortnumbers": sort_number_lines_job,
    "eventtable": event_table_job,
}
