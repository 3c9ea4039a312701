"""Maintained tables over a dataset folder: upserts, restartable totals, append-once.

Each function plays the maintenance runs against a stored table in the
shared work folder (``spark.checkpoint.dir``) and returns the table as it
stands after the last run. Runs are split by the files' landing time, as
they would arrive in production; every run can be repeated without changing
the table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.text import utc_day, utf16_length
from lineworks.operators import records
from lineworks.operators.joins import join_small
from lineworks.plans import incremental
from lineworks.plans.reports import LANDING_CUTOFF, EVENT_KEY
from lineworks.session import scratch_path
from lineworks.sources.tables import (lines_of_files, load_visible, read_input_files, read_lines,
                                      visible_lines)


def _landed_before(files: DataFrame, cutoff: str) -> DataFrame:
    """``file_id`` of files that landed before ``cutoff``, a UTC time.

    Compared as microseconds since the epoch, so the session time zone does
    not move the cutoff.
    """
    at = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    micros = int(at.timestamp()) * 1_000_000
    return files.where(F.unix_micros("modified_at") < F.lit(micros)).select("file_id")


def _split_runs(lines: DataFrame, files: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Lines of files landed before ``cutoff``, and all others (later, unknown or NULL time)."""
    early = _landed_before(files, cutoff)
    return (join_small(lines, early, "file_id", "left_semi"),
            join_small(lines, early, "file_id", "left_anti"))


def upsert_word_count_table(spark: SparkSession, base_dir: str,
                            table_dir: str | None = None) -> DataFrame:
    """Word-count table built by run 1 (early files) and merged with run 2 (the rest)."""
    table_dir = table_dir or scratch_path(spark, "word-count-table")
    files = read_input_files(spark, base_dir)
    run1, run2 = _split_runs(load_visible(spark, base_dir, "prose_lines", input_files=files),
                             files, LANDING_CUTOFF)
    incremental.upsert_word_counts(run1, table_dir, "1")
    incremental.upsert_word_counts(run2, table_dir, "2")
    return incremental.word_count_table(spark, table_dir)


def upsert_first_event_lines(spark: SparkSession, base_dir: str,
                             table_dir: str | None = None) -> DataFrame:
    """First-line-per-key table from run 1, merged with run 2; earliest arrival wins."""
    table_dir = table_dir or scratch_path(spark, "first-lines-table")
    files = read_input_files(spark, base_dir)
    keyed = load_visible(spark, base_dir, "event_lines", derive=EVENT_KEY, input_files=files,
                         dedup=False)
    run1, run2 = _split_runs(keyed, files, LANDING_CUTOFF)
    incremental.upsert_first_lines(run1, files, table_dir, "1")
    incremental.upsert_first_lines(run2, files, table_dir, "2")
    return incremental.first_lines_table(spark, table_dir, files)


def _file_sizes(spark: SparkSession, lines: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id, modified_at, lines`` of every file holding lines, listed or not.

    One pass over the ``file_id`` column; the listing is stored.
    """
    path = scratch_path(spark, "file-sizes")
    sizes = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    join_small(sizes, files.select("file_id", "modified_at"), "file_id", "left").write.parquet(path)
    return spark.read.parquet(path)


def _share(sizes: DataFrame, batches: int) -> int:
    """The lines of a batch, if all lines are to make about so many batches."""
    return -(-(sizes.agg(F.sum("lines")).first()[0] or 1) // batches)


def incremental_line_totals(spark: SparkSession, base_dir: str, batches: int = 3,
                            batches_per_start: int = 2, table_dir: str | None = None) -> DataFrame:
    """Restartable length job over prose files in landing order.

    The files are cut into about ``batches`` batches of equal volume, so how
    often the table is read does not depend on the number of files. The job is
    started repeatedly, each start stopping after ``batches_per_start``
    batches, until no file is left; the stored per-file totals record which
    files are done, so every file is counted exactly once. Returns the totals
    as ``metric, total`` rows.
    """
    table_dir = table_dir or scratch_path(spark, "line-totals")
    files = read_input_files(spark, base_dir)
    raw = read_lines(spark, base_dir, "prose_lines")
    landing = _file_sizes(spark, raw, files)

    def lens_of(batch_files: DataFrame) -> DataFrame:
        chosen = lines_of_files(raw, batch_files)
        return visible_lines(chosen, files, derive={"len": utf16_length}, keep_line=False)

    # A start that stores fewer batches than it may has found the last one.
    while incremental.run_line_totals(spark, lens_of, landing, table_dir, _share(landing, batches),
                                      stop_after=batches_per_start) == batches_per_start:
        pass
    return incremental.stored_line_totals(spark, table_dir)


def append_padded_records_once(spark: SparkSession, base_dir: str, jobs: int = 2,
                               table_dir: str | None = None) -> DataFrame:
    """Padded dated records appended to a table, one batch per landing day.

    Days are taken in order, as many together as make up one of about ``jobs``
    equal shares of the lines. Each job reads only its own files (see
    :func:`lineworks.sources.tables.lines_of_files`) and replaces only the
    days it holds, so any of them can run again.
    """
    table_dir = table_dir or scratch_path(spark, "padded-records")
    files = read_input_files(spark, base_dir)
    raw = read_lines(spark, base_dir, "record_lines")
    # Files without a landing time, and files missing from the listing, form the last batch.
    sizes = _file_sizes(spark, raw, files).withColumn(
        "batch", F.coalesce(utc_day("modified_at").cast("string"), F.lit("unknown")))
    # One row per day.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    days = (sizes.groupBy("batch").agg(F.sum("lines").alias("lines"))
            .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
            .groupBy(F.expr(f"before div {_share(sizes, jobs)}").alias("job"))
            .agg(F.min("batch").alias("first"), F.max("batch").alias("last")))
    for job in days.orderBy("job").collect():
        chosen = sizes.where(F.col("batch").between(job.first, job.last)).select("file_id", "batch")
        lines = visible_lines(lines_of_files(raw, chosen), files)
        incremental.append_batches_once(
            records.filter_pad(lines).select("file_id", "byte_offset", "line"), chosen, table_dir)
    return incremental.appended_rows(spark, table_dir,
                                     "file_id BIGINT, byte_offset BIGINT, line STRING")


__all__ = ["upsert_word_count_table", "upsert_first_event_lines", "incremental_line_totals",
           "append_padded_records_once"]
