"""Stored tables maintained run by run, safe to rerun and to restart.

A stored table is a Parquet folder partitioned by ``run``: each run writes
only its own partition, with dynamic partition overwrite, so running the
same run twice leaves the table unchanged and a run that stopped half-way is
simply run again. Reading the table folds the runs together with an
associative aggregate (sum for counts, earliest arrival for first lines),
which Spark computes partially on the map side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.operators import keys, words
from lineworks.operators.joins import join_small
from lineworks.session import scratch_path
from lineworks.sources.tables import attach_file_info

RUN_COL = "run"


def write_run(df: DataFrame, table_dir: str, run_id: str) -> None:
    """Replace run ``run_id`` of the stored table with ``df`` (other runs untouched)."""
    write_runs(df.withColumn(RUN_COL, F.lit(str(run_id))), table_dir)


def write_runs(df: DataFrame, table_dir: str) -> None:
    """Replace the runs that the ``run`` column of ``df`` names (other runs untouched)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN_COL).parquet(table_dir))


WORD_COUNT_SCHEMA = "word STRING, n BIGINT"
FIRST_LINE_SCHEMA = "key STRING, file_id BIGINT, byte_offset BIGINT, line STRING"
FILE_TOTALS_SCHEMA = "file_id BIGINT, lines BIGINT, length BIGINT"


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet folder with a known schema; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_runs(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All runs of a stored table whose rows have ``schema`` (plus the ``run`` column)."""
    return read_stored(spark, table_dir, f"{schema}, {RUN_COL} STRING")


# --- word-count table ------------------------------------------------------

def upsert_word_counts(lines: DataFrame, table_dir: str, run_id: str) -> None:
    """Add the word counts of ``lines`` to the stored table as run ``run_id``."""
    write_run(words.word_counts(lines), table_dir, run_id)


def word_count_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored word counts: ``word, n`` summed over all runs."""
    return words.sum_counts(read_runs(spark, table_dir, WORD_COUNT_SCHEMA).select("word", "n"))


def compact_word_counts(spark: SparkSession, table_dir: str, new_dir: str) -> None:
    """Fold all runs of a word-count table into a new table holding one run.

    Later runs can be added to ``new_dir`` as before; ``table_dir`` is left
    as it is, for the caller to retire once readers use ``new_dir``.
    """
    write_run(word_count_table(spark, table_dir), new_dir, "base")


# --- first-line-per-key table ----------------------------------------------

def upsert_first_lines(keyed: DataFrame, input_files: DataFrame, table_dir: str,
                       run_id: str) -> None:
    """Merge the earliest-arrived line per key of ``keyed`` as run ``run_id``.

    Each run stores at most one candidate per key; a stored line is replaced
    in the folded table only by an earlier one.
    """
    write_run(keys.first_line_by_arrival(keyed, input_files), table_dir, run_id)


def first_lines_table(spark: SparkSession, table_dir: str, input_files: DataFrame) -> DataFrame:
    """The stored first line per key: ``key, file_id, byte_offset, line``."""
    runs = read_runs(spark, table_dir, FIRST_LINE_SCHEMA).select(
        "key", "file_id", "byte_offset", "line")
    timed = attach_file_info(runs, input_files, "modified_at")
    return keys.first_by_order(timed)


def compact_first_lines(spark: SparkSession, table_dir: str, input_files: DataFrame,
                        new_dir: str) -> None:
    """Fold all runs of a first-line table into a new table holding one run."""
    write_run(first_lines_table(spark, table_dir, input_files), new_dir, "base")


# --- append-once table -----------------------------------------------------

def append_batches_once(rows: DataFrame, batches: DataFrame, table_dir: str,
                        schema: str = "file_id BIGINT, byte_offset BIGINT, line STRING") -> None:
    """Append the rows of one or more batches to the output table; a rerun adds nothing.

    ``batches`` has ``file_id, batch``. One job writes all batches given, each
    replacing only its own partition. Rows of files already stored under
    another batch are left out, so a file that moves to another batch (its
    landing time corrected, say) is still stored once.
    """
    spark = rows.sparkSession
    named = join_small(rows, batches.select("file_id", F.col("batch").cast("string").alias(RUN_COL)),
                       "file_id")
    stored = read_runs(spark, table_dir, schema).select(
        "file_id", F.col(RUN_COL).alias("_stored")).distinct()
    elsewhere = join_small(stored, batches, "file_id").where("_stored <> batch").select("file_id")
    write_runs(named.join(elsewhere, "file_id", "left_anti"), table_dir)


def append_batch_once(rows: DataFrame, table_dir: str, batch_id: str,
                      schema: str = "file_id BIGINT, byte_offset BIGINT, line STRING") -> None:
    """Append one batch, see :func:`append_batches_once`."""
    batches = rows.select("file_id").distinct().withColumn("batch", F.lit(str(batch_id)))
    append_batches_once(rows, batches, table_dir, schema)


def appended_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows appended so far, each batch's once."""
    return read_runs(spark, table_dir, schema).drop(RUN_COL)


# --- restartable totals over files in landing order ------------------------

def landing_batches(spark: SparkSession, files: DataFrame, batch_lines: int) -> DataFrame:
    """``file_id, batch``: files in landing order, a new batch about every ``batch_lines`` lines.

    ``files`` has ``file_id, modified_at, lines``. Landing order is
    ``modified_at`` (NULL last), then ``file_id``. Batches follow the volume,
    so many small files share one and their number does not grow with that of
    the files. The lines before each file are added up per range of the sorted
    listing first, so no task passes over all files. The result is stored.
    """
    order = [F.col("modified_at").isNull(), F.col("modified_at"), F.col("file_id")]
    ordered, planned = scratch_path(spark, "landing-order"), scratch_path(spark, "batches")
    (files.select("file_id", "modified_at", "lines").repartitionByRange(*order)
     .withColumn("_part", F.spark_partition_id()).write.parquet(ordered))
    listing = spark.read.parquet(ordered)
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = listing.groupBy("_part").agg(F.sum("lines").alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = listing.join(F.broadcast(offsets), "_part").select("file_id", (
        F.col("_offset") + F.coalesce(F.sum("lines").over(before), F.lit(0))).alias("_before"))
    (placed.select("file_id", F.expr(f"_before div {int(batch_lines)}").alias("batch"))
     .write.parquet(planned))
    return spark.read.parquet(planned)


def committed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """``file_id`` of every file whose totals are stored."""
    return read_runs(spark, table_dir, FILE_TOTALS_SCHEMA).select("file_id").distinct()


def run_line_totals(spark: SparkSession, lens_of: Callable[[DataFrame], DataFrame],
                    landing: DataFrame, table_dir: str, batch_lines: int,
                    stop_after: int | None = None) -> int:
    """Store per-file line counts and lengths, one batch of files at a time.

    ``landing`` lists the files to count (``file_id, modified_at, lines``, the
    last being how many rows a file has about);
    ``lens_of(batch_files)`` returns ``file_id, len`` for the visible lines
    of the files listed in ``batch_files``. The files already stored are the
    durable record of progress: each call takes the remaining files in
    landing order, cuts them into batches of about ``batch_lines`` lines and
    stores each batch's per-file totals as one run, so a stopped job resumes
    with the next file and no file is counted twice, even if the listing
    changed meanwhile. ``stop_after`` ends the call after that many batches.
    Returns the number of batches stored.
    """
    pending = landing.join(committed_files(spark, table_dir), "file_id", "left_anti")
    batches = landing_batches(spark, pending, batch_lines)
    todo = batches.groupBy("batch").agg(F.min("file_id").alias("first")).orderBy("batch")
    runs = (todo if stop_after is None else todo.limit(stop_after)).collect()
    for run in runs:
        chosen = batches.where(F.col("batch") == run.batch)
        per_file = lens_of(chosen).groupBy("file_id").agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.coalesce(F.sum("len"), F.lit(0)).cast("long").alias("length"))
        # Files without visible lines are stored too, so they count as done.
        totals = (chosen.select("file_id").join(per_file, "file_id", "left")
                  .fillna(0, ["lines", "length"]))
        write_run(totals, table_dir, f"from-{run.first}")
    return len(runs)


def stored_line_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored totals as the length job's two tagged rows (none for no lines)."""
    runs = read_runs(spark, table_dir, FILE_TOTALS_SCHEMA)
    total = runs.agg(F.sum("lines").cast("long").alias("count"),
                     F.sum("length").cast("long").alias("length"))
    return (total.where(F.col("count") > 0)
            .select(F.explode(F.array(
                F.struct(F.lit("count").alias("metric"), F.col("count").alias("total")),
                F.struct(F.lit("length").alias("metric"), F.col("length").alias("total"))))
                .alias("m"))
            .select("m.metric", "m.total"))
