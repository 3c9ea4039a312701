"""Total sorts whose output positions are those of the written part files.

``orderBy`` range-partitions the rows and sorts each partition, so the
sort stays parallel and partition ``i`` holds keys no greater than those of
partition ``i + 1``; written out, part files in name order are ascending.
The 1-based position of each row in that written order is derived without
funnelling rows anywhere: the sorted rows are tagged with their partition
and in-partition index, written once to the shared work folder (so the
partition layout is fixed), and each partition's starting offset comes from
a table with one row per partition.

Columns with few distinct values (line lengths) take a counting sort
instead: only their histogram is shuffled, and the sorted rows are generated
in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.session import scratch_path

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def total_sort(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Ascending total order by ``keys``; duplicates kept."""
    return df.orderBy(*keys)


def with_positions(spark: SparkSession, ordered: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the partition-by-partition order.

    ``ordered`` must already be in its final order (for example the result of
    :func:`total_sort`). Its rows are tagged with partition and index and
    written once as a Parquet table in the shared work folder, which fixes
    the layout; the per-partition counts then read only the 8-byte tag
    column, and the rows get their offsets from a broadcast table with one
    row per partition. Returns ``pos, *columns`` (row order not kept; the
    ``pos`` column carries it).
    """
    path = scratch_path(spark, "ordered")
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    part = F.shiftright("_row", _INDEX_BITS)
    index = F.col("_row").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = tagged.select(part.alias("_part")).groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so one window partition is fine.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_start"))
    cols = [c for c in ordered.columns]
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .select((F.col("_start") + index + 1).cast("long").alias(pos_col), *cols))


def expand_runs(runs: DataFrame, value_col: str, count_col: str, start_col: str,
                total: int, pos_col: str = "pos", chunk_rows: int = 1_000_000,
                rows_per_partition: int = 8_000_000) -> DataFrame:
    """Rows ``pos, value`` from runs: each run's value repeated ``count`` times.

    ``runs`` holds ``value, count, start`` with ``start`` the 0-based position
    of the run's first row and ``total`` rows in all. Runs are cut into
    chunks of at most ``chunk_rows``; the chunk table (about
    ``total / chunk_rows`` rows plus one per run) is range-partitioned by
    start, so each task generates a contiguous slice of positions in order and
    a run holding most of the rows is spread over many tasks.
    """
    chunk = F.lit(chunk_rows).cast("long")
    chunks = (runs.select(value_col, count_col, start_col, F.explode(F.sequence(
                  F.lit(0).cast("long"), F.expr(f"({count_col} - 1) div {chunk_rows}")))
                  .alias("_k"))
              .select(value_col, (F.col(start_col) + F.col("_k") * chunk).alias("_from"),
                      F.least(chunk, F.col(count_col) - F.col("_k") * chunk).alias("_len")))
    parts = max(1, -(-total // rows_per_partition))
    ordered_chunks = chunks.repartitionByRange(parts, "_from").sortWithinPartitions("_from")
    return ordered_chunks.select(
        F.explode(F.sequence(F.col("_from") + 1, F.col("_from") + F.col("_len"))).alias(pos_col),
        F.col(value_col))


def counting_sort(spark: SparkSession, values: DataFrame, value_col: str, pos_col: str = "pos",
                  chunk_rows: int = 1_000_000,
                  rows_per_partition: int = 8_000_000) -> DataFrame:
    """Sorted ``pos, value`` rows of a column, best for few distinct values.

    Counts each value (a partially aggregated histogram), numbers the value
    runs and regenerates the rows run by run (:func:`expand_runs`); no value
    row is ever shuffled. The histogram is range-sorted and its counts are
    added up per partition first, so it may have any number of values.
    """
    hist_path = scratch_path(spark, "histogram")
    (values.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(value_col)
     .withColumn("_part", F.spark_partition_id()).write.parquet(hist_path))
    hist = spark.read.parquet(hist_path)
    total = hist.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return spark.createDataFrame([], values.select(
            F.lit(1).cast("long").alias(pos_col), value_col).schema)
    parts = hist.groupBy("_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0))
                           .alias("_offset"))
    before = Window.partitionBy("_part").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, -1)
    runs = hist.join(F.broadcast(offsets), "_part").select(
        value_col, "_n", (F.col("_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .alias("_start"))
    return expand_runs(runs, value_col, "_n", "_start", total, pos_col, chunk_rows,
                       rows_per_partition)


def sort_with_positions(spark: SparkSession, df: DataFrame, key: str,
                        pos_col: str = "pos") -> DataFrame:
    """Total sort by ``key`` and number the rows: ``pos, *columns``."""
    return with_positions(spark, total_sort(df, key), pos_col)
