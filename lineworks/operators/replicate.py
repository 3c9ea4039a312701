"""Side-file replication: every line of a small side dataset once per input line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from lineworks.operators.sort import expand_runs, sort_with_positions


def replicate_side(spark: SparkSession, lines: DataFrame, side: DataFrame,
                   side_col: str = "line", max_side_rows: int = MAX_BROADCAST_ROWS,
                   rows_per_partition: int = 4_000_000) -> DataFrame:
    """Every side line repeated once per input line, in ascending line order.

    Only the number N of input lines matters, so the input is never joined
    with the side. The sorted side is numbered 1..M and output position p
    (1-based) holds side line ``(p - 1) // N + 1``. A side within the
    broadcast bound is shipped to every task and the N x M positions come
    from a distributed range; a larger side is numbered by a distributed
    sort and each of its lines expanded into its N positions in chunks.
    Returns ``pos BIGINT, line STRING`` partitioned in ``pos`` order, so
    writing it keeps the sort across part files.
    """
    n = lines.count()
    side = side.select(F.col(side_col).alias("line"))
    if not fits_broadcast(side, max_side_rows):
        numbered = sort_with_positions(spark, side, "line", "slot")
        m = numbered.count()
        runs = numbered.select("line", F.lit(n).cast("long").alias("_n"),
                               ((F.col("slot") - 1) * F.lit(n)).alias("_start"))
        if n * m == 0:
            return spark.createDataFrame([], "pos BIGINT, line STRING")
        return expand_runs(runs, "line", "_n", "_start", n * m, "pos",
                           rows_per_partition=rows_per_partition)
    # The side is within the bound, so numbering it through one window partition is safe.
    ranked = side.withColumn("slot", F.row_number().over(Window.orderBy("line")) - 1)
    m = ranked.count()
    total = n * m
    if total == 0:
        return spark.createDataFrame([], "pos BIGINT, line STRING")
    parts = max(1, -(-total // rows_per_partition))
    positions = spark.range(0, total, 1, parts).select(
        (F.col("id") + 1).alias("pos"), F.expr(f"id div {n}").alias("slot"))
    return positions.join(F.broadcast(ranked), "slot").select("pos", "line")
