"""Line length statistics over a ``len`` column (UTF-16 code units).

The inputs carry a precomputed ``len`` so the text itself need not travel
through any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def length_totals(lens: DataFrame) -> DataFrame:
    """One row ``count, length, mean``; ``(0, 0, NULL)`` for no lines."""
    totals = lens.agg(F.count(F.lit(1)).cast("long").alias("count"),
                      F.coalesce(F.sum("len"), F.lit(0)).cast("long").alias("length"))
    return totals.select("count", "length",
                         F.try_divide(F.col("length").cast("double"),
                                      F.col("count").cast("double")).alias("mean"))


def line_stats(lens: DataFrame) -> DataFrame:
    """Two tagged rows ``(metric, total)``: 'count' and 'length'.

    No lines gives no rows at all, not zeros.
    """
    totals = lens.agg(F.count(F.lit(1)).cast("long").alias("count"),
                      F.sum("len").cast("long").alias("length"))
    return (totals.where(F.col("count") > 0)
            .select(F.explode(F.array(
                F.struct(F.lit("count").alias("metric"), F.col("count").alias("total")),
                F.struct(F.lit("length").alias("metric"), F.col("length").alias("total"))))
                .alias("m"))
            .select("m.metric", "m.total"))


def stats_by(lens: DataFrame, *keys: str, lines_name: str = "lines") -> DataFrame:
    """Per group: number of lines and their total length."""
    return lens.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(lines_name),
                                   F.sum("len").cast("long").alias("length"))


def with_mean(stats: DataFrame, lines_col: str = "lines") -> DataFrame:
    """Add ``mean``: total length over the line count, in double precision."""
    return stats.withColumn("mean", F.try_divide(F.col("length").cast("double"),
                                                 F.col(lines_col).cast("double")))


def length_histogram(lens: DataFrame) -> DataFrame:
    """Lines per distinct length: ``len BIGINT, lines BIGINT``."""
    return lens.groupBy("len").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def approx_length_quantiles(lens: DataFrame, probs=QUANTILE_PROBS,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate length quantiles, one row per probability: ``p DOUBLE, len BIGINT``.

    ``percentile_approx`` returns lengths that occur in the data, with rank
    error at most ``1 / accuracy`` of the line count. No lines gives no rows.
    """
    agg = lens.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("len", list(probs), accuracy).alias("q"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                          F.col("q").alias("len"))
    return (agg.where(F.col("n") > 0)
            .select(F.explode(zipped).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.len").cast("long").alias("len")))
