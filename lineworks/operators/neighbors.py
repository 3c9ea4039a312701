"""What came before a row in its group, for groups too large for one task.

A window over a group puts the whole group into one task. Here rows are dealt
by range, so a large group lies in several tasks one after another, and each
task looks back within its own rows. Only what the end of one task tells the
next is carried over, one value for each border that cuts a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import scratch_path


def with_previous(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column | str,
                  name: str = "previous") -> DataFrame:
    """Add the last value that is not NULL of the rows before each row in its group.

    ``group`` columns must not be NULL. ``order`` tells the rows of a group
    apart. The sorted rows are stored in the work folder.
    """
    keys, group = [*group, *order], list(group)
    path = scratch_path(rows.sparkSession, "neighbors")
    value = F.col(value) if isinstance(value, str) else value
    (rows.withColumn("_value", value).repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_part", F.spark_partition_id()).write.parquet(path))
    placed = rows.sparkSession.read.parquet(path)

    ends = placed.groupBy("_part", *group).agg(F.max_by(
        "_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only a group cut by a border has anything to carry, so there are fewer rows than tasks.
    carried = ends.select("_part", *group, F.last("_end", ignorenulls=True).over(before).alias(
        "_carried")).where("_carried IS NOT NULL")
    within = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    found = placed.withColumn(name, F.last("_value", ignorenulls=True).over(within))
    return found.join(F.broadcast(carried), ["_part", *group], "left").select(
        *rows.columns, F.coalesce(name, "_carried").alias(name))
