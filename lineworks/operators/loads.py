"""Load validation over raw line tables: repeated loads and hidden files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.joins import join_small
from lineworks.functions.text import is_hidden_path


def repeated_positions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every line position stored in more than one row of its table.

    ``tables`` maps a source name to its raw rows. Returns ``source,
    file_id, byte_offset, copies``. Only the two position columns are
    shuffled, after a map-side partial count.
    """
    parts = [df.groupBy("file_id", "byte_offset")
             .agg(F.count(F.lit(1)).cast("long").alias("copies"))
             .where(F.col("copies") > 1)
             .select(F.lit(name).alias("source"), "file_id", "byte_offset", "copies")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def hidden_files_with_lines(input_files: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Hidden files with the number of distinct non-NULL line positions they hold.

    Returns ``file_id, path, kind, lines`` for every hidden file in the
    listing, 0 when no table has a line for it. Lines are narrowed to the
    hidden files (a size-checked semi join) before anything is shuffled.
    """
    hidden = input_files.where(is_hidden_path("path")).select("file_id", "path", "kind")
    ids = hidden.select("file_id")
    positions = reduce(DataFrame.unionByName, [
        join_small(df.where(F.col("line").isNotNull()).select("file_id", "byte_offset"),
                   ids, "file_id", "left_semi")
        for df in tables.values()])
    counts = (positions.distinct().groupBy("file_id")
              .agg(F.count(F.lit(1)).cast("long").alias("lines")))
    return (join_small(hidden, counts, "file_id", "left")
            .select("file_id", "path", "kind",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")))
