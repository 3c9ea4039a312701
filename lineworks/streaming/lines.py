"""Streams of landed line files and the streaming form of the visible-line reader.

A landing folder receives Parquet files of line rows (``file_id,
byte_offset, line``) as input files arrive; Spark's file source picks them up
in modification-time order. A micro-batch takes files up to a volume, so many
small files share one. The reader applies the same rules as the batch reader: hidden files and NULL
lines are dropped (the file listing is a static side, re-read every
micro-batch), a line position seen before is dropped using streaming
de-duplication state, and a first line's byte-order mark is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import strip_bom
from lineworks.operators.joins import join_small
from lineworks.sources.tables import hidden_file_ids

LINE_SCHEMA = "file_id BIGINT, byte_offset BIGINT, line STRING"
# How much of the landed files a micro-batch takes, unless told otherwise.
BATCH_BYTES = 256 << 20


def read_landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame of the line rows in files landing under ``landing``.

    Every micro-batch has a cost of its own (state commits, logs), so their
    number follows the volume that landed, not the number of files. With
    ``max_files_per_trigger``, files are counted instead.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def visible_line_stream(lines: DataFrame, input_files: DataFrame,
                        derive: Mapping[str, Callable[[Column], Column]] | None = None,
                        keep_line: bool = True, dedup: bool = True,
                        copies_within: str | None = None) -> DataFrame:
    """The visible lines of a line stream, each position once.

    The hidden-file ids are a static side joined to every micro-batch,
    broadcast after a size check. Set ``dedup`` to False for consumers that
    ignore repeated rows, or sources that never deliver a position twice.

    By default every position seen is kept in the state store, which is
    exact for copies landing at any time. With ``copies_within`` (for example
    ``"7 days"``) a position is remembered only that long in processing time,
    which bounds the state; a copy landing later than that counts again.
    """
    clean = join_small(lines.where(F.col("line").isNotNull()), hidden_file_ids(input_files),
                       "file_id", "left_anti")
    if dedup and copies_within:
        clean = (clean.withColumn("_landed_at", F.current_timestamp())
                 .withWatermark("_landed_at", copies_within)
                 .dropDuplicatesWithinWatermark(["file_id", "byte_offset"]))
    elif dedup:
        clean = clean.dropDuplicates(["file_id", "byte_offset"])
    line = strip_bom("line", "byte_offset")
    cols = [F.col("file_id"), F.col("byte_offset")]
    if keep_line:
        cols.append(line.alias("line"))
    for name, fn in (derive or {}).items():
        cols.append(fn(line).alias(name))
    return clean.select(*cols)
