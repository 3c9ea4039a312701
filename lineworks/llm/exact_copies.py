"""Exact duplicates, found by sorting texts until equal ones lie side by side.

The rows are dealt to tasks in content order: by the first bytes of the text,
then by its digest, then by id. Spark samples these short keys to place the
borders, so neither the sample nor the borders grow with the length of the
texts, and a text that a third of all rows share is spread over many tasks.
Each task sorts its rows, spilling to disk where it must, and compares every
text in full with the one before it.

Equal texts can lie on both sides of a border between tasks. Each task
therefore also passes on the first and the last text it saw; these few are
grouped by their full text, which joins what the borders cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.tables import stored

# Bytes of a text that order it before its digest does.
HEAD_BYTES = 32

_RUNS = ("part int, doc_id long, text_sha256 string, keep_id long, size long, first boolean, "
         "border string")


def _unchanged(text: Column) -> Column:
    return text


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the size and the first id of its run of equal texts in this task.

    The last run of a batch stays open until another text follows. Of an open
    run only the ids and one text are held. The first row of the task's first
    and last run carries the text as ``border``.
    """
    names = [c.split()[0] for c in _RUNS.split(", ")]
    part, ids, text, digest, opening = 0, [], None, None, True

    def rows(found: list[pa.Array], starts: np.ndarray, digests: pa.Array, border: str | None):
        column = pa.concat_arrays(found)
        sizes = np.diff(np.append(starts, len(column)))
        first = np.zeros(len(column), bool)
        first[starts] = True
        borders = pa.concat_arrays([pa.array([border], pa.string()),
                                    pa.nulls(len(column) - 1, pa.string())])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(column), part, np.int32)), column,
             digests.take(pa.array(np.repeat(np.arange(len(starts)), sizes))),
             column.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)),
             pa.array(first), borders], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        column, texts, digests = batch.column(0), batch.column(1), batch.column(2)
        part = batch.column(3)[0].as_py()
        other = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(not ids or texts[0].as_py() != text, other))
        if len(starts):
            last, held = int(starts[-1]), sum(map(len, ids))
            ended = digests.take(pa.array(starts[:-1]))
            begins = starts[:-1] + held
            if ids:
                ended, begins = pa.concat_arrays([pa.array([digest]), ended]), np.append(0, begins)
            if len(begins):
                border = (text if ids else texts[0].as_py()) if opening else None
                yield rows([*ids, column[:last]], begins, ended, border)
                opening = False
            ids, text, digest = [], texts[last].as_py(), digests[last].as_py()
            column = column[last:]
        ids.append(column)
    if ids:
        yield rows(ids, np.zeros(1, np.int64), pa.array([digest]), text)


def exact_copies(docs: DataFrame, keep_largest: bool = False,
                 normalise: Callable[[Column], Column] = _unchanged) -> DataFrame:
    """Every row of ``docs`` with the row that stays of all that have its text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when they are identical after ``normalise``; a null text is empty.
    The row with the smallest id stays, or the one with the largest. A row
    without an id only stays if no row of the group has one; of rows with the
    same id, one stays.

    Returns ``doc_id``, ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``, one row per row of ``docs``.
    """
    text = F.coalesce(normalise(F.coalesce("text", F.lit(""))), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.sha2("text", 256).alias("digest"))
    by_id = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()
    order = [F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES), F.col("digest"), by_id]
    ordered = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("part", F.spark_partition_id()))
    runs = stored(ordered.mapInArrow(_runs, _RUNS), "equal-texts")

    # At most two runs of each task, so this table is small however large the groups are.
    ends = runs.where("border is not null").groupBy("border").agg(
        F.min("text_sha256").alias("text_sha256"), F.count("*").alias("pieces"),
        F.min_by("keep_id", "part").alias("whole_keep_id"), F.sum("size").alias("whole_size"),
        F.min("part").alias("first_part")).where("pieces > 1").drop("border", "pieces")
    joined = runs.join(F.broadcast(ends), "text_sha256", "left")
    return joined.select(
        "doc_id", F.when(F.col("whole_size").isNull(), F.col("keep_id"))
        .otherwise(F.col("whole_keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("first") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        "text_sha256")
