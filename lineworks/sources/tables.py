"""Line tables: raw text files already split into rows, and their file listing.

A line table has ``file_id BIGINT, byte_offset BIGINT, line STRING``; the
``input_files`` table has ``file_id, path, kind, modified_at``. Reading a line
table "as text files" means what a directory reader of the original files
would see:

* lines of hidden files (a path segment after the host starting with ``_``
  or ``.``) are skipped;
* NULL lines (undecodable) are skipped;
* a line position ``(file_id, byte_offset)`` loaded more than once counts once;
* the byte-order mark at the start of a file's first line is removed.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import is_hidden_path, strip_bom
from lineworks.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, join_small
from lineworks.session import scratch_path

LINE_TABLES = ("event_lines", "prose_lines", "record_lines", "number_lines",
               "result_lines", "side_lines")
LINE_COLUMNS = ("file_id", "byte_offset", "line")


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a dataset folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All rows of a line table, hidden files, NULLs and copies included."""
    return read_table(spark, base_dir, name).select(*LINE_COLUMNS)


def read_input_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The file listing ``input_files`` of a dataset folder."""
    return read_table(spark, base_dir, "input_files")


def hidden_file_ids(input_files: DataFrame) -> DataFrame:
    """``file_id`` of every file whose name or folder is hidden from readers."""
    return input_files.where(is_hidden_path("path")).select("file_id")


Derived = Mapping[str, Callable[[Column], Column]]


def visible_lines(lines: DataFrame, input_files: DataFrame,
                  derive: Derived | None = None, keep_line: bool = True,
                  keep: tuple[str, ...] = (), dedup: bool = True,
                  repeats: str = "rows") -> DataFrame:
    """The lines a text reader of the files would see, one row per position.

    ``derive`` maps output names to functions of the cleaned line. They are
    evaluated before the de-duplication shuffle, so a job that needs only,
    say, the length shuffles eight bytes per line instead of the text; with
    ``keep_line=False`` the text itself is dropped before the shuffle. Copies
    of a position are whole-row copies, so per-line values commute with the
    de-duplication. ``keep`` names extra input columns to carry along.

    With ``dedup=False`` copies of a position are kept; that is exact, and
    saves the shuffle, for consumers that ignore repeated rows (``min``,
    ``max``, distinct counts, sketches).

    ``repeats`` picks how copies are removed: ``"rows"`` shuffles every row
    once (cheapest for small inputs); ``"keys"`` first finds the repeated
    positions from the two key columns alone, then shuffles only the rows
    at those positions (see :func:`drop_repeats_by_keys`).
    """
    clean = _drop_hidden(lines.where(F.col("line").isNotNull()), input_files)
    line = strip_bom("line", "byte_offset")
    cols = [F.col("file_id"), F.col("byte_offset")] + [F.col(k) for k in keep]
    if keep_line:
        cols.append(line.alias("line"))
    for name, fn in (derive or {}).items():
        cols.append(fn(line).alias(name))
    if not dedup:
        return clean.select(*cols)
    if repeats == "keys":
        return drop_repeats_by_keys(clean, cols)
    # Copies are identical rows, so a distinct over the projected columns is
    # the same as keeping one row per (file_id, byte_offset); it plans as a
    # hash aggregate with a map-side partial step.
    return clean.select(*cols).distinct()


def drop_repeats_by_keys(clean: DataFrame, cols: list[Column],
                         max_repeated: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Remove copies while shuffling only the copied rows.

    The positions held by more than one row are found by counting
    ``(file_id, byte_offset)`` alone, sixteen bytes a row, reading just those
    two columns. When that set is within the broadcast bound, rows at other
    positions pass through untouched and only the rows at repeated positions
    are de-duplicated. A larger set (a third of the data loaded twice, say)
    falls back to one de-duplication shuffle of all rows.
    """
    positions = ["file_id", "byte_offset"]
    spark = clean.sparkSession
    # Written once to the work folder, so the size check and the joins do not
    # each recount the whole table.
    path = scratch_path(spark, "repeated-positions")
    (clean.groupBy(*positions).agg(F.count(F.lit(1)).alias("_copies"))
     .where(F.col("_copies") > 1).select(*positions).write.parquet(path))
    repeated = spark.read.parquet(path)
    if not fits_broadcast(repeated, max_repeated):
        return clean.select(*cols).distinct()
    once = clean.join(F.broadcast(repeated), positions, "left_anti").select(*cols)
    copied = clean.join(F.broadcast(repeated), positions, "left_semi").select(*cols).distinct()
    return once.unionByName(copied)


# Whether a listing's hidden-file ids fit the broadcast bound, decided once per
# listing DataFrame: a report reading several tables checks it a single time.
_HIDDEN_FITS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _drop_hidden(lines: DataFrame, input_files: DataFrame) -> DataFrame:
    hidden = hidden_file_ids(input_files)
    fits = _HIDDEN_FITS.get(input_files)
    if fits is None:
        fits = _HIDDEN_FITS[input_files] = fits_broadcast(hidden)
    return lines.join(F.broadcast(hidden) if fits else hidden, "file_id", "left_anti")


def load_visible(spark: SparkSession, base_dir: str, name: str,
                 derive: Derived | None = None, keep_line: bool = True,
                 input_files: DataFrame | None = None, dedup: bool = True,
                 repeats: str = "rows") -> DataFrame:
    """Read line table ``name`` of a dataset folder as a text reader would."""
    files = input_files if input_files is not None else read_input_files(spark, base_dir)
    return visible_lines(read_lines(spark, base_dir, name), files, derive, keep_line,
                         dedup=dedup, repeats=repeats)


# Most file ids a batch filter lists literally (pushed into the Parquet scan);
# larger batches are selected with a size-checked semi join instead.
MAX_LITERAL_IDS = 10_000


def lines_of_files(lines: DataFrame, file_ids: DataFrame,
                   max_literal: int = MAX_LITERAL_IDS) -> DataFrame:
    """The rows of ``lines`` whose file is listed in ``file_ids`` (one ``file_id`` column).

    A short list becomes an ``IN`` filter that reaches the scan and skips row
    groups; only a bounded number of ids is fetched to build it.
    """
    ids = file_ids.select("file_id").distinct()
    few = ids.limit(max_literal + 1).collect()
    if len(few) <= max_literal:
        return lines.where(F.col("file_id").isin([r[0] for r in few]))
    return join_small(lines, ids, "file_id", "left_semi")


def attach_file_info(df: DataFrame, input_files: DataFrame, *cols: str) -> DataFrame:
    """Add columns of each row's file; rows of unlisted files get NULLs.

    Callers aggregate per file first where they can, so this joins one row
    per file rather than one per line.
    """
    side = input_files.select("file_id", *cols)
    return join_small(df, side, "file_id", "left")
