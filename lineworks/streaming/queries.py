"""Streaming jobs over landed line files.

Three sink patterns, all restartable from their checkpoint:

* **append** (tokens, padded records, quarantined integers): rows go to a
  Parquet folder through the file sink, whose commit log makes every
  micro-batch land exactly once, also after a restart;
* **running totals** (word counts, key counts, length totals, daily
  volume): a streaming aggregation in update mode, its state in the state
  store; each micro-batch publishes the keys it changed to its own
  partition of a changelog folder (rewritten if the batch is replayed), and
  the current totals are the latest row of every key. From time to time the
  changes so far are folded into one table, so reading the totals does not
  take longer with every batch;
* **first per key** (streaming deduplication): a streaming aggregation
  keeps each key's earliest-arrived line in the state store; each
  micro-batch appends the keys it saw for the first time.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineworks.functions.text import (EVENT_KEY_PATTERN, NO_MATCH_KEY, extract_key, tokens,
                                      utc_day)
from lineworks.operators import keys, records
from lineworks.operators.joins import join_small
from lineworks.plans.incremental import (FIRST_LINE_SCHEMA, RUN_COL, read_runs, read_stored,
                                         write_run)
from lineworks.sources.key_values import long_sum, valid_key_values

# Row schemas of the published results, for reading them back (also before
# the first micro-batch has written anything).
WORD_TOTALS = "word STRING, n BIGINT"
KEY_TOTALS = "key STRING, lines BIGINT"
LENGTH_TOTALS = "count BIGINT, length BIGINT"
DAILY_TOTALS = "day DATE, lines BIGINT, length BIGINT"
TOKEN_ROWS = "word STRING, n BIGINT"
PADDED_ROWS = "file_id BIGINT, byte_offset BIGINT, line STRING"
QUARANTINE_ROWS = "file_id BIGINT, byte_offset BIGINT, line STRING, reason STRING"
BOUNDED_FIRST_ROWS = "key STRING, file_id BIGINT, byte_offset BIGINT, line STRING, event_time TIMESTAMP"

# ---------------------------------------------------------------------------
# sinks


CONTINUOUS_INTERVAL = "30 seconds"


def _start(writer, checkpoint: str, once: bool | str) -> StreamingQuery:
    """Start with ``once`` True (process what has landed, then stop), False
    (keep running, a micro-batch every 30 seconds) or an interval such as
    ``"5 seconds"`` (keep running at that interval)."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once is True:
        return writer.trigger(availableNow=True).start()
    interval = once if isinstance(once, str) else CONTINUOUS_INTERVAL
    return writer.trigger(processingTime=interval).start()


def append_to_folder(rows: DataFrame, out_dir: str, checkpoint: str,
                     once: bool | str = True) -> StreamingQuery:
    """Append the stream's rows to a Parquet folder, each micro-batch exactly once."""
    return _start(rows.writeStream.outputMode("append").format("parquet")
                  .option("path", out_dir), checkpoint, once)


def publish_updates(totals: DataFrame, changelog: str, checkpoint: str,
                    once: bool | str = True, key_cols: Sequence[str] | None = None,
                    compact_every: int = 100) -> StreamingQuery:
    """Publish the rows a streaming aggregation changed, one partition per micro-batch.

    With ``key_cols``, the columns that name a total, every
    ``compact_every``-th micro-batch also folds the changes before it
    (see :func:`compact_totals`).
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_run(batch, changelog, str(batch_id))
        if key_cols is not None and batch_id and batch_id % compact_every == 0:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
            compact_totals(batch.sparkSession, changelog, key_cols, schema, batch_id - 1)

    return _start(totals.writeStream.outputMode("update").foreachBatch(publish),
                  checkpoint, once)


def _folded(spark: SparkSession, changelog: str) -> DataFrame:
    """One row for each finished fold of a changelog: its last micro-batch and its folder."""
    return read_stored(spark, f"{changelog.rstrip('/')}-folds", "upto BIGINT, folder STRING")


def _latest(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """For every key, its row from the latest micro-batch."""
    values = [c for c in rows.columns if c not in key_cols]
    latest = rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*values), F.col(RUN_COL).cast("long")).alias("v"))
    return latest.select(*key_cols, *[F.col(f"v.{c}").alias(c) for c in values])


def _changes(spark: SparkSession, changelog: str, schema: str) -> DataFrame:
    """The last finished fold, and the changes of the micro-batches after it."""
    runs = read_runs(spark, changelog, schema)
    fold = _folded(spark, changelog).orderBy(F.desc("upto"), "folder").first()
    if fold is None:
        return runs
    return (read_stored(spark, fold.folder, f"{schema}, {RUN_COL} STRING")
            .unionByName(runs.where(F.col(RUN_COL).cast("long") > fold.upto)))


def compact_totals(spark: SparkSession, changelog: str, key_cols: Sequence[str], schema: str,
                   upto: int) -> None:
    """Fold the changes up to micro-batch ``upto`` into one row per key.

    Safe while the stream writes and others read: the fold goes to a folder of
    its own, and readers use it only once a single small file names it. Until
    then they read the former fold and the changes since. Only the latest
    micro-batch of a stream can be replayed, so ``upto`` must be an earlier one.
    Partitions of the changelog up to ``upto`` are not read any more, and a
    retention rule may delete them.
    """
    folder = f"{changelog.rstrip('/')}-fold-{upto}-{uuid4().hex[:12]}"
    changes = _changes(spark, changelog, schema).where(F.col(RUN_COL).cast("long") <= upto)
    _latest(changes, key_cols).write.parquet(folder)
    (spark.range(1).select(F.lit(upto).cast("long").alias("upto"), F.lit(folder).alias("folder"))
     .coalesce(1).write.mode("append").parquet(f"{changelog.rstrip('/')}-folds"))


def latest_totals(spark: SparkSession, changelog: str, key_cols: Sequence[str],
                  schema: str) -> DataFrame:
    """Current totals: for every key, its row from the latest micro-batch.

    ``schema`` is that of the published rows (the aggregation's output).
    """
    return _latest(_changes(spark, changelog, schema), key_cols).drop(RUN_COL)


def publish_first_per_key(keyed: DataFrame, input_files: DataFrame, out_dir: str,
                          checkpoint: str, once: bool | str = True) -> StreamingQuery:
    """Append each key's first line once, in arrival order, across restarts.

    A streaming aggregation keeps, per key, the earliest line by arrival
    (landing time with unknown times last, then file, then offset) in the
    state store, together with the first and the latest micro-batch time
    that saw the key. Each micro-batch's changed keys come out in update
    mode; those whose first and latest times are equal are new, and only
    they are appended. The aggregate is partial on the map side, so a hot key
    costs one state update per batch, and a batch costs what its own keys
    cost, however many keys were published before. A replayed batch keeps
    its time and state version, and rewrites only its own partition.
    """
    landed = input_files.select("file_id", "modified_at")
    # The micro-batch time, the same for every row of a batch.
    timed = join_small(keyed, landed, "file_id", "left").withColumn(
        "_batch_time", F.current_timestamp())
    firsts = timed.groupBy("key").agg(
        F.min(F.struct(*keys.arrival_order(), F.col("line"))).alias("b"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("first_seen") == F.col("last_seen"))
               .select("key", F.col("b.file_id").alias("file_id"),
                       F.col("b.byte_offset").alias("byte_offset"),
                       F.col("b.line").alias("line")))
        write_run(new, out_dir, str(batch_id))

    return _start(firsts.writeStream.outputMode("update").foreachBatch(append_new),
                  checkpoint, once)


def published_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first lines published so far: ``key, file_id, byte_offset, line``."""
    return read_runs(spark, out_dir, FIRST_LINE_SCHEMA).drop(RUN_COL)


def appended_rows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows an append stream has committed (none if it never ran a batch)."""
    return read_stored(spark, out_dir, schema)


# ---------------------------------------------------------------------------
# streaming transformations (all on visible-line streams)


def word_count_totals(lines: DataFrame) -> DataFrame:
    """Running ``word, n``."""
    return (lines.select(F.explode(tokens("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("n")))


def word_token_rows(lines: DataFrame) -> DataFrame:
    """``word, n = 1`` per token occurrence (append-only)."""
    return lines.select(F.explode(tokens("line")).alias("word"), F.lit(1).cast("long").alias("n"))


def length_totals(lens: DataFrame) -> DataFrame:
    """Running ``count, length`` over a stream of ``len``."""
    return lens.agg(F.count(F.lit(1)).cast("long").alias("count"),
                    F.sum("len").cast("long").alias("length"))


def tagged_length_totals(totals: DataFrame) -> DataFrame:
    """``metric, total`` rows from a one-row ``count, length`` result (none if empty)."""
    return (totals.where(F.col("count") > 0)
            .select(F.explode(F.array(
                F.struct(F.lit("count").alias("metric"), F.col("count").alias("total")),
                F.struct(F.lit("length").alias("metric"), F.col("length").alias("total"))))
                .alias("m"))
            .select("m.metric", "m.total"))


def key_count_totals(keyed: DataFrame) -> DataFrame:
    """Running ``key, lines``."""
    return keyed.groupBy("key").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def daily_totals(lens: DataFrame, input_files: DataFrame) -> DataFrame:
    """Running ``day, lines, length`` by UTC landing day of each line's file.

    No watermark: a file landing late still adds to its day.
    """
    days = input_files.select("file_id", utc_day("modified_at").alias("day"))
    dated = join_small(lens, days, "file_id", "left")
    return dated.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("lines"),
                                    F.sum("len").cast("long").alias("length"))


def stored_word_count_totals(lines: DataFrame, input_files: DataFrame,
                             folder: str = "/data/out/wordcount/") -> DataFrame:
    """Running merge of stored ``word<TAB>n`` result lines under ``folder``."""
    chosen = input_files.where(F.col("path").contains(folder)).select("file_id")
    kv = valid_key_values(join_small(lines, chosen, "file_id", "left_semi"))
    return kv.groupBy("key").agg(long_sum(F.col("value")).alias("n")).withColumnRenamed(
        "key", "word")


def padded_record_rows(lines: DataFrame) -> DataFrame:
    """``file_id, byte_offset, line`` of dated records, padded (append-only)."""
    return records.filter_pad(lines).select("file_id", "byte_offset", "line")


EVENT_TIME_PATTERN = '"ts":"([^"]*)"'


def bounded_first_per_key(lines: DataFrame, input_files: DataFrame,
                          delay: str = "96 hours", pattern: str = EVENT_KEY_PATTERN) -> DataFrame:
    """Deduplicate lines by key while remembering each key only for ``delay``.

    The event time is the ``ts`` field inside the line, or the file's landing
    time for lines without one. A key is forgotten once the watermark (the
    latest event time seen minus ``delay``) passes its first line, so state
    stays bounded; a retry arriving later than that is emitted again, and a
    line older than the watermark is dropped as late. Files land up to 72 hours
    after their events, so the default waits longer than that.

    Lines without any time can't be told late or early. They pass through as
    they are, with a NULL ``event_time``, and :func:`bounded_first_rows` settles
    them when the result is read.
    """
    landed = input_files.select("file_id", F.col("modified_at").alias("_landed"))
    timed = join_small(lines, landed, "file_id", "left").select(
        extract_key("line", pattern, NO_MATCH_KEY).alias("key"), "file_id", "byte_offset", "line",
        F.coalesce(F.try_to_timestamp(F.regexp_extract("line", EVENT_TIME_PATTERN, 1)),
                   F.col("_landed")).alias("event_time"))
    firsts = (timed.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
              .dropDuplicatesWithinWatermark(["key"]))
    return firsts.unionByName(timed.where(F.col("event_time").isNull()))


def bounded_first_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that :func:`bounded_first_per_key` has published to ``out_dir``.

    Of the lines without any time, the first by file and offset stands for a
    key that has no other line.
    """
    rows = appended_rows(spark, out_dir, BOUNDED_FIRST_ROWS)
    timed = rows.where(F.col("event_time").isNotNull())
    others = [c for c in rows.columns if c != "key"]
    untimed = (rows.where(F.col("event_time").isNull()).groupBy("key")
               .agg(F.min(F.struct(*others)).alias("v"))
               .join(timed.select("key").distinct(), "key", "left_anti"))
    return timed.unionByName(untimed.select("key", "v.*"))
