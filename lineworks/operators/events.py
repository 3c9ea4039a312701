"""Event log lines: typed events, visits of users, and records of several lines."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import col_of
from lineworks.operators.joins import join_small
from lineworks.operators.keys import arrival_order
from lineworks.operators.neighbors import with_previous

MOMENT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
MOMENT_PATTERN = f'"ts":"({MOMENT})"'
USER_PATTERN = '"user":"([^"]*)"'
# A visit ends when its user leaves no line for longer than this.
VISIT_GAP_MINUTES = 30

_EVENT = pa.schema([("event_id", pa.string()), ("type", pa.string()), ("user", pa.string()),
                    ("value", pa.float64()), ("moment", pa.string())])


def event_moment(line: Column | str) -> Column:
    """The UTC time in a line's first ``"ts":"..."``, or NULL if there is no real time."""
    return F.try_to_timestamp(F.regexp_extract(col_of(line), MOMENT_PATTERN, 1))


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_event(line: str | None) -> dict | None:
    """The event in a log line, or None: the JSON object that starts at the first brace.

    Spark's JSON functions accept text behind the object and do not tell a
    number from a string, so the object is parsed here, strictly.
    """
    at = line.find("{") if line else -1
    try:
        # Numbers of any length are read as doubles.
        event = json.loads(line[at:], parse_int=float, parse_constant=_not_json) if at >= 0 else {}
    except (ValueError, RecursionError):
        return None

    def text(name: str) -> str | None:
        value = event.get(name)
        # Half a surrogate pair can be escaped in JSON but is no character.
        return re.sub("[\ud800-\udfff]", "�", value) if isinstance(value, str) else None

    value = event.get("value")
    return None if text("eventId") is None else {
        "event_id": text("eventId"), "type": text("type"), "user": text("user"),
        "value": value if isinstance(value, float) else None, "moment": text("ts")}


def with_event(lines: DataFrame) -> DataFrame:
    """Add ``event`` to lines with ``file_id, byte_offset, line``; NULL where there is none."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events = [parse_event(line) for line in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(events, pa.struct(_EVENT))],
                ["file_id", "byte_offset", "line", "event"])

    return lines.select("file_id", "byte_offset", "line").mapInArrow(
        parse, "file_id long, byte_offset long, line string, event struct<event_id: string, "
               "type: string, user: string, value: double, moment: string>")


def event_table(events: DataFrame, input_files: DataFrame) -> DataFrame:
    """One typed row for each event id, from its line that arrived first.

    ``events`` is the output of :func:`with_event`; lines may occur repeatedly.
    An id is reduced in every task before the shuffle, however often it occurs.
    """
    landed = join_small(events.where("event IS NOT NULL"),
                        input_files.select("file_id", "modified_at"), "file_id", "left")
    firsts = landed.groupBy("event.event_id").agg(
        F.min(F.struct(*arrival_order(), "event")).alias("first")).select("first.event.*")
    moment = F.when(F.col("moment").rlike(rf"\A{MOMENT}\z"), F.try_to_timestamp("moment"))
    return firsts.select("event_id", "type", "user", "value", moment.alias("ts")).withColumn(
        "day", F.to_date(F.to_utc_timestamp("ts", F.current_timezone())))


def user_visits(lines: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits of users: ``user, started, ended, lines``.

    ``lines`` has ``user`` and ``moment``; lines that lack one are left out. A
    visit goes on as long as each line comes at most ``gap_minutes`` after the
    one before.
    """
    # Lines of the same moment belong together whatever comes before them.
    moments = lines.where("user IS NOT NULL AND moment IS NOT NULL").groupBy("user", "moment").agg(
        F.count(F.lit(1)).alias("n"))
    timed = with_previous(moments, ["user"], ["moment"], "moment")
    gap = F.unix_micros("moment") - F.unix_micros("previous")
    opens = F.when(F.col("previous").isNull() | (gap > gap_minutes * 60_000_000), F.col("moment"))
    visits = with_previous(timed.select("user", "moment", "n", opens.alias("opened")), ["user"],
                           ["moment"], "opened")
    return visits.groupBy("user", F.coalesce("opened", "previous").alias("started")).agg(
        F.max("moment").alias("ended"), F.sum("n").cast("long").alias("lines"))


def multiline_records(lines: DataFrame) -> DataFrame:
    """Log records put back together: ``file_id, byte_offset, lines, record``.

    ``lines`` has ``file_id, byte_offset, line`` and may hold copies of a
    position. A line that starts with a space or tab continues the record
    before it, unless it is the first of its file.
    """
    place = ["file_id", "byte_offset"]
    starts = lines.select(*place, (~F.col("line").rlike(r"\A[ \t]")).alias("starts")).distinct()
    # Only positions are sorted; of the texts, just those of records move, once.
    known = with_previous(starts, ["file_id"], ["byte_offset"],
                          F.when(F.col("starts"), F.col("byte_offset")), "record_at")
    first = F.min("byte_offset").alias("first")
    leading = known.where("NOT starts AND record_at IS NULL").groupBy("file_id").agg(first)
    going_on = join_small(known.where("NOT starts"), leading, "file_id", "left").select(
        *place, F.coalesce("record_at", "first").alias("record_at"))
    parts = join_small(lines, going_on, place, "left").select(
        "file_id", F.coalesce("record_at", "byte_offset").alias("byte_offset"),
        F.struct(F.col("byte_offset").alias("at"), "line").alias("part"))
    records = parts.groupBy(*place).agg(F.sort_array(F.collect_set("part")).alias("parts"))
    return records.select(*place, F.size("parts").cast("long").alias("lines"),
                          F.array_join("parts.line", "\n").alias("record"))
