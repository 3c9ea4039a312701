"""Events parsed out of log lines."""

from __future__ import annotations

import datetime
import json
import os

import pytest

from lineworks.operators.events import parse_event
from lineworks.plans import reports
from lineworks.sources.tables import load_visible


@pytest.mark.parametrize("line, want", [
    ('{"eventId":"a"}', ("a", None, None, None, None)),
    ('12:00 INFO {"eventId": "", "value": 3, "type": 5, "user": "\\u00e9"} \t', ("", None, "é", 3.0, None)),
    ('{"eventId":"a","eventId":"b","value":1e3,"ts":"x"}', ("b", None, None, 1000.0, "x")),
    ('{"event\\u0049d":"a","value":true}', ("a", None, None, None, None)),
    ('{"eventId":"\\ud800"}', ("\ufffd", None, None, None, None)),
    ('{"eventId":5}', None), ('{"eventid":"a"}', None), ('{"a":{"eventId":"a"}}', None),
    ('{"eventId":"a"} x', None), ('{"eventId":"a"', None), ('{"eventId":"a","v":NaN}', None),
    ("no event", None), ("", None), (None, None), ("{x} {\"eventId\":\"a\"}", None), ("[" * 99, None)])
def test_lines_that_hold_an_event(line, want):
    event = parse_event(line)
    assert (event and tuple(event.values())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_event_of_each_id(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    landed = {r.file_id: r.modified_at for r in spark.read.parquet(f"{base}/input_files.parquet").collect()}
    first = {}
    for r in load_visible(spark, base, "event_lines").collect():
        try:
            event = json.loads(r.line[r.line.index("{"):])
        except ValueError:
            continue
        if isinstance(event.get("eventId"), str):
            at = landed.get(r.file_id)
            place = at is None, at or datetime.datetime.min, r.file_id, r.byte_offset
            first[event["eventId"]] = min(first.get(event["eventId"], (place, r.line)), (place, r.line))
    want = {}
    for event_id, (_, line) in first.items():
        event = json.loads(line[line.index("{"):])
        try:
            ts = datetime.datetime.strptime(event.get("ts"), "%Y-%m-%dT%H:%M:%S.%fZ")
        except (TypeError, ValueError):
            ts = None
        text = [event[c] if isinstance(event.get(c), str) else None for c in ("type", "user")]
        value = event.get("value")
        want[event_id] = (*text, float(value) if isinstance(value, int | float) else None, ts, ts and ts.date())
    got = reports.load_event_table(spark, base)
    assert got.columns == ["event_id", "type", "user", "value", "ts", "day"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
