"""Looking back within groups that lie in several tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lineworks.operators.events import multiline_records, user_visits
from lineworks.operators.neighbors import with_previous


@pytest.fixture()
def many_tasks(spark):
    """Small shuffles are not merged, so that groups are cut."""
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_previous_values_cross_borders(spark, many_tasks):
    pick = random.Random(2)
    # One group holds most rows, with long stretches without any value.
    rows = [("hot" if i % 10 else f"g{i % 3}", i, i if pick.random() < 0.02 else None, "x") for i in range(900)]
    want, last = {}, {}
    for group, i, value, _ in rows:
        want[i] = last.get(group)
        last[group] = value if value is not None else last.get(group)
    df = spark.createDataFrame(rows, "g string, i long, v long, previous_clash string")
    got = with_previous(df, ["g"], ["i"], "v")
    assert got.columns == [*df.columns, "previous"]
    assert {r.i: r.previous for r in got.collect()} == want


def test_long_records_stay_whole(spark, many_tasks):
    # Made-up log lines: a file that opens in the middle of a record, and one very long record.
    rows = [(1, i, " at") for i in range(3)] + [(1, 3, "next"), (2, 0, "\ttab"), (2, 1, "")] + [
        (3, i, f" {i}" if i else "error") for i in range(700)]
    df = spark.createDataFrame(rows + rows[:2], "file_id long, byte_offset long, line string")
    got = {(r.file_id, r.byte_offset): (r.lines, r.record) for r in multiline_records(df).collect()}
    assert got == {(1, 0): (3, " at\n at\n at"), (1, 3): (1, "next"), (2, 0): (1, "\ttab"), (2, 1): (1, ""),
                   (3, 0): (700, "\n".join(["error", *(f" {i}" for i in range(1, 700))]))}


def test_long_visits_stay_whole(spark, many_tasks):
    minutes = [*range(0, 9000, 30), 9001, 9001, 9031]
    rows = [("u", m) for m in minutes] + [("", 5), (None, 5), ("v", None)]
    df = spark.createDataFrame(rows, "user string, m long").select(
        "user", F.timestamp_seconds(F.col("m") * 60).alias("moment"))
    got = {(r.user, r.s, r.e, r.lines) for r in user_visits(df).select(
        "user", F.unix_seconds("started").alias("s"), F.unix_seconds("ended").alias("e"), "lines").collect()}
    assert got == {("u", 0, 8970 * 60, 300), ("u", 9001 * 60, 9031 * 60, 3), ("", 300, 300, 1)}
