"""Sort positions follow the written order, with several partitions forced."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from lineworks.operators.replicate import replicate_side
from lineworks.operators.sort import counting_sort, sort_with_positions, total_sort


def read_parts(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.fixture()
def no_coalesce(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_positions_match_written_order(spark, scratch, no_coalesce):
    values = [f"w{i % 37:03d}" for i in range(2000)] + ["", "é", "😀", "B"]
    df = spark.createDataFrame([(v,) for v in values], "line STRING").repartition(7)
    ranked = sort_with_positions(spark, df, "line")
    rows = ranked.collect()
    assert [r.pos for r in sorted(rows, key=lambda r: r.pos)] == list(range(1, len(values) + 1))
    by_pos = [r.line for r in sorted(rows, key=lambda r: r.pos)]
    assert by_pos == sorted(values, key=lambda s: s.encode("utf-8"))
    out = os.path.join(scratch, "sorted")
    total_sort(df, "line").write.text(out)  # what the jobs write
    assert read_parts(out) == by_pos
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1


def test_replicate_side(spark):
    lines = spark.createDataFrame([("x",), ("y",), ("",)], "line STRING")
    side = spark.createDataFrame([("b",), ("a",), ("b",)], "line STRING")
    rows = sorted((r.pos, r.line) for r in replicate_side(spark, lines, side).collect())
    assert rows == list(enumerate(["a"] * 3 + ["b"] * 6, 1))
    empty = spark.createDataFrame([], "line STRING")
    assert replicate_side(spark, empty, side).count() == 0
    assert replicate_side(spark, lines, empty).count() == 0


def test_replicate_side_brute_force(spark):
    lines = spark.range(0, 123).select(F.col("id").cast("string").alias("line"))
    side_values = ["z", "m", "m", "", "é"]
    side = spark.createDataFrame([(v,) for v in side_values], "line STRING")
    got = replicate_side(spark, lines, side, rows_per_partition=50)
    want = sorted((v for v in side_values for _ in range(123)), key=lambda s: s.encode())
    rows = sorted(got.collect(), key=lambda r: r.pos)
    assert [r.line for r in rows] == want
    assert [r.pos for r in rows] == list(range(1, len(want) + 1))
    assert got.rdd.getNumPartitions() > 1


def test_counting_sort_matches_python(spark, scratch, no_coalesce):
    values = [i % 13 for i in range(5000)] + [0, 0, 12345]
    df = spark.createDataFrame([(v,) for v in values], "len BIGINT").repartition(5)
    got = counting_sort(spark, df, "len", chunk_rows=300, rows_per_partition=700)
    rows = got.collect()
    assert [r.pos for r in rows] == list(range(1, len(values) + 1))  # generated in order
    assert [r.len for r in rows] == sorted(values)
    assert got.rdd.getNumPartitions() > 1
    out = os.path.join(scratch, "lens")
    got.select(F.col("len").cast("string")).write.text(out)
    assert [int(x) for x in read_parts(out)] == sorted(values)
    empty = spark.createDataFrame([], "len BIGINT")
    assert counting_sort(spark, empty, "len").count() == 0


def test_replicate_side_beyond_broadcast_bound(spark):
    lines = spark.range(0, 57).select(F.col("id").cast("string").alias("line"))
    side_values = ["z", "m", "m", "", "é", "b"]
    side = spark.createDataFrame([(v,) for v in side_values], "line STRING")
    got = replicate_side(spark, lines, side, max_side_rows=2, rows_per_partition=40)
    want = sorted((v for v in side_values for _ in range(57)), key=lambda s: s.encode())
    rows = sorted(got.collect(), key=lambda r: r.pos)
    assert [r.line for r in rows] == want
    assert [r.pos for r in rows] == list(range(1, len(want) + 1))
