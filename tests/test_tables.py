"""The visible-line reader of line tables."""

from __future__ import annotations

import os

import pytest

from lineworks.sources import tables
from oracle import rows_of

FILES = "file_id BIGINT, path STRING, kind STRING, modified_at TIMESTAMP"


@pytest.fixture()
def small(spark):
    # A made-up listing and line table: file 2 is hidden, file 9 is unlisted.
    files = spark.createDataFrame([
        (1, "hdfs://h:8020/d/a.txt", "corpus", None),
        (2, "hdfs://h:8020/d/_tmp/b.txt", "corpus", None)], FILES)
    lines = spark.createDataFrame([
        (1, 0, "\ufeffhead"), (1, 0, "\ufeffhead"), (1, 9, "x\ufeff"), (1, 12, None),
        (2, 0, "hidden"), (9, 0, "\ufefforphan"), (9, 10, "")],
        "file_id BIGINT, byte_offset BIGINT, line STRING")
    return lines, files


@pytest.mark.parametrize("repeats", ["rows", "keys"])
def test_visible_rules(spark, small, repeats):
    lines, files = small
    got = sorted(tuple(r) for r in tables.visible_lines(lines, files, repeats=repeats).collect())
    assert got == [(1, 0, "head"), (1, 9, "x\ufeff"), (9, 0, "orphan"), (9, 10, "")]


def test_copies_kept_when_asked(spark, small):
    lines, files = small
    assert tables.visible_lines(lines, files, dedup=False).count() == 5


def test_derived_columns_without_text(spark, small):
    from lineworks.functions.text import utf16_length

    lines, files = small
    df = tables.visible_lines(lines, files, derive={"len": utf16_length}, keep_line=False)
    assert df.columns == ["file_id", "byte_offset", "len"]
    assert sorted(r.len for r in df.collect()) == [0, 2, 4, 6]


@pytest.mark.parametrize("table", ["prose_lines", "event_lines", "record_lines"])
def test_key_strategy_equals_row_strategy(spark, data_root, table):
    base = os.path.join(data_root, "odd")
    by_rows = tables.load_visible(spark, base, table, repeats="rows")
    by_keys = tables.load_visible(spark, base, table, repeats="keys")
    assert rows_of(by_rows.collect()) == rows_of(by_keys.collect())


def test_lines_of_files_literal_and_join(spark):
    lines = spark.createDataFrame([(i % 7, i, str(i)) for i in range(50)],
                                  "file_id BIGINT, byte_offset BIGINT, line STRING")
    ids = spark.createDataFrame([(1,), (3,), (3,)], "file_id BIGINT")
    want = sorted(r.byte_offset for r in lines.where("file_id IN (1, 3)").collect())
    for bound in (10, 1):  # literal IN list, then the semi-join path
        got = tables.lines_of_files(lines, ids, max_literal=bound)
        assert sorted(r.byte_offset for r in got.collect()) == want


def test_hidden_files_with_and_without_lines(spark):
    from lineworks.operators.loads import hidden_files_with_lines

    # A made-up listing: file 2 is hidden and holds lines, file 3 is hidden and empty.
    files = spark.createDataFrame([
        (1, "hdfs://h:8020/d/a", "corpus", None), (2, "hdfs://h:8020/d/.b", "corpus", None),
        (3, "hdfs://h:8020/_t/c", "events", None)], FILES)
    prose = spark.createDataFrame([(2, 0, "x"), (2, 0, "x"), (2, 5, None), (1, 0, "y")],
                                  "file_id BIGINT, byte_offset BIGINT, line STRING")
    events = spark.createDataFrame([(2, 9, "z")], "file_id BIGINT, byte_offset BIGINT, line STRING")
    got = sorted(tuple(r) for r in hidden_files_with_lines(
        files, {"prose_lines": prose, "event_lines": events}).collect())
    assert got == [(2, "hdfs://h:8020/d/.b", "corpus", 2), (3, "hdfs://h:8020/_t/c", "events", 0)]


@pytest.mark.parametrize("bound", [2_000_000, 0])
def test_first_by_arrival_both_plans(spark, data_root, bound):
    from lineworks.operators import keys
    from lineworks.plans import reports_sql
    from lineworks.plans.reports import EVENT_KEY
    from oracle import compare, duck

    base = os.path.join(data_root, "odd")
    files = tables.read_input_files(spark, base)
    keyed = tables.load_visible(spark, base, "event_lines", derive=EVENT_KEY, input_files=files,
                                dedup=False)
    got = keys.first_line_by_arrival(keyed, files, max_broadcast_rows=bound)
    ok, msg = compare(got, duck(base), reports_sql.FIRST_EVENT_LINE_BY_ARRIVAL_SQL)
    assert ok, msg


@pytest.mark.parametrize("bound", [2_000_000, 0])
def test_daily_word_counts_both_plans(spark, data_root, bound):
    from lineworks.functions.text import utc_day
    from lineworks.operators import words
    from lineworks.plans import reports_sql
    from oracle import compare, duck

    base = os.path.join(data_root, "odd")
    files = tables.read_input_files(spark, base)
    days = files.select("file_id", utc_day("modified_at").alias("day"))
    prose = tables.load_visible(spark, base, "prose_lines", input_files=files)
    got = words.word_counts_by_file_group(prose, days, "day", max_broadcast_rows=bound)
    ok, msg = compare(got, duck(base), reports_sql.WORD_COUNTS_PER_LANDING_DAY_SQL)
    assert ok, msg


@pytest.mark.parametrize("how", ["left_anti", "left_semi", "left", "inner"])
def test_join_small_broadcast_and_shuffle_agree(spark, how):
    from lineworks.operators.joins import join_small

    big = spark.createDataFrame([(i % 9, i) for i in range(200)], "file_id BIGINT, v BIGINT")
    small = spark.createDataFrame([(1, "a"), (4, "b"), (20, "c")], "file_id BIGINT, tag STRING")
    rows = [sorted(tuple(r) for r in join_small(big, small, "file_id", how, max_rows=m).collect())
            for m in (10, 0)]
    assert rows[0] == rows[1]


def test_key_based_copy_removal_fallback(spark, small):
    lines, files = small
    clean = tables._drop_hidden(lines.where("line IS NOT NULL"), files)
    cols = [tables.F.col("file_id"), tables.F.col("byte_offset"), tables.F.col("line")]
    wide = tables.drop_repeats_by_keys(clean, cols, max_repeated=0)
    narrow = tables.drop_repeats_by_keys(clean, cols)
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, narrow.collect()))
    assert wide.count() == 4
