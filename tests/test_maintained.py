"""Maintained tables: upserts, restartable totals and append-once, against batch results."""

from __future__ import annotations

import os

import pytest

from lineworks.plans import incremental, maintained, reports
from oracle import rows_of


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def same(a, b):
    return rows_of(a.collect()) == rows_of(b.collect())


def test_upsert_word_count_table_equals_batch(spark, base, scratch):
    table = os.path.join(scratch, "t")
    got = maintained.upsert_word_count_table(spark, base, table)
    assert same(got, reports.word_counts(spark, base))
    again = maintained.upsert_word_count_table(spark, base, table)  # whole rerun
    assert same(again, reports.word_counts(spark, base))


def test_upsert_first_event_lines_equals_batch(spark, base, scratch):
    table = os.path.join(scratch, "t")
    got = maintained.upsert_first_event_lines(spark, base, table)
    assert same(got, reports.first_event_line_by_arrival(spark, base))
    again = maintained.upsert_first_event_lines(spark, base, table)  # whole rerun
    assert same(again, reports.first_event_line_by_arrival(spark, base))


def test_incremental_totals_survive_stops(spark, base, scratch):
    table = os.path.join(scratch, "t")
    got = maintained.incremental_line_totals(spark, base, batches=1_000_000,  # one file each
                                             batches_per_start=1, table_dir=table)
    assert same(got, reports.line_length_totals(spark, base))
    stored = incremental.read_runs(spark, table, incremental.FILE_TOTALS_SCHEMA)
    assert stored.select("run").distinct().count() >= 3
    assert stored.count() == stored.select("file_id").distinct().count()  # each file once


def test_append_once_has_no_repeats(spark, base, scratch):
    table = os.path.join(scratch, "t")
    maintained.append_padded_records_once(spark, base, 1_000_000, table)  # one day each
    got = maintained.append_padded_records_once(spark, base, 2, table)  # a rerun adds no rows
    rows = got.select("file_id", "byte_offset").collect()
    assert len(rows) == len(set(rows))
    want = reports.filter_pad_dated_records(spark, base).select("line")
    assert sorted(r.line for r in got.collect()) == sorted(r.line for r in want.collect())


def test_write_run_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "t")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word STRING, n BIGINT")
    incremental.write_run(df, table, "1")
    incremental.write_run(df, table, "2")
    incremental.write_run(df, table, "2")
    got = {r.word: r.n for r in incremental.word_count_table(spark, table).collect()}
    assert got == {"a": 2, "b": 4}


def test_results_do_not_depend_on_session_time_zone(spark, base, scratch):
    from lineworks.plans import reports_sql
    from oracle import compare, duck

    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        con = duck(base)
        got = maintained.upsert_word_count_table(spark, base, os.path.join(scratch, "t"))
        assert compare(got, con, reports_sql.WORD_COUNTS_SQL)[0]
        for name in ("line_totals_per_landing_day", "word_counts_per_landing_day"):
            ok, msg = compare(getattr(reports, name)(spark, base), con,
                              getattr(reports_sql, name.upper() + "_SQL"))
            assert ok, msg
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_totals_resume_after_the_listing_changes(spark, scratch):
    lens = spark.createDataFrame([(f, i, 3) for f in range(1, 6) for i in range(f)],
                                 "file_id BIGINT, byte_offset BIGINT, len BIGINT")
    # A made-up listing: file 5 has no landing time at first, then gets one.
    before = spark.createDataFrame([(1, "2016-06-01"), (2, "2016-06-02"), (3, "2016-06-03"),
                                    (4, "2016-06-04"), (5, None)], "file_id BIGINT, d STRING")
    after = before.selectExpr("file_id", "coalesce(d, '2016-05-01') AS d")
    table = os.path.join(scratch, "t")

    def lens_of(batch_files):
        return lens.join(batch_files.select("file_id"), "file_id", "left_semi")

    def landing(listing):
        return listing.selectExpr("file_id", "CAST(d AS TIMESTAMP) AS modified_at",
                                  "file_id AS lines")

    assert incremental.run_line_totals(spark, lens_of, landing(before), table, 2, 1) == 1
    while incremental.run_line_totals(spark, lens_of, landing(after), table, 2, 1):
        pass
    row = {r.metric: r.total for r in incremental.stored_line_totals(spark, table).collect()}
    assert row == {"count": 15, "length": 45}


def test_append_once_when_a_file_changes_batch(spark, scratch):
    table = os.path.join(scratch, "t")
    rows = spark.createDataFrame([(1, 0, "a|\\N"), (1, 5, "b|\\N"), (2, 0, "c|\\N")],
                                 "file_id BIGINT, byte_offset BIGINT, line STRING")
    incremental.append_batch_once(rows.where("file_id = 1"), table, "2016-06-01")
    incremental.append_batch_once(rows.where("file_id = 1"), table, "2016-06-01")  # rerun
    incremental.append_batch_once(rows, table, "unknown")  # file 1 shows up in another batch
    got = sorted(tuple(r) for r in incremental.appended_rows(
        spark, table, "file_id BIGINT, byte_offset BIGINT, line STRING").collect())
    assert got == [(1, 0, "a|\\N"), (1, 5, "b|\\N"), (2, 0, "c|\\N")]


def test_compaction_keeps_the_folded_table(spark, base, scratch):
    table, compacted = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    maintained.upsert_word_count_table(spark, base, table)
    incremental.compact_word_counts(spark, table, compacted)
    assert same(incremental.word_count_table(spark, compacted),
                incremental.word_count_table(spark, table))
    runs = incremental.read_runs(spark, compacted, incremental.WORD_COUNT_SCHEMA)
    assert [r.run for r in runs.select("run").distinct().collect()] == ["base"]
    first, first_c = os.path.join(scratch, "f"), os.path.join(scratch, "fc")
    maintained.upsert_first_event_lines(spark, base, first)
    from lineworks.sources.tables import read_input_files

    files = read_input_files(spark, base)
    incremental.compact_first_lines(spark, first, files, first_c)
    assert same(incremental.first_lines_table(spark, first_c, files),
                reports.first_event_line_by_arrival(spark, base))


def test_batches_follow_the_volume_in_landing_order(spark):
    # A made-up listing: sizes differ widely, and two files have no landing time.
    sizes = {1: (5, 10), 2: (4, 1), 3: (None, 3), 4: (1, 500), 5: (2, 1), 6: (2, 1), 7: (None, 900)}
    files = spark.createDataFrame([(f, at, n) for f, (at, n) in sizes.items()],
                                  "file_id BIGINT, at BIGINT, lines BIGINT").selectExpr(
        "file_id", "timestamp_seconds(at) AS modified_at", "lines")
    want, before = {}, 0
    for f in sorted(sizes, key=lambda f: (sizes[f][0] is None, sizes[f][0] or 0, f)):
        want[f], before = before // 100, before + sizes[f][1]
    for parts in (files.repartition(1), files.repartition(5)):
        got = incremental.landing_batches(spark, parts, 100)
        assert {r.file_id: r.batch for r in got.collect()} == want
