"""Streaming jobs on a landing folder that the test fills, with a stop and restart."""

from __future__ import annotations

import os

import pytest

from lineworks.functions.text import utf16_length
from lineworks.streaming import queries as sq
from lineworks.streaming.lines import read_landed_lines, visible_line_stream

FILES = "file_id BIGINT, path STRING, kind STRING, modified_at TIMESTAMP"
LINES = "file_id BIGINT, byte_offset BIGINT, line STRING"


@pytest.fixture()
def files(spark):
    # A made-up listing: file 3 is hidden, file 2 landed before file 1.
    return spark.createDataFrame([
        (1, "hdfs://h:8020/in/a.txt", "corpus", None),
        (2, "hdfs://h:8020/in/b.txt", "corpus", None),
        (3, "hdfs://h:8020/in/_c.txt", "corpus", None),
    ], FILES).selectExpr("file_id", "path", "kind",
                         "CASE file_id WHEN 1 THEN TIMESTAMP'2016-06-02 00:00:00' "
                         "WHEN 2 THEN TIMESTAMP'2016-06-01 00:00:00' END AS modified_at")


def land(spark, landing, name, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(
        os.path.join(landing, name))


def run(start, spark, landing):
    q = start(read_landed_lines(spark, landing + "/*", 1))
    q.awaitTermination()
    assert q.exception() is None


def test_word_counts_restart_neither_loses_nor_repeats(spark, scratch, files):
    landing, out, cp = (os.path.join(scratch, d) for d in ("landing", "out", "cp"))
    start = lambda s: sq.publish_updates(sq.word_count_totals(visible_line_stream(s, files)),
                                         out, cp)
    land(spark, landing, "f2", [(2, 0, "\ufeffb a"), (2, 4, "a\x0ba"), (2, 4, "a\x0ba")])
    run(start, spark, landing)
    land(spark, landing, "f1", [(1, 0, "a b"), (1, 4, None), (1, 4, None)])
    land(spark, landing, "f3", [(3, 0, "hidden words")])
    land(spark, landing, "f2again", [(2, 0, "\ufeffb a")])  # a position loaded twice
    run(start, spark, landing)
    run(start, spark, landing)  # nothing new: no change
    got = {r.word: r.n for r in sq.latest_totals(spark, out, ["word"], sq.WORD_TOTALS).collect()}
    assert got == {"a": 2, "b": 2, "a\x0ba": 1}


def test_first_line_per_key_is_published_once(spark, scratch, files):
    from lineworks.plans.reports import EVENT_KEY

    landing, out, cp = (os.path.join(scratch, d) for d in ("landing", "out", "cp"))
    start = lambda s: sq.publish_first_per_key(visible_line_stream(s, files, EVENT_KEY, dedup=False),
                                               files, out, cp)
    land(spark, landing, "f2", [(2, 10, '{"eventId":"k"} second'),
                                (2, 0, '{"eventId":"k"} first'), (2, 30, "no key")])
    run(start, spark, landing)
    land(spark, landing, "f1", [(1, 0, '{"eventId":"k"} late file'), (1, 9, '{"eventId":"j"}'),
                                (1, 9, '{"eventId":"j"}')])
    run(start, spark, landing)
    rows = sorted(tuple(r) for r in sq.published_rows(spark, out)
                  .select("key", "file_id", "byte_offset", "line").collect())
    assert rows == [("NOMatch", 2, 30, "no key"), ("j", 1, 9, '{"eventId":"j"}'),
                    ("k", 2, 0, '{"eventId":"k"} first')]


def test_length_totals_and_days(spark, scratch, files):
    landing, out, cp = (os.path.join(scratch, d) for d in ("landing", "out", "cp"))
    start = lambda s: sq.publish_updates(
        sq.daily_totals(visible_line_stream(s, files, {"len": utf16_length}, False), files),
        out, cp)
    land(spark, landing, "f1", [(1, 0, "ab"), (1, 3, "😀")])
    run(start, spark, landing)
    land(spark, landing, "f2", [(2, 0, "xyz")])
    run(start, spark, landing)
    got = sorted((str(r.day), r.lines, r.length)
                 for r in sq.latest_totals(spark, out, ["day"], sq.DAILY_TOTALS).collect())
    assert got == [("2016-06-01", 1, 3), ("2016-06-02", 2, 4)]


def test_stream_command_line(spark, scratch, files):
    from lineworks.__main__ import main

    landing, out, cp, listing = (os.path.join(scratch, d)
                                 for d in ("landing", "out", "cp", "listing"))
    files.write.parquet(listing)
    land(spark, landing, "f1", [(1, 0, "x y x"), (3, 0, "hidden")])
    args = ["stream", "wordcounts", "--listing", listing, landing + "/*", out, cp]
    assert main(args) == 0
    land(spark, landing, "f2", [(2, 0, "y")])
    assert main(args) == 0
    got = {r.word: r.n for r in sq.latest_totals(spark, out, ["word"], sq.WORD_TOTALS).collect()}
    assert got == {"x": 2, "y": 2}


def test_bounded_copy_state_within_window(spark, scratch, files):
    landing, out, cp = (os.path.join(scratch, d) for d in ("landing", "out", "cp"))
    start = lambda s: sq.append_to_folder(
        sq.word_token_rows(visible_line_stream(s, files, copies_within="1 hour")), out, cp)
    land(spark, landing, "f2", [(2, 0, "b a"), (2, 4, "a"), (2, 4, "a")])
    run(start, spark, landing)
    land(spark, landing, "f2again", [(2, 0, "b a")])  # a copy landing within the hour
    run(start, spark, landing)
    got = sorted(r.word for r in sq.appended_rows(spark, out, sq.TOKEN_ROWS).collect())
    assert got == ["a", "a", "b"]


def test_totals_agree_before_during_and_after_compaction(spark, scratch, files):
    landing, out, cp = (os.path.join(scratch, d) for d in ("landing", "out", "cp"))
    start = lambda s: sq.publish_updates(sq.word_count_totals(visible_line_stream(s, files)),
                                         out, cp, key_cols=["word"], compact_every=2)

    def totals():
        return {r.word: r.n for r in sq.latest_totals(spark, out, ["word"], sq.WORD_TOTALS)
                .collect()}

    for i, text in enumerate(["a b", "a", "c"]):
        land(spark, landing, f"f{i}", [(1, 10 * i, text)])
        run(start, spark, landing)
    want = {"a": 2, "b": 1, "c": 1}
    folds = spark.read.parquet(out + "-folds").collect()
    assert [f.upto for f in folds] == [1]
    assert totals() == want
    # A fold that was written but never named, as after a crash, is not read.
    spark.createDataFrame([("a", 99, "9")], "word STRING, n BIGINT, run STRING").write.parquet(
        out + "-fold-9-unfinished")
    assert totals() == want
    # What a fold covers is not read again: a changed old partition has no effect.
    spark.createDataFrame([("b", 50)], sq.WORD_TOTALS).write.mode("append").parquet(out + "/run=0")
    assert totals() == want
    land(spark, landing, "f3", [(1, 30, "a d")])
    run(start, spark, landing)
    sq.compact_totals(spark, out, ["word"], sq.WORD_TOTALS, 2)
    assert totals() == {"a": 3, "b": 1, "c": 1, "d": 1}


def test_bounded_stream_keeps_keys_without_any_time(spark, scratch, files):
    landing, out, cp = (os.path.join(scratch, d) for d in ("landing", "out", "cp"))
    start = lambda s: sq.append_to_folder(
        sq.bounded_first_per_key(visible_line_stream(s, files, dedup=False), files), out, cp)
    # Made-up lines. File 9 is not in the listing, so its lines have no landing time either.
    land(spark, landing, "f1", [(1, 0, '{"eventId":"k","ts":"2016-06-01T00:00:00Z"}')])
    run(start, spark, landing)
    land(spark, landing, "f2", [(2, 0, '{"eventId":"j","ts":"2016-07-01T00:00:00Z"}')])
    run(start, spark, landing)
    land(spark, landing, "f9", [(9, 5, '{"eventId":"u"} again'), (9, 0, '{"eventId":"u"}'),
                                (9, 0, '{"eventId":"u"}'), (9, 9, '{"eventId":"k"}')])
    run(start, spark, landing)
    got = sorted((r.key, r.file_id, r.byte_offset) for r in sq.bounded_first_rows(spark, out)
                 .collect())
    assert got == [("j", 2, 0), ("k", 1, 0), ("u", 9, 0)]


def test_small_files_share_a_batch(spark, scratch, files):
    landing = os.path.join(scratch, "landing")
    for at in range(0, 40, 2):
        land(spark, landing, f"f{at}", [(1, at, "a")])

    def batches(name, **limit):
        out, cp = os.path.join(scratch, name), os.path.join(scratch, name + "-cp")
        query = sq.append_to_folder(sq.word_token_rows(visible_line_stream(
            read_landed_lines(spark, landing + "/*", **limit), files, dedup=False)), out, cp)
        query.awaitTermination()
        assert sq.appended_rows(spark, out, sq.TOKEN_ROWS).count() == 20
        return len([f for f in os.listdir(cp + "/commits") if f.isdigit()])

    assert batches("by-volume") == 1
    assert batches("one-file-each", max_bytes_per_trigger=1) == 20
    assert batches("by-number", max_files_per_trigger=10) == 2
