"""Physical plans: built-in expressions only, pruned scans, parallel sorts."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from lineworks.plans import reports

REPORTS = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
                 if f.__module__ == reports.__name__ and not n.startswith("_")
                 and n not in ("sort_text_lines", "sort_line_lengths", "sort_valid_integer_lines",
                               "sort_integer_lines", "filter_pad_dated_records",
                               "side_file_per_line"))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plans(spark, data_root, name):
    plan = plan_of(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(reports.line_length_histogram(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(line)]" in plan
    assert "ReadSchema: struct<file_id:bigint,path:string>" in plan  # listing: two columns


def test_copies_removed_after_computing_lengths(spark, data_root):
    plan = plan_of(reports.line_stats_per_file(spark, os.path.join(data_root, "sf0.001")))
    exchanges = [ln for ln in plan.splitlines() if "hashpartitioning(" in ln]
    assert exchanges and all("line#" not in ln for ln in exchanges)  # text never shuffled


def test_text_sort_is_range_partitioned(spark, data_root):
    from lineworks.operators.sort import total_sort
    from lineworks.sources.tables import load_visible

    lines = load_visible(spark, os.path.join(data_root, "sf0.001"), "prose_lines")
    assert "rangepartitioning(line" in plan_of(total_sort(lines.select("line"), "line"))


@pytest.mark.parametrize("name,partial", [("smallest_line_per_event_id", "partial_min"),
                                          ("first_event_line_by_arrival", "partial_min"),
                                          ("event_key_line_counts", "partial_count"),
                                          ("word_counts", "partial_count")])
def test_per_key_aggregates_reduce_before_the_shuffle(spark, data_root, name, partial):
    plan = plan_of(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert partial in plan


def test_hot_key_holding_a_third_of_the_lines(spark):
    from lineworks.operators import keys

    # Made-up event lines: one key carries a third of them, spread over files.
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{i % 97}"
        rows.append((i % 11, i, f'{{"eventId":"{key}","n":{(i * 7919) % 1000:04d}}}'))
    lines = spark.createDataFrame(rows, "file_id BIGINT, byte_offset BIGINT, line STRING")
    files = spark.createDataFrame([(f, f"hdfs://h/d/{f}", "events", None) for f in range(11)],
                                  "file_id BIGINT, path STRING, kind STRING, modified_at TIMESTAMP")
    keyed = keys.with_key(lines.repartition(8))
    smallest = {r.key: r.line for r in keys.smallest_line_per_key(keyed).collect()}
    first = {r.key: (r.file_id, r.byte_offset) for r in
             keys.first_line_by_arrival(keyed, files).collect()}
    counts = {r.key: r.lines for r in keys.key_line_counts(keyed).collect()}
    want_small, want_first, want_counts = {}, {}, {}
    for f, off, line in rows:
        k = line.split('"')[3]
        want_small[k] = min(want_small.get(k, line), line)
        want_first[k] = min(want_first.get(k, (f, off)), (f, off))
        want_counts[k] = want_counts.get(k, 0) + 1
    assert smallest == want_small and first == want_first and counts == want_counts
    assert counts["hot"] == 1000
