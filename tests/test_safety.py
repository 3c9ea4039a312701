"""Jobs never write over what they read, and sums do not depend on row order."""

from __future__ import annotations

import os

import pytest

from lineworks.operators.sort import counting_sort
from lineworks.plans import jobs
from lineworks.sources.key_values import sum_by_key
from lineworks.sources.text_files import read_text_lines


def _files(scratch, *names):
    for name in names:
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "x.txt"), "w") as f:
            f.write("b a\na\n")


@pytest.mark.parametrize("given, output", [
    ("in/{a,b}", "in/a"), ("in/*", "in/b"), ("20*", "2016-out"), ("file:IN/a", "in/a"), ("in/a", "in")])
def test_output_over_input_is_refused(spark, scratch, given, output):
    _files(scratch, "in/a", "in/b", "2016-1")
    path = (given.replace("IN", f"{scratch}/in") if given.startswith("file:")
            else os.path.join(scratch, given))
    with pytest.raises(ValueError, match="equals or contains"):
        jobs.emit_tokens_job(spark, [path], os.path.join(scratch, output))
    assert os.path.exists(os.path.join(scratch, "in/a/x.txt"))


def test_side_file_is_not_overwritten(spark, scratch):
    _files(scratch, "in", "side")
    with pytest.raises(ValueError, match="equals or contains"):
        jobs.side_file_job(spark, [f"{scratch}/in"], f"{scratch}/side", f"{scratch}/side/x.txt")
    assert os.path.exists(f"{scratch}/side/x.txt")


def test_sum_needs_only_its_total_to_fit(spark):
    most = 2**63 - 1
    for values in ([most, 3, -5], [most, -5, 3]):
        rows = spark.createDataFrame([("k", v) for v in values], "key string, value long").coalesce(1)
        assert sum_by_key(rows).first().total == most - 2
    with pytest.raises(Exception, match="(?i)overflow|out of range|cast"):
        sum_by_key(spark.createDataFrame([("k", most), ("k", 1)], "key string, value long")).collect()


def test_counting_sort_of_many_values_is_in_order(spark):
    values = spark.range(5000).selectExpr("(id * 7919) % 4999 AS v")
    rows = counting_sort(spark, values, "v", rows_per_partition=500).collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    assert [r.v for r in rows] == sorted(r.v for r in values.collect())


def test_sorted_text_lines(spark, scratch):
    _files(scratch, "in")
    jobs.sort_lines_job(spark, [f"{scratch}/in"], f"{scratch}/out")
    assert [r.line for r in read_text_lines(spark, f"{scratch}/out").collect()] == ["a", "b a"]


def test_mean_line_length_of_a_table(spark, scratch, data_root):
    from lineworks.plans.reports import mean_line_length_report

    base = os.path.join(data_root, "sf0.001")
    got = jobs.mean_line_length_job(spark, [base], f"{scratch}/out", table="prose_lines").first()
    assert got["count"] == mean_line_length_report(spark, base).first()["count"]
