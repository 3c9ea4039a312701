"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lineworks.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_words(spark, base):
    exact = reports.word_counts(spark, base).count()
    est = reports.approx_distinct_words(spark, base).first().words
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_event_keys(spark, base):
    exact = reports.distinct_event_key_count(spark, base).first().keys
    est = reports.approx_distinct_event_keys(spark, base).first().keys
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words(spark, base):
    counts = {r.word: r.n for r in reports.word_counts(spark, base).collect()}
    total = sum(counts.values())
    got = {r.word: r.n for r in reports.approx_frequent_words(spark, base).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got and abs(got[w] - n) <= 0.1 * n
        if n < 0.0005 * total:
            assert w not in got


def test_hot_keys(spark, base):
    counts = {r.key: r.lines for r in reports.event_key_line_counts(spark, base).collect()}
    total = sum(counts.values())
    got = {r.key: r.lines for r in reports.approx_hot_event_keys(spark, base).collect()}
    assert any(k in got for k in ("NOMatch",)) or counts.get("NOMatch", 0) < 0.01 * total
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got and abs(got[k] - n) <= 0.02 * n
        if n < 0.005 * total:
            assert k not in got


def test_length_quantiles(spark, base):
    lens = [r.len for r in reports.line_length_histogram(spark, base)
            .select(F.explode(F.array_repeat("len", F.col("lines").cast("int"))).alias("len"))
            .collect()]
    n = len(lens)
    rows = reports.approx_line_length_quantiles(spark, base).collect()
    assert [r.p for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    present = set(lens)
    for r in rows:
        assert r.len in present
        assert sum(1 for x in lens if x < r.len) <= (r.p + 0.01) * n
        assert sum(1 for x in lens if x <= r.len) >= (r.p - 0.01) * n


def test_first_line_per_event_id_carries_its_key(spark, base):
    from lineworks.functions.text import extract_key

    rows = reports.first_line_per_event_id(spark, base)
    keys = reports.event_key_line_counts(spark, base).select("key")
    assert rows.count() == keys.count()
    bad = rows.where(extract_key("line") != F.col("key"))
    assert bad.count() == 0
