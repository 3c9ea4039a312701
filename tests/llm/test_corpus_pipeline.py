"""Stages of the corpus pipeline on repeated rows, missing ids and ids with two texts."""

from __future__ import annotations

import corpus_pipeline
from corpus import prose

ROWS = "doc_id long, text string"


def rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_is_kept_of_each_group(spark, scratch):
    a, b, c, d = (prose(seed, 100) for seed in range(20, 24))
    docs = spark.createDataFrame([(None, a), (5, a), (1, a), (1, a), (None, b), (None, b), (2, c),
                                  (2, d), (None, None), (None, "")], ROWS)
    got = rows(corpus_pipeline.keep_one_of_each(spark, docs, scratch))
    assert got == sorted([(1, a), (None, b), (2, c), (2, d), (None, None), (None, "")], key=str)


def test_benchmark_items_drop_only_the_rows_that_hold_them(spark, scratch):
    item, clean = prose(30, 30), prose(31, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    leak = f"start {item} end"
    docs = spark.createDataFrame([(1, leak), (1, clean), (None, leak), (None, clean), (2, leak),
                                  (2, leak)], ROWS)
    got = rows(corpus_pipeline.drop_benchmarks(spark, docs, scratch))
    assert got == sorted([(1, clean), (None, clean)], key=str)
