"""Exact duplicates against grouping the texts in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from corpus import documents, prose
from lineworks.llm.exact_copies import exact_copies


@pytest.mark.parametrize("largest", [False, True])
def test_copies_match_groups_of_texts(spark, largest):
    # Most rows share one text, so its group lies in several tasks. Many texts begin alike.
    hot, head = prose(50, 60), prose(51, 20)
    texts = [hot] * 900 + [f"{head} {i % 150}" for i in range(400)] + [None, "", " ", "é", "é"]
    docs = documents(spark, texts)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    best = max if largest else min
    want = {i: (best(ids), len(ids), i == best(ids), sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    got = exact_copies(docs, keep_largest=largest).collect()
    assert len(got) == len(want)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_one_row_stays_whatever_the_ids(spark):
    rows = [(None, "a"), (None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b"), (4, "B ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for largest in (False, True):
        kept = exact_copies(docs, largest).where("kept").select("doc_id", "group_size").collect()
        assert sorted(kept, key=str) == sorted([(3, 4), (None, 2), (4, 1)], key=str)
    folded = exact_copies(docs, normalise=lambda t: F.lower(F.trim(t))).where("kept").collect()
    assert {(r.keep_id, r.group_size) for r in folded} == {(3, 4), (4, 3)}


def test_no_rows(spark):
    assert exact_copies(documents(spark).limit(0)).count() == 0
