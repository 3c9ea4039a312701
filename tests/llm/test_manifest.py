"""Dataset digests and proofs against a tree built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lineworks.llm.manifest import dataset_proofs, fold, record_digest, siblings


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(digests):
    """The digest at the top, and each leaf's siblings from the bottom up."""
    levels = [digests]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([joined(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels[-1][0], [[level[at ^ 1] for depth, level in enumerate(levels[:-1])
                            if (at := leaf >> depth) ^ 1 < len(level)] for leaf in range(len(digests))]


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_match_a_plain_tree(spark, levels):
    sizes = {None: 5, "": 1, "de": 8, "en": 37, "é": 2}
    rows = [(i, part) for part, size in sizes.items() for i in range(size)] + [(None, "en"), (3, "en")]
    given = spark.createDataFrame(rows, "id long, part string").select(
        "id", "part", record_digest(F.col("id"), F.col("part")).alias("digest"), F.col("id").alias("row"))
    parts = defaultdict(list)
    for r in given.collect():
        parts[r.part].append((r.id is not None, r.id or 0, r.digest))
    trees = [(sorted(parts[p]), *tree([d for *_, d in sorted(parts[p])]))
             for p in sorted(parts, key=lambda p: (p is not None, (p or "").encode()))]
    root, upper = tree([top for _, top, _ in trees])
    want = sorted((digest, top, root, "".join(own + above))
                  for (leaves, top, paths), above in zip(trees, upper, strict=True)
                  for (*_, digest), own in zip(leaves, paths, strict=True))
    got = dataset_proofs(given, levels).select(
        "digest", "tops", siblings("path").alias("siblings"), fold("digest", "path").alias("folded"),
        fold(F.lit("other"), "path").alias("tampered")).collect()
    assert sorted((r.digest, *r.tops, r.siblings) for r in got) == want
    assert all(r.folded == root != r.tampered for r in got)


def test_fields_cannot_be_shifted(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "x"), ("-", "x"), ("", None), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(record_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(got)) == len(rows) and got[0] == joined("2:ab1:c") and got[2] == joined("-1:x")


def test_no_rows(spark):
    empty = spark.createDataFrame([], "row long, part string, id long, digest string")
    assert dataset_proofs(empty).count() == 0
