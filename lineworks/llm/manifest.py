"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a digest, a leaf. The leaves of a part (a language, say) stand
in order; every ``FANOUT`` neighbours are joined into the digest of a parent,
level by level, until one is left, the part's own digest. The digests of all
parts are joined in the same way into the digest of the dataset.

A node is labelled with the interval of leaf ranks that it covers, so no node
names another one. A node's ancestors are those whose intervals contain its
own, and its siblings cover what its own interval leaves of its parent's.

Levels are handled in buckets. In a bucket, the leaf ranks fall into blocks of
``FANOUT ** LEVELS``, and whatever lies below one node at the bucket's top
belongs to one block. So each join of nodes with their ancestors stays inside
a block, blocks are of bounded size however large a part is, and billions of
rows take three rounds instead of thirty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.tables import stored
from lineworks.operators.joins import join_small
from lineworks.operators.sort import with_positions

FANOUT = 2
LEVELS = 12
# Stands for the tree above the parts, whose leaves are their digests.
TOP = -1

_STEPS = "path array<struct<before: string, after: string>>, tops array<string>"


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a row, in hexadecimal.

    Each field counts with its length in bytes, so moving text from one field
    to the next changes the digest, and a missing field differs from an empty
    one.
    """
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    height, width = 0, 1
    while width < leaves:
        height, width = height + 1, width * FANOUT
    return height


def _block(top: int) -> Column:
    """The block of a node's interval, for blocks below one node of level ``top``."""
    return F.floor(F.col("lo") / F.lit(FANOUT ** top)).alias("block")


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _join_up(bottom: int, top: int, names: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Makes the nodes between two levels of one block from those at its bottom."""
    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("lo").to_pydict()
        tree, leaves = rows["tree"][0], rows["leaves"][0]
        los, his, digests = rows["lo"], rows["hi"], rows["digest"]
        out: list[list] = [[], [], [], []]
        for level in range(bottom + 1, min(top, _height(leaves)) + 1):
            runs = range(0, len(los), FANOUT)
            digests = [sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in runs]
            his = [his[min(i + FANOUT, len(los)) - 1] for i in runs]
            los = los[::FANOUT]
            for column, values in zip(out, ([level] * len(los), los, his, digests), strict=True):
                column.extend(values)
        n = len(out[0])
        made = {"tree": pa.array([tree] * n, pa.int64()), "leaves": pa.array([leaves] * n, pa.int64()),
                "level": pa.array(out[0], pa.int32()), "lo": pa.array(out[1], pa.int64()),
                "hi": pa.array(out[2], pa.int64()), "digest": pa.array(out[3], pa.string())}
        return pa.table([made.get(name, pa.nulls(n, table.schema.field(name).type)) for name in names],
                        schema=table.select(names).schema)
    return join


def _grow(leaves: DataFrame, levels: int, name: str) -> DataFrame:
    """All nodes of the trees that stand on ``leaves``, which are level 0."""
    height = _height(leaves.agg(F.max("leaves")).first()[0] or 0)
    nodes = below = leaves
    for bottom in range(0, height, levels):
        top = bottom + levels
        made = stored(below.groupBy("tree", _block(top)).applyInArrow(
            _join_up(bottom, top, leaves.columns), _columns(leaves)), name)
        nodes, below = nodes.union(made), made.where(F.col("level") == top)
    return nodes


def _climb(bottom: int, names: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Takes the path from the top of one block on to the nodes at the bottom of the bucket."""
    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by([("level", "descending"), ("lo", "ascending")])
        level, lo, hi = (table[c].to_numpy() for c in ("level", "lo", "hi"))
        digest = table["digest"].to_pylist()
        paths = [[(s["before"], s["after"]) for s in table["path"][0].as_py()]]
        parents = slice(0, 1)
        for _ in range(int(level[0]) - bottom):
            nodes = slice(parents.stop, parents.stop + int((level == level[parents.stop]).sum()))
            # The parent contains the node. Its siblings are what is left of the parent's interval.
            parent = np.searchsorted(lo[parents], lo[nodes], "right") - 1
            first = np.searchsorted(lo[nodes], lo[parents][parent]) + nodes.start
            end = np.searchsorted(hi[nodes], hi[parents][parent], "right") + nodes.start
            paths = [[("".join(digest[a:i]), "".join(digest[i + 1:b])), *paths[p]]
                     for i, a, b, p in zip(range(nodes.start, nodes.stop), first.tolist(),
                                           end.tolist(), parent.tolist(), strict=True)]
            parents = nodes
        borders = pa.array(np.append(0, np.cumsum([len(p) for p in paths])), pa.int32())
        steps = pa.StructArray.from_arrays(
            [pa.array([s[k] for p in paths for s in p], pa.string()) for k in (0, 1)],
            ["before", "after"])
        tops = pa.array([table["tops"][0].as_py()] * len(paths), pa.list_(pa.string()))
        return (table.slice(parents.start, len(paths)).select(names)
                .append_column("path", pa.ListArray.from_arrays(borders, steps))
                .append_column("tops", tops))
    return climb


def _is_top() -> Column:
    return F.col("hi") - F.col("lo") == F.col("leaves")


def _paths(nodes: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """The leaves of some trees, each with the ``path`` and ``tops`` that lie above it.

    ``tops`` has the top node of each tree with the ``path`` and ``tops`` above.
    """
    height = _height(nodes.agg(F.max("leaves")).first()[0] or 0)
    bottoms = range(0, max(1, height), levels)
    found = tops.where(F.col("level") == bottoms[-1] + levels)
    for bottom in reversed(bottoms):
        here = (F.col("level") >= bottom) & (F.col("level") < bottom + levels)
        lower = nodes.where(here & ~_is_top()).select(
            "*", F.lit(None).cast(tops.schema["path"].dataType).alias("path"),
            F.lit(None).cast("array<string>").alias("tops"))
        found = (lower.union(tops.where(here)).union(found).groupBy("tree", _block(bottom + levels))
                 .applyInArrow(_climb(bottom, nodes.columns), f"{_columns(nodes)}, {_STEPS}"))
    return found


def _numbered(rows: DataFrame, part: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with their rank within their part, and the parts by number.

    Ranks come from one sort of all rows, so a part may hold most of them.
    """
    placed = with_positions(rows.sparkSession, rows.orderBy(F.col(part).asc_nulls_first(), *order))
    parts = placed.groupBy(part).agg(F.min("pos").alias("start"), F.count("*").alias("leaves"))
    parts = stored(with_positions(rows.sparkSession, parts.orderBy("start"), "tree"), "parts")
    side = parts.withColumnRenamed(part, "_part")
    ranked = join_small(placed, side, placed[part].eqNullSafe(side["_part"]), "inner")
    return ranked.select("tree", "leaves", (F.col("pos") - F.col("start")).alias("rank"), *[
        c for c in rows.columns if c != part]), parts


def dataset_proofs(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The place of every row in the tree of its dataset.

    ``rows`` has ``row`` (of any type, passed through), ``part``, ``id`` and
    ``digest``. Within a part, rows stand by id and then by digest, missing ids
    first. Parts stand in byte order, a missing name first.

    Returns ``row``, ``digest``, ``tops`` (the digests of its part and of the
    dataset) and ``path``: for each level from the row to the dataset, the
    digests of its siblings ``before`` and ``after`` it, joined. A node without
    siblings has two empty texts there. ``levels`` are handled at a time. With :func:`fold`, whoever has one row
    and its path can tell whether the row belongs to the dataset.
    """
    ranked, parts = _numbered(stored(rows.select("row", "part", "id", "digest"), "leaves"), "part",
                              ["id", "digest"])
    leaves = ranked.select("tree", "leaves", F.lit(0).alias("level"), F.col("rank").alias("lo"),
                           (F.col("rank") + 1).alias("hi"), "digest", "row")
    nodes = _grow(leaves, levels, "nodes")
    tops = nodes.where(_is_top())
    count = parts.count()
    upper = _grow(tops.select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("leaves"),
        F.lit(0).alias("level"), (F.col("tree") - 1).alias("lo"), F.col("tree").alias("hi"), "digest",
        F.struct(*[c for c in tops.columns if c != "digest"]).alias("top")), levels, "upper-nodes")
    root = upper.where(_is_top()).select("*", F.expr(
        "CAST(array() AS array<struct<before: string, after: string>>)").alias("path"),
        F.array("digest").alias("tops"))
    above = _paths(upper, root, levels).select("top.*", "digest", "path", F.concat(
        F.array("digest"), "tops").alias("tops")).select(*tops.columns, "path", "tops")
    return _paths(nodes, above, levels).select("row", "digest", "tops", "path")


def siblings(path: Column | str) -> Column:
    """The digests of all siblings on a path, joined from the leaf to the root."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def fold(digest: Column | str, path: Column | str) -> Column:
    """The digest of the dataset that follows from a row's digest and its path."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda below, s: F.sha2(
        F.concat(s["before"], below, s["after"]), 256))
