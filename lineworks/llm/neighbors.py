"""Exact search for the largest inner products, through an index of pivot distances.

Every vector is keyed by its nearest pivot and its distance to that pivot, and
the index is sorted by this key: the vectors of a pivot lie in rings around
it, stored as blocks. A query has a first idea of its k-th best score from the
block it lies in itself. That score and the vector lengths bound the distance
at which a better vector can still lie, and by the triangle inequality the
rings around each pivot that can hold one. Only those blocks are searched, so
the result is that of a full search.

Vectors that are null or hold null elements take no part. Vectors of different
length do not meet. Among equal scores the smaller id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.tables import stored

PIVOTS = 32
BLOCK_ROWS = 2048

_BLOCKS = ("dim int, cell int, nearest double, farthest double, ids binary, vectors binary, "
           "distances binary, asking binary, least binary")
_PACKS = ("dim int, cell int, low double, high double, query_ids binary, queries binary, "
          "query_distances binary, reach binary, least binary")


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; floating point where it is exact."""
    top = max(1.0, float(np.abs(a).max(initial=0))) * max(1.0, float(np.abs(b).max(initial=0)))
    if top * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot."""
    v, p = vectors.astype(np.float64), pivots.astype(np.float64)
    return np.sqrt(np.maximum((v * v).sum(1)[:, None] + (p * p).sum(1) - 2 * v @ p.T, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, smaller ids first among equal ones."""
    if len(scores) > k:
        kth = np.partition(scores, -k)[-k]
        keep = np.flatnonzero(scores >= kth)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def build_index(vectors: DataFrame, pivots: dict[int, np.ndarray], k: int) -> DataFrame:
    """Blocks of vectors, each a part of one ring around one pivot.

    ``vectors`` has ``id`` (long), ``vector`` (array of long) and ``asking``
    (boolean, whether the row is also a query). For queries a block also holds
    ``least``, a score that ``k`` others in the block reach.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            cell, distance = np.zeros(len(sizes), np.int32), np.zeros(len(sizes))
            for dim in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == dim)
                values = flat[(ends[rows] - dim)[:, None] + np.arange(dim)]
                away = _to_pivots(values, pivots[int(dim)])
                cell[rows] = away.argmin(1)
                distance[rows] = away.min(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes.astype(np.int32)), pa.array(cell),
                 pa.array(distance)], [*batch.schema.names, "dim", "cell", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            blocks, rest = _split(rows, final=False)
            yield from (_block(b, k) for b in blocks)
        if rest is not None:
            yield from (_block(b, k) for b in _split(rest, final=True)[0])

    keyed = vectors.select("id", "vector", "asking").mapInArrow(
        assign, "id long, vector array<long>, asking boolean, dim int, cell int, distance double")
    rings = (keyed.repartitionByRange("dim", "cell", "distance", "id")
             .sortWithinPartitions("dim", "cell", "distance", "id"))
    return rings.mapInArrow(pack, _BLOCKS)


def _split(rows: pa.Table, final: bool) -> tuple[list[pa.Table], pa.Table | None]:
    """Cut sorted rows where the pivot changes or a block is full; keep the open end for later."""
    key = rows["dim"].to_numpy().astype(np.int64) * PIVOTS * 4 + rows["cell"].to_numpy()
    borders = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
    cuts = [(at, min(at + BLOCK_ROWS, b)) for a, b in zip(borders, borders[1:], strict=False)
            for at in range(a, b, BLOCK_ROWS)]
    parts = [rows.slice(a, b - a) for a, b in cuts]
    return (parts, None) if final or not parts else (parts[:-1], parts[-1])


def _block(rows: pa.Table, k: int) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    ids, distances = rows["id"].to_numpy(), rows["distance"].to_numpy()
    dim = rows["dim"][0].as_py()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), dim)
    asking = np.flatnonzero(rows["asking"].to_numpy())
    least = np.full(len(asking), np.iinfo(np.int64).min)
    if len(ids) > k and len(asking):
        scores = _inner(vectors[asking], vectors)
        scores[ids[asking][:, None] == ids] = np.iinfo(np.int64).min
        least = np.partition(scores, -k, axis=1)[:, -k]
    return pa.RecordBatch.from_pylist([{
        "dim": dim, "cell": rows["cell"][0].as_py(), "nearest": float(distances.min()),
        "farthest": float(distances.max()), "ids": ids.tobytes(), "vectors": vectors.tobytes(),
        "distances": distances.tobytes(), "asking": asking.astype(np.int64).tobytes(),
        "least": least.tobytes()}], schema=_arrow(_BLOCKS))


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def top_inner_products(vectors: DataFrame, k: int = 20, n_pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` best other vectors for each row that is ``asking``.

    ``vectors`` has ``id``, ``vector`` and ``asking`` as in
    :func:`build_index`. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; fewer ranks where there are fewer vectors.

    The pivots are a fixed number of vectors of each length, picked by a hash
    of the id; they only steer how much can be skipped.
    """
    usable = vectors.select("id", "vector", "asking").where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & ~F.exists("vector", lambda x: x.isNull()))
    pick = Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("id"), "id")
    chosen = (usable.select("vector", F.row_number().over(pick).alias("n"))
              .where(F.col("n") <= n_pivots).select("vector").collect())
    pivots: dict[int, list] = {}
    for row in chosen:
        pivots.setdefault(len(row.vector), []).append(row.vector)
    known = {dim: np.array(rows, np.int64) for dim, rows in pivots.items()}
    longest = float(usable.agg(F.max(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] or 0)
    index = stored(build_index(usable, known, k), "vector-index")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield from _packs(block, known[block["dim"]], longest)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                yield _search({n: batch.column(n)[pair].as_py() for n in batch.schema.names}, k)

    packs = index.where(F.length("asking") > 0).mapInArrow(ask, _PACKS)
    # Which blocks a group of queries has to see: those whose ring overlaps its reach.
    pairs = (index.select("dim", "cell", "nearest", "farthest", "ids", "vectors", "distances")
             .join(packs, ["dim", "cell"])
             .where((F.col("nearest") <= F.col("high")) & (F.col("farthest") >= F.col("low")))
             .drop("cell", "nearest", "farthest", "low", "high"))
    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _packs(block: dict, pivots: np.ndarray, longest: float) -> Iterator[pa.RecordBatch]:
    """The queries of a block once for each pivot, with the distances they can reach there."""
    asking = np.frombuffer(block["asking"], np.int64)
    vectors = np.frombuffer(block["vectors"], np.int64).reshape(-1, block["dim"])[asking]
    ids, least = np.frombuffer(block["ids"], np.int64)[asking], np.frombuffer(block["least"], np.int64)
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    # |q - x|^2 = |q|^2 + |x|^2 - 2 q.x, so a score of at least `least` needs |q - x| <= reach.
    reach = np.sqrt(np.maximum(squares + longest - 2 * least.astype(np.float64), 0)) * (1 + 1e-9) + 1e-6
    away = _to_pivots(vectors, pivots)
    rows = [{"dim": block["dim"], "cell": cell, "low": float((away[:, cell] - reach).min()),
             "high": float((away[:, cell] + reach).max()), "query_ids": ids.tobytes(),
             "queries": vectors.tobytes(), "query_distances": away[:, cell].tobytes(),
             "reach": reach.tobytes(), "least": least.tobytes()} for cell in range(len(pivots))]
    yield pa.RecordBatch.from_pylist(rows, schema=_arrow(_PACKS))


def _search(pair: dict, k: int) -> pa.RecordBatch:
    """The best vectors of one block for each query of one pack."""
    dim = pair["dim"]
    ids, distances = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["distances"])
    asked, at = np.frombuffer(pair["query_ids"], np.int64), np.frombuffer(pair["query_distances"])
    reach, least = np.frombuffer(pair["reach"]), np.frombuffer(pair["least"], np.int64)
    vectors = np.frombuffer(pair["vectors"], np.int64).reshape(-1, dim)
    queries = np.frombuffer(pair["queries"], np.int64).reshape(-1, dim)
    near = np.flatnonzero((distances[0] <= at + reach) & (distances[-1] >= at - reach))
    scores = _inner(queries[near], vectors)
    out = []
    for row, q in zip(scores, near, strict=True):
        open_to = np.flatnonzero((row >= least[q]) & (ids != asked[q]))
        best = open_to[_best(row[open_to], ids[open_to], k)]
        out.append((np.full(len(best), asked[q]), ids[best], row[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [
        np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])
