"""Joins with a size-checked small side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is shipped whole to every task. The sides
# joined here are narrow (an id and one or two scalar columns), so this bound
# keeps a broadcast well under a hundred megabytes.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a side
    that turns out to be large.
    """
    return small.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The side is broadcast only after its row count is checked; beyond the
    bound the join is a regular shuffle join, which adaptive execution can
    split for skewed keys.
    """
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
