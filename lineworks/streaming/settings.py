"""Settings a streaming query takes at its first start.

A stateful query fixes its number of state partitions (from
``spark.sql.shuffle.partitions``) and its state store provider when it first
starts, and keeps them in its checkpoint; a restart must use the same ones.
Size the partitions for the stream's state and rate, not for the batch jobs
sharing the session.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def stream_start_settings(spark: SparkSession, state_partitions: int | None = None,
                          rocksdb: bool = True) -> Iterator[None]:
    """Start streaming queries inside this block with the given state settings.

    The session's own values are restored on leaving the block; queries
    already started keep theirs.
    """
    wanted = {}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    if rocksdb:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
