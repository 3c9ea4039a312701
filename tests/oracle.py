"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("input_files", "event_lines", "prose_lines", "record_lines", "number_lines",
          "result_lines", "side_lines", "sorted_number_lines")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want = rows_of(rel.fetchall())
    if list(spark_df.columns) != list(rel.columns):
        return False, f"columns {spark_df.columns} != {rel.columns}"
    if got == want:
        return True, f"{len(got)} rows"
    extra = [r for r in got if r not in set(want)][:3]
    missing = [r for r in want if r not in set(got)][:3]
    return False, f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
