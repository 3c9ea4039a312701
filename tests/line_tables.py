"""Small line tables built by tests."""


def lines_df(spark, lines, file_id=1):
    """A line table built in the test: consecutive byte offsets in one file."""
    rows, off = [], 0
    for ln in lines:
        rows.append((file_id, off, ln))
        off += len((ln or "").encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file_id BIGINT, byte_offset BIGINT, line STRING")
