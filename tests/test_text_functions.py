"""Java string rules of the column helpers, on hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lineworks.functions import text as T


def one_col(spark, values, name="line"):
    return spark.createDataFrame([(v,) for v in values], f"{name} STRING")


def column(spark, values, expr):
    df = one_col(spark, values).select(expr.alias("out"))
    return [r.out for r in df.collect()]


def test_utf16_length(spark):
    values = ["to be or", "  not\tto be ", "", "To be,", "é", "中文", "a😀", "ab  ", None]
    assert column(spark, values, T.utf16_length("line")) == [8, 12, 0, 6, 1, 2, 3, 4, None]


def test_tokens_split_only_on_five_separators(spark):
    values = ["  a\tb\fc ", "a\x0bb", "a\xa0b", "a\u3000b", "", "   ", "x\r\ny"]
    assert column(spark, values, T.tokens("line")) == [
        ["a", "b", "c"], ["a\x0bb"], ["a\xa0b"], ["a\u3000b"], [], [], ["x", "y"]]
    assert column(spark, values, T.token_count("line")) == [3, 1, 1, 1, 0, 0, 2]


@pytest.mark.parametrize("line,key", [
    ('{"eventId":"e1","v":2}', "e1"),
    ('{"eventId":""}', ""),
    ("plain text", "NOMatch"),
    ('{"eventId": "e2"}', "NOMatch"),
    ('{"eventId":7}', "NOMatch"),
    ('{"eventId":"NOMatch"}', "NOMatch"),
    ('{"n":{"eventId":"in"},"eventId":"out"}', "in"),
    ('{"eventId":"a\\"b"}', "a\\"),
    ('{"EventId":"x"}', "NOMatch"),
    ('{"eventId":"a\u2028b"}', "NOMatch"),  # U+2028 is a line terminator for '.'
    ('{"eventId":"a b"}', "a b"),
])
def test_extract_key(spark, line, key):
    assert column(spark, [line], T.extract_key("line")) == [key]


@pytest.mark.parametrize("line,field,fields", [
    ("1|a|2015-03-09", "2015-03-09", 3),
    ("4|d|2015-05-31||", "2015-05-31", 3),
    ("2015-02", "2015-02", 1),
    ("", "", 1),
    ("|||", "", 1),
    ("a|b||", "b", 2),
    ("1,2,2015-01-01", "1,2,2015-01-01", 1),
    ("1|x|2015-01-01\t", "2015-01-01\t", 3),
])
def test_last_field_and_field_count(spark, line, field, fields):
    assert column(spark, [line], T.last_field("line")) == [field]
    assert column(spark, [line], T.field_count("line")) == [fields]


def test_filter_pad_records(spark):
    from lineworks.operators.records import filter_pad

    lines = ["1|a|2015-03-09", "2|b|2015-06-01", "3|2015-01-01|x", "4|d|2015-05-31||",
             "5|e|x2015-019", "2015-02", "", "|||"]
    out = [r.line for r in filter_pad(one_col(spark, lines)).collect()]
    assert sorted(out) == sorted(["1|a|2015-03-09|\\N", "4|d|2015-05-31|||\\N",
                                  "5|e|x2015-019|\\N", "2015-02|\\N"])


@pytest.mark.parametrize("line,reason,value", [
    ("10", None, 10), ("-3", None, -3), ("+7", None, 7), ("007", None, 7), ("-0", None, 0),
    ("9223372036854775807", None, 9223372036854775807),
    ("-9223372036854775808", None, -9223372036854775808),
    ("9223372036854775808", "out_of_range", None),
    ("-99999999999999999999", "out_of_range", None),
    ("", "empty", None), (" 12", "not_integer", None), ("12 ", "not_integer", None),
    ("\t7", "not_integer", None), ("1.0", "not_integer", None), ("0x1F", "not_integer", None),
    ("1e3", "not_integer", None), ("--3", "not_integer", None), ("+", "not_integer", None),
    ("١٢", "not_integer", None), ("１２", "not_integer", None), ("1,000", "not_integer", None),
    ("NaN", "not_integer", None),
])
def test_integer_rules(spark, line, reason, value):
    assert column(spark, [line], T.integer_reason("line")) == [reason]
    assert column(spark, [line], T.parse_long_or_null("line")) == [value]


def test_strict_parse_fails_on_bad_line(spark):
    df = one_col(spark, ["1", " 12"]).select(T.parse_long_strict("line").alias("n"))
    with pytest.raises(Exception, match="not a 64-bit integer"):
        df.collect()


@pytest.mark.parametrize("path,hidden", [
    ("hdfs://h:8020/data/raw/events/part-m-0000.log", False),
    ("hdfs://h:8020/data/raw/events/_tmp-part-m-0000.log", True),
    ("hdfs://h:8020/data/raw/events/.part-m-0000.log.crc", True),
    ("hdfs://h:8020/data/_temporary/attempt_0/part-m-0000", True),
    ("hdfs://.h:8020/data/part", False),
    ("/local/dir/_x", True),
    ("relative/x.txt", False),
])
def test_hidden_paths(spark, path, hidden):
    assert column(spark, [path], T.is_hidden_path("line")) == [hidden]


def test_strip_bom_only_at_file_start(spark):
    df = spark.createDataFrame([("\ufeffab", 0), ("\ufeffab", 5), ("ab", 0), ("\ufeff\ufeff", 0)],
                               "line STRING, off BIGINT")
    out = [r.o for r in df.select(T.strip_bom("line", "off").alias("o")).collect()]
    assert out == ["ab", "\ufeffab", "ab", "\ufeff"]


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP'2016-06-15 02:00:00Z' AS ts")
        assert df.select(T.utc_day("ts").alias("d")).first().d.isoformat() == "2016-06-15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sort_order_is_utf8_bytes(spark):
    values = ["😀", "～", "é", "b", "a", "B", "9", "10", ""]
    df = one_col(spark, values).orderBy("line")
    assert [r.line for r in df.collect()] == ["", "10", "9", "B", "a", "b", "é", "～", "😀"]


def test_key_value_parse(spark):
    from lineworks.sources.key_values import parse_key_values

    values = ["count\t4", "length\t26", "a b\t-3", "\t5", "x 1", "k\t", "k\t 1", "k\t1\t2",
              "k\tabc", "k\t99999999999999999999", "COUNT\t+7"]
    rows = parse_key_values(one_col(spark, values)).collect()
    assert [(r.key, r.value) for r in rows] == [
        ("count", 4), ("length", 26), ("a b", -3), ("", 5), (None, None), (None, None),
        (None, None), (None, None), (None, None), (None, None), ("COUNT", 7)]
    assert F is not None
