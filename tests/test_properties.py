"""Property tests: the Spark operators against plain-Python versions of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lineworks.operators import keys, words
from lineworks.functions.text import utf16_length

ALPHABET = st.sampled_from(list("ab AB\t\n\r\x0b\x0c\xa0\u3000é😀|,.") + ["\ufeff"])
LINES = st.lists(st.text(ALPHABET, max_size=12), max_size=12)
SEPARATORS = " \t\n\r\f"


def py_tokens(line):
    return [t for t in re.split("[ \t\n\r\f]+", line) if t]


def df_of(spark, lines):
    return spark.createDataFrame([(ln,) for ln in lines], "line STRING")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_word_counts_match_python(spark, lines):
    got = {r.word: r.n for r in words.word_counts(df_of(spark, lines)).collect()}
    want = {}
    for ln in lines:
        for t in py_tokens(ln):
            want[t] = want.get(t, 0) + 1
    assert got == want
    assert sum(got.values()) == sum(len(py_tokens(ln)) for ln in lines)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_lengths_are_utf16_units(spark, lines):
    got = [r.n for r in df_of(spark, lines).select(utf16_length("line").alias("n")).collect()]
    assert got == [len(ln.encode("utf-16-le")) // 2 for ln in lines]
    totals = words.token_totals(df_of(spark, lines)).first()
    toks = [t for ln in lines for t in py_tokens(ln)]
    assert totals["count"] == len(toks)
    assert totals["length"] == sum(len(t.encode("utf-16-le")) // 2 for t in toks)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.sampled_from(['{"eventId":"a"}x', '{"eventId":"a"}', '{"eventId":"b"}',
                                       "none", "", '{"eventId":""}']), max_size=15))
def test_smallest_line_dedup_is_idempotent(spark, lines):
    once = keys.smallest_line_per_key(keys.with_key(df_of(spark, lines)))
    first = sorted(tuple(r) for r in once.collect())
    twice = keys.smallest_line_per_key(keys.with_key(once.select("line")))
    assert sorted(tuple(r) for r in twice.collect()) == first
    assert len(first) == len({k for k, _ in first})


RECORD_PARTS = st.sampled_from(list("|a1-05,\t2") + ["2015-03", "x2015-019", "\\N"])
RECORDS = st.lists(st.lists(RECORD_PARTS, max_size=10).map("".join), min_size=1, max_size=10)


def py_last_field(line):
    parts = line.split("|")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts[-1]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=RECORDS)
def test_record_fields_match_python(spark, lines):
    from lineworks.functions.text import field_count, last_field

    rows = df_of(spark, lines).select(last_field("line").alias("f"),
                                      field_count("line").alias("c")).collect()
    assert [r.f for r in rows] == [py_last_field(ln) for ln in lines]
    assert [r.c for r in rows] == [len(ln.rstrip("|").split("|")) for ln in lines]
    kept = {r.line for r in __import__("lineworks.operators.records", fromlist=["x"])
            .filter_last_field(df_of(spark, lines)).collect()}
    assert kept == {ln for ln in lines if re.search("2015-0[1-5]", py_last_field(ln))}


INT_PARTS = st.sampled_from(list("0123456789+- .x") + ["\u0663", "\uff19", "9223372036854775808"])


def py_reason(line):
    if line == "":
        return "empty"
    if not re.fullmatch(r"[+-]?[0-9]+", line):
        return "not_integer"
    return None if -2**63 <= int(line) < 2**63 else "out_of_range"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(INT_PARTS, max_size=12).map("".join), min_size=1, max_size=12))
def test_integer_rules_match_python(spark, lines):
    from lineworks.functions.text import integer_reason, parse_long_or_null

    rows = df_of(spark, lines).select(integer_reason("line").alias("r"),
                                      parse_long_or_null("line").alias("v")).collect()
    assert [r.r for r in rows] == [py_reason(ln) for ln in lines]
    assert [r.v for r in rows] == [int(ln) if py_reason(ln) is None else None for ln in lines]


KEY_PARTS = st.sampled_from(['"eventId":"', '"', "a", "\\", " ", ":", "eventId", "\u2028", "\r"])


def py_key(line):
    # Java's "." excludes LF, CR, U+0085, U+2028 and U+2029.
    m = re.search(r'"eventId":"([^\n\r\u0085\u2028\u2029]*?)"', line)
    return m.group(1) if m else "NOMatch"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(KEY_PARTS, max_size=8).map("".join), min_size=1, max_size=12))
def test_event_keys_match_python(spark, lines):
    from lineworks.functions.text import extract_key

    rows = df_of(spark, lines).select(extract_key("line").alias("k")).collect()
    assert [r.k for r in rows] == [py_key(ln) for ln in lines]
