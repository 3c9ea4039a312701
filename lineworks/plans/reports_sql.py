"""Reference SQL (DuckDB dialect) stating what each report in ``reports`` returns.

Each constant is a standalone query over the line tables and ``input_files``
registered as views under their names. Tests run them on small tables and
compare with the Spark reports. Regexes are RE2 here, so Java's ``.`` (which
excludes every line terminator) is spelled out, and UTF-16 length is the code
point count plus the count of characters beyond U+FFFF.
"""

from __future__ import annotations

# Path segments after scheme and host that hide a file from directory readers.
_HIDDEN = """hidden AS (
  SELECT file_id FROM input_files
  WHERE regexp_matches(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''),
                       '(^|/)[_.]')
)"""


def _visible(table: str, name: str = "vis") -> str:
    return f"""{name} AS (
  SELECT DISTINCT file_id, byte_offset,
         CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279))
              THEN substr(line, 2) ELSE line END AS line
  FROM {table}
  WHERE line IS NOT NULL AND file_id NOT IN (SELECT file_id FROM hidden)
)"""


def _with(*tables: str) -> str:
    parts = [_HIDDEN]
    for t in tables:
        parts.append(_visible(t, t.split("_")[0] if len(tables) > 1 else "vis"))
    return "WITH " + ",\n".join(parts) + "\n"


def _u16(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


_TOKENS = "[^ \\t\\n\\r\\f]+"
_KEY_RE = '"eventId":"([^\\n\\r\\x{85}\\x{2028}\\x{2029}]*?)"'
_KEY = (f"CASE WHEN regexp_matches(line, '{_KEY_RE}') "
        f"THEN regexp_extract(line, '{_KEY_RE}', 1) ELSE 'NOMatch' END")
_LAST = "string_split(rtrim(line, '|'), '|')[-1]"
_INT_OK = "regexp_full_match(line, '[+-]?[0-9]+')"

WORD_COUNTS_SQL = _with("prose_lines") + f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '{_TOKENS}')) AS word FROM vis)
GROUP BY word"""

EMIT_WORD_TOKENS_SQL = _with("prose_lines") + f"""
SELECT unnest(regexp_extract_all(line, '{_TOKENS}')) AS word, 1::BIGINT AS n FROM vis"""

COUNT_WORDS_NAMED_OUTPUTS_SQL = _with("prose_lines") + f"""
SELECT o.output, c.word, c.n
FROM (SELECT word, count(*)::BIGINT AS n
      FROM (SELECT unnest(regexp_extract_all(line, '{_TOKENS}')) AS word FROM vis)
      GROUP BY word) c,
     (VALUES ('part'), ('name111'), ('name222')) o(output)"""

WORD_COUNTS_ALL_INPUTS_SQL = _with("prose_lines", "event_lines") + f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '{_TOKENS}')) AS word
      FROM (SELECT line FROM prose UNION ALL SELECT line FROM event))
GROUP BY word"""

WORD_COUNTS_PER_FILE_SQL = _with("prose_lines") + f"""
SELECT file_id, word, count(*)::BIGINT AS n
FROM (SELECT file_id, unnest(regexp_extract_all(line, '{_TOKENS}')) AS word FROM vis)
GROUP BY file_id, word"""

WORD_COUNTS_PER_LANDING_DAY_SQL = _with("prose_lines") + f"""
SELECT CAST(timezone('UTC', f.modified_at) AS DATE) AS day, t.word, count(*)::BIGINT AS n
FROM (SELECT file_id, unnest(regexp_extract_all(line, '{_TOKENS}')) AS word FROM vis) t
LEFT JOIN input_files f USING (file_id)
GROUP BY 1, 2"""

MEAN_WORD_LENGTH_REPORT_SQL = _with("prose_lines") + f"""
SELECT count(word)::BIGINT AS "count", coalesce(sum({_u16('word')}), 0)::BIGINT AS "length",
       CASE WHEN count(word) = 0 THEN NULL
            ELSE sum({_u16('word')})::DOUBLE / count(word) END AS mean
FROM (SELECT unnest(regexp_extract_all(line, '{_TOKENS}')) AS word FROM vis)"""

WORD_LENGTH_HISTOGRAM_SQL = _with("prose_lines") + f"""
SELECT {_u16('word')}::BIGINT AS len, count(*)::BIGINT AS tokens
FROM (SELECT unnest(regexp_extract_all(line, '{_TOKENS}')) AS word FROM vis)
GROUP BY 1"""

TOKENS_PER_LINE_HISTOGRAM_SQL = _with("prose_lines") + f"""
SELECT len(regexp_extract_all(line, '{_TOKENS}'))::BIGINT AS tokens, count(*)::BIGINT AS lines
FROM vis GROUP BY 1"""

LINE_LENGTH_TOTALS_SQL = _with("prose_lines") + f"""
SELECT * FROM (
  SELECT 'count' AS metric, count(*)::BIGINT AS total FROM vis
  UNION ALL SELECT 'length', sum({_u16('line')})::BIGINT FROM vis)
WHERE (SELECT count(*) FROM vis) > 0"""

MEAN_LINE_LENGTH_REPORT_SQL = _with("prose_lines") + f"""
SELECT count(*)::BIGINT AS "count", coalesce(sum({_u16('line')}), 0)::BIGINT AS "length",
       CASE WHEN count(*) = 0 THEN NULL ELSE sum({_u16('line')})::DOUBLE / count(*) END AS mean
FROM vis"""

LINE_STATS_PER_FILE_SQL = _with("event_lines") + f"""
SELECT file_id, count(*)::BIGINT AS lines, sum({_u16('line')})::BIGINT AS length,
       sum({_u16('line')})::DOUBLE / count(*) AS mean
FROM vis GROUP BY file_id"""

LINE_LENGTH_HISTOGRAM_SQL = _with("event_lines") + f"""
SELECT {_u16('line')}::BIGINT AS len, count(*)::BIGINT AS lines FROM vis GROUP BY 1"""

LINE_TOTALS_PER_LANDING_DAY_SQL = _with("event_lines") + f"""
SELECT CAST(timezone('UTC', f.modified_at) AS DATE) AS day, count(*)::BIGINT AS lines,
       sum({_u16('v.line')})::BIGINT AS length
FROM vis v LEFT JOIN input_files f USING (file_id) GROUP BY 1"""

LINE_STATS_PER_KIND_SQL = _with("event_lines", "prose_lines", "record_lines", "number_lines",
                                "result_lines", "side_lines") + f"""
SELECT f.kind, count(*)::BIGINT AS lines, sum({_u16('a.line')})::BIGINT AS length
FROM (SELECT * FROM event UNION ALL SELECT * FROM prose UNION ALL SELECT * FROM record
      UNION ALL SELECT * FROM number UNION ALL SELECT * FROM result
      UNION ALL SELECT * FROM side) a
LEFT JOIN input_files f USING (file_id) GROUP BY f.kind"""

EVENT_KEY_OF_EACH_LINE_SQL = _with("event_lines") + f"""
SELECT file_id, byte_offset, {_KEY} AS key FROM vis"""

EVENT_KEY_LINE_COUNTS_SQL = _with("event_lines") + f"""
SELECT {_KEY} AS key, count(*)::BIGINT AS lines FROM vis GROUP BY 1"""

DISTINCT_EVENT_KEY_COUNT_SQL = _with("event_lines") + f"""
SELECT count(DISTINCT {_KEY})::BIGINT AS keys FROM vis"""

UNMATCHED_EVENT_LINES_SQL = _with("event_lines") + f"""
SELECT file_id, byte_offset, line FROM vis WHERE NOT regexp_matches(line, '{_KEY_RE}')"""

SMALLEST_LINE_PER_EVENT_ID_SQL = _with("event_lines") + f"""
SELECT {_KEY} AS key, min(line) AS line FROM vis GROUP BY 1"""

FIRST_EVENT_LINE_BY_ARRIVAL_SQL = _with("event_lines") + f"""
SELECT key, arg_min(file_id, o) AS file_id, arg_min(byte_offset, o) AS byte_offset,
       arg_min(line, o) AS line
FROM (SELECT {_KEY} AS key, v.file_id, v.byte_offset, v.line,
             (f.modified_at IS NULL, f.modified_at, v.file_id, v.byte_offset) AS o
      FROM vis v LEFT JOIN input_files f USING (file_id))
GROUP BY key"""

LAST_FIELD_OF_RECORDS_SQL = _with("record_lines") + f"""
SELECT file_id, byte_offset, {_LAST} AS field FROM vis"""

RECORD_MATCH_COUNTS_PER_FILE_SQL = _with("record_lines") + f"""
SELECT file_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_matches({_LAST}, '2015-0[1-5]'))::BIGINT AS matched
FROM vis GROUP BY file_id"""

RECORD_FIELD_COUNT_HISTOGRAM_SQL = _with("record_lines") + """
SELECT (length(rtrim(line, '|')) - length(replace(rtrim(line, '|'), '|', '')) + 1)::BIGINT
         AS fields, count(*)::BIGINT AS lines
FROM vis GROUP BY 1"""

FILTER_PAD_DATED_RECORDS_SQL = _with("record_lines") + f"""
SELECT row_number() OVER (ORDER BY line || '|\\N')::BIGINT AS pos, line || '|\\N' AS line
FROM vis WHERE regexp_matches({_LAST}, '2015-0[1-5]')"""

RECORDS_BY_PATTERN_OUTPUTS_SQL = _with("record_lines") + f"""
SELECT p.pattern, v.line || '|\\N' AS line
FROM vis v, (VALUES ('2015-0[1-5]'), ('2016-0[1-5]'), ('1995-0[1-5]')) p(pattern)
WHERE regexp_matches({_LAST.replace('line', 'v.line')}, p.pattern)"""

SIDE_FILE_PER_LINE_SQL = _with("record_lines") + """
SELECT row_number() OVER (ORDER BY s.line)::BIGINT AS pos, s.line
FROM vis, (SELECT DISTINCT file_id, byte_offset, line FROM side_lines
           WHERE line IS NOT NULL) s"""

INVALID_INTEGER_LINES_SQL = _with("number_lines") + f"""
SELECT file_id, byte_offset, line,
       CASE WHEN line = '' THEN 'empty'
            WHEN NOT {_INT_OK} THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM vis WHERE NOT {_INT_OK} OR TRY_CAST(line AS BIGINT) IS NULL"""

SORT_VALID_INTEGER_LINES_SQL = _with("number_lines") + f"""
SELECT row_number() OVER (ORDER BY n)::BIGINT AS pos, n
FROM (SELECT TRY_CAST(line AS BIGINT) AS n FROM vis WHERE {_INT_OK})
WHERE n IS NOT NULL"""

SORT_TEXT_LINES_SQL = _with("prose_lines") + """
SELECT row_number() OVER (ORDER BY line)::BIGINT AS pos, line FROM vis"""

SORT_LINE_LENGTHS_SQL = _with("event_lines") + f"""
SELECT row_number() OVER (ORDER BY {_u16('line')})::BIGINT AS pos, {_u16('line')}::BIGINT AS len
FROM vis"""

UNION_LINE_INPUTS_SQL = _with("prose_lines", "record_lines") + """
SELECT line FROM prose UNION ALL SELECT line FROM record UNION ALL SELECT line FROM record"""

_KV = """kv AS (
  SELECT v.file_id, v.byte_offset, split_part(v.line, chr(9), 1) AS key,
         TRY_CAST(substr(v.line, strpos(v.line, chr(9)) + 1) AS BIGINT) AS value
  FROM vis v
  WHERE strpos(v.line, chr(9)) > 0
    AND regexp_full_match(substr(v.line, strpos(v.line, chr(9)) + 1), '[+-]?[0-9]+')
)"""

READ_KEY_VALUE_RESULTS_SQL = _with("result_lines") + f""", {_KV}
SELECT file_id, byte_offset, key, value FROM kv WHERE value IS NOT NULL"""

MERGE_STORED_WORD_COUNTS_SQL = _with("result_lines") + f""", {_KV}
SELECT key AS word, sum(value)::BIGINT AS n FROM kv
WHERE value IS NOT NULL AND file_id IN (
  SELECT file_id FROM input_files WHERE contains(path, '/data/out/wordcount/'))
GROUP BY key"""

MEAN_FROM_STORED_TOTALS_SQL = _with("result_lines") + f""", {_KV}
SELECT c::BIGINT AS "count", l::BIGINT AS "length",
       CASE WHEN c = 0 THEN NULL ELSE l::DOUBLE / c END AS mean
FROM (SELECT coalesce(sum(value) FILTER (WHERE key = 'count'), 0) AS c,
             coalesce(sum(value) FILTER (WHERE key = 'length'), 0) AS l
      FROM kv WHERE value IS NOT NULL AND file_id IN (
        SELECT file_id FROM input_files WHERE contains(path, '/data/out/wordmean/')))"""

REPEATED_LINE_LOADS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, file_id, byte_offset, count(*)::BIGINT AS copies
FROM {t} GROUP BY file_id, byte_offset HAVING count(*) > 1"""
    for t in ("event_lines", "prose_lines", "record_lines", "number_lines", "result_lines",
              "side_lines"))

HIDDEN_INPUT_FILES_SQL = "WITH " + _HIDDEN + """
SELECT f.file_id, f.path, f.kind, count(DISTINCT a.byte_offset)::BIGINT AS lines
FROM input_files f
LEFT JOIN (SELECT file_id, byte_offset FROM event_lines WHERE line IS NOT NULL
           UNION ALL SELECT file_id, byte_offset FROM prose_lines WHERE line IS NOT NULL
           UNION ALL SELECT file_id, byte_offset FROM record_lines WHERE line IS NOT NULL
           UNION ALL SELECT file_id, byte_offset FROM number_lines WHERE line IS NOT NULL
           UNION ALL SELECT file_id, byte_offset FROM result_lines WHERE line IS NOT NULL
           UNION ALL SELECT file_id, byte_offset FROM side_lines WHERE line IS NOT NULL) a
  ON a.file_id = f.file_id
WHERE f.file_id IN (SELECT file_id FROM hidden)
GROUP BY f.file_id, f.path, f.kind"""

PADDED_DATED_RECORDS_SQL = _with("record_lines") + f"""
SELECT file_id, byte_offset, line || '|\\N' AS line
FROM vis WHERE regexp_matches({_LAST}, '2015-0[1-5]')"""

REJECTED_KEY_VALUE_RESULTS_SQL = _with("result_lines") + """
SELECT file_id, byte_offset, line FROM vis
WHERE strpos(line, chr(9)) = 0
   OR NOT regexp_full_match(substr(line, strpos(line, chr(9)) + 1), '[+-]?[0-9]+')
   OR TRY_CAST(substr(line, strpos(line, chr(9)) + 1) AS BIGINT) IS NULL"""

SCAN_TEXT_LINES_SQL = _with("prose_lines") + """
SELECT file_id, byte_offset, line FROM vis"""

LINE_LENGTH_SQL = _with("prose_lines") + f"""
SELECT file_id, byte_offset, {_u16('line')}::BIGINT AS len FROM vis"""

FILTER_LAST_FIELD_SQL = _with("record_lines") + f"""
SELECT file_id, byte_offset, line FROM vis WHERE regexp_matches({_LAST}, '2015-0[1-5]')"""

APPEND_SUFFIX_SQL = _with("record_lines") + """
SELECT file_id, byte_offset, line || '|\\N' AS line FROM vis"""

SUM_BY_KEY_SQL = _with("result_lines") + f""", {_KV}
SELECT key, sum(value)::BIGINT AS total FROM kv WHERE value IS NOT NULL GROUP BY key"""

LINE_STATS_PER_KIND_AND_DAY_SQL = _with("event_lines", "prose_lines", "record_lines",
                                        "number_lines", "result_lines", "side_lines") + f"""
SELECT f.kind, CAST(timezone('UTC', f.modified_at) AS DATE) AS day, count(*)::BIGINT AS lines,
       sum({_u16('a.line')})::BIGINT AS length
FROM (SELECT * FROM event UNION ALL SELECT * FROM prose UNION ALL SELECT * FROM record
      UNION ALL SELECT * FROM number UNION ALL SELECT * FROM result
      UNION ALL SELECT * FROM side) a
LEFT JOIN input_files f USING (file_id) GROUP BY 1, 2"""

PARSE_LONG_SQL = _with("number_lines") + f"""
SELECT file_id, byte_offset, TRY_CAST(line AS BIGINT) AS n
FROM vis WHERE {_INT_OK} AND TRY_CAST(line AS BIGINT) IS NOT NULL"""

RECORD_AMOUNTS_BY_STATUS_SQL = _with("record_lines") + """
SELECT string_split(line, '|')[3] AS status, count(*)::BIGINT AS records,
       sum(string_split(line, '|')[4]::DECIMAL(38,2))::DECIMAL(38,2) AS amount
FROM vis WHERE regexp_full_match(coalesce(string_split(line, '|')[4], ''), '[0-9]+[.][0-9]{2}')
GROUP BY 1"""

EVENT_LATENESS_BY_HOUR_SQL = _with("event_lines") + r"""
SELECT floor((epoch_ms(f.modified_at) - epoch_ms(TRY_CAST(nullif(regexp_extract(v.line,
         '"ts":"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z)"', 1), '')
         AS TIMESTAMPTZ))) / 3600000.0)::BIGINT AS hours, count(*)::BIGINT AS lines
FROM vis v LEFT JOIN input_files f USING (file_id) GROUP BY 1"""


VALIDATE_SORTED_OUTPUTS_SQL = f"""
WITH v AS (
  SELECT DISTINCT regexp_replace(path, '/[^/]*$', '') AS run, regexp_extract(path, '[^/]*$') AS name,
         file_id, byte_offset, CASE WHEN {_INT_OK} THEN TRY_CAST(line AS BIGINT) END AS n
  FROM sorted_number_lines
  WHERE line IS NOT NULL AND NOT regexp_matches(regexp_replace(
    path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '(^|/)[_.]')
), compared AS (
  SELECT *, last_value(n IGNORE NULLS) OVER (
    PARTITION BY run ORDER BY name, file_id, byte_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM v
)
SELECT run, file_id, byte_offset, n, CASE WHEN n IS NOT NULL THEN previous END AS previous
FROM compared WHERE n IS NULL OR n < previous"""

PAD_RECORDS_TO_FULL_WIDTH_SQL = _with("record_lines") + """,
w AS (SELECT *, length(line) - length(replace(line, '|', '')) AS bars FROM vis)
SELECT file_id, byte_offset, line || repeat('|\\N', ((SELECT max(bars) FROM w) - bars)::INT) AS line
FROM w"""

JOIN_MULTILINE_LOG_RECORDS_SQL = _with("event_lines") + """,
r AS (SELECT *, sum(CASE WHEN line[1] IN (' ', chr(9)) AND earlier THEN 0 ELSE 1 END) OVER (
        PARTITION BY file_id ORDER BY byte_offset) AS record
      FROM (SELECT *, lag(byte_offset) OVER (PARTITION BY file_id ORDER BY byte_offset)
                      IS NOT NULL AS earlier FROM vis))
SELECT file_id, min(byte_offset) AS byte_offset, count(*)::BIGINT AS lines,
       string_agg(line, chr(10) ORDER BY byte_offset) AS record
FROM r GROUP BY file_id, r.record"""

USER_SESSIONS_SQL = _with("event_lines") + r""",
t AS (SELECT regexp_extract(line, '"user":"([^"]*)"', 1) AS user, TRY_CAST(nullif(regexp_extract(line,
        '"ts":"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z)"', 1), '')
        AS TIMESTAMPTZ) AS seen_at
      FROM vis WHERE regexp_matches(line, '"user":"([^"]*)"')),
g AS (SELECT *, seen_at - lag(seen_at) OVER (
        PARTITION BY "user" ORDER BY seen_at) AS gap FROM t WHERE seen_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (
        PARTITION BY "user" ORDER BY seen_at ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT "user", min(seen_at) AS started, max(seen_at) AS ended, count(*)::BIGINT AS lines
FROM s GROUP BY "user", visit"""

WORD_COUNT_CHANGES_BETWEEN_RUNS_SQL = _with("result_lines") + """,
t AS (SELECT regexp_extract(path, '/data/out/wordcount/([^/]+)/', 1) AS run,
             string_split(line, chr(9))[1] AS word,
             sum(string_split(line, chr(9))[2]::BIGINT)::BIGINT AS n
      FROM vis JOIN input_files USING (file_id)
      WHERE regexp_matches(path, '/data/out/wordcount/[^/]+/')
        AND regexp_full_match(line, '(?s)[^\t]*\t[+-]?[0-9]+')
        AND TRY_CAST(string_split(line, chr(9))[2] AS BIGINT) IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT run, lag(run) OVER (ORDER BY run) AS before FROM (SELECT DISTINCT run FROM t)),
now AS (SELECT t.*, before FROM t JOIN r USING (run) WHERE before IS NOT NULL),
old AS (SELECT r.run, t.word, t.n FROM t JOIN r ON r.before = t.run)
SELECT coalesce(now.run, old.run) AS run, coalesce(now.word, old.word) AS word, now.n AS n,
       old.n AS previous
FROM now FULL JOIN old ON now.run = old.run AND now.word = old.word
WHERE now.n IS DISTINCT FROM old.n"""

WORD_PAIR_ASSOCIATIONS_SQL = _with("prose_lines") + f""",
p AS (SELECT t[i] AS first, t[i + 1] AS second, count(*)::BIGINT AS n
      FROM (SELECT t, unnest(range(1, len(t))) AS i
            FROM (SELECT regexp_extract_all(line, '{_TOKENS}') AS t FROM vis))
      GROUP BY 1, 2)
SELECT first, second, n, n::DOUBLE * (SELECT sum(n) FROM p)::DOUBLE
       / (sum(n) OVER (PARTITION BY first)::DOUBLE * sum(n) OVER (PARTITION BY second)::DOUBLE) AS lift
FROM p"""
