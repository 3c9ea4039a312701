"""Column helpers that reproduce the string rules of line-oriented batch jobs.

Every helper takes and returns a ``Column`` built from Spark SQL built-ins, so
it stays inside whole-stage code generation. The rules follow Java string
semantics, which differ from Spark's defaults in a few places:

* lengths are counted in UTF-16 code units, not code points;
* the tokenizer splits on exactly space, tab, LF, CR and form feed;
* regex ``.`` excludes line terminators (Java's default, which Spark uses);
* splitting on a delimiter drops trailing empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the word jobs: space, tab, LF, CR and form feed, nothing
# else (vertical tab, U+00A0 and U+3000 stay inside tokens).
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
# Default key pattern of the deduplication job and the key of lines without it.
EVENT_KEY_PATTERN = '"eventId":"(.*?)"'
NO_MATCH_KEY = "NOMatch"
# Default date filter on the last field of a record, and the padding suffix.
RECORD_DATE_PATTERN = "2015-0[1-5]"
PAD_SUFFIX = "|\\N"
RECORD_DELIMITER = "|"
# A 64-bit integer line: optional sign, then ASCII digits only.
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"
# Characters outside the Basic Multilingual Plane take two UTF-16 units.
SUPPLEMENTARY_PATTERN = "[\\x{10000}-\\x{10FFFF}]"
BYTE_ORDER_MARK = "\ufeff"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(line: Column | str) -> Column:
    """Length in UTF-16 code units, as a 64-bit integer; NULL stays NULL.

    Pure single-byte text skips the regex: its code point count is final.
    """
    line = col_of(line)
    chars = F.length(line)
    wide = F.regexp_count(line, F.lit(SUPPLEMENTARY_PATTERN))
    return (F.when(F.octet_length(line) == chars, chars)
            .otherwise(chars + wide)).cast("long")


def strip_bom(line: Column | str, byte_offset: Column | str) -> Column:
    """Drop one leading U+FEFF from a file's first line (byte offset 0)."""
    line = col_of(line)
    first = (col_of(byte_offset) == 0) & line.startswith(BYTE_ORDER_MARK)
    return F.when(first, F.substring(line, 2, 1 << 30)).otherwise(line)


def tokens(line: Column | str) -> Column:
    """Array of whitespace tokens; a blank line gives an empty array."""
    return F.regexp_extract_all(col_of(line), F.lit(TOKEN_PATTERN), 0)


def token_count(line: Column | str) -> Column:
    """Number of whitespace tokens in a line, as a 64-bit integer."""
    return F.regexp_count(col_of(line), F.lit(TOKEN_PATTERN)).cast("long")


def has_key(line: Column | str, pattern: str = EVENT_KEY_PATTERN) -> Column:
    """Whether the key pattern is found anywhere in the line."""
    return col_of(line).rlike(pattern)


def extract_key(line: Column | str, pattern: str = EVENT_KEY_PATTERN,
                fallback: str = NO_MATCH_KEY) -> Column:
    """First capture of ``pattern`` in the line, or ``fallback`` without a match.

    It is a text search, not JSON parsing: an empty capture is the key ''.
    A NULL line gives NULL.
    """
    line = col_of(line)
    return (F.when(line.isNull(), F.lit(None).cast("string"))
            .when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))
            .otherwise(F.lit(fallback)))


def strip_trailing_delimiters(line: Column | str, delimiter: str = RECORD_DELIMITER) -> Column:
    """Remove every trailing delimiter, as Java's split drops trailing empty fields."""
    escaped = "\\" + delimiter if delimiter in "\\^$.|?*+()[]{}" else delimiter
    return F.regexp_replace(col_of(line), f"(?:{escaped})+\\z", "")


def last_field(line: Column | str, delimiter: str = RECORD_DELIMITER) -> Column:
    """Text after the last delimiter once trailing delimiters are gone.

    A line without the delimiter is its own last field; a line of only
    delimiters gives ''.
    """
    return F.substring_index(strip_trailing_delimiters(line, delimiter), delimiter, -1)


def field_count(line: Column | str, delimiter: str = RECORD_DELIMITER) -> Column:
    """Number of delimited fields after trailing delimiters are removed."""
    stripped = strip_trailing_delimiters(line, delimiter)
    return (F.length(stripped) - F.length(F.replace(stripped, F.lit(delimiter), F.lit("")))
            + 1).cast("long")


def matches(text: Column | str, pattern: str) -> Column:
    """Unanchored regex search."""
    return col_of(text).rlike(pattern)


def append_suffix(line: Column | str, suffix: str = PAD_SUFFIX) -> Column:
    """The line followed by ``suffix``, with no separator added."""
    return F.concat(col_of(line), F.lit(suffix))


def is_integer_text(line: Column | str) -> Column:
    """Sign and ASCII digits only (range not checked)."""
    return col_of(line).rlike(INTEGER_PATTERN)


def parse_long_or_null(line: Column | str) -> Column:
    """The line's 64-bit value, or NULL when it is not a valid integer line."""
    line = col_of(line)
    return F.when(is_integer_text(line), line.try_cast("long"))


def integer_reason(line: Column | str) -> Column:
    """Why a line is not a valid 64-bit integer: NULL for valid lines.

    'empty' for '', 'out_of_range' for sign and digits beyond 64 bits,
    'not_integer' for anything else.
    """
    line = col_of(line)
    return (F.when(line == "", F.lit("empty"))
            .when(~is_integer_text(line), F.lit("not_integer"))
            .when(line.try_cast("long").isNull(), F.lit("out_of_range"))
            .otherwise(F.lit(None).cast("string")))


def parse_long_strict(line: Column | str) -> Column:
    """The line's 64-bit value; evaluating it on an invalid line fails the job."""
    line = col_of(line)
    value = parse_long_or_null(line)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("not a 64-bit integer line: "),
                               F.coalesce(line, F.lit("NULL"))))).cast("long")


def is_hidden_path(path: Column | str) -> Column:
    """True when a segment of the path after the scheme and host starts with '_' or '.'.

    Directory readers skip such files (and everything under such folders).
    """
    without_host = F.regexp_replace(col_of(path), "^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return without_host.rlike("(^|/)[_.]")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
