"""Reports over a dataset folder of line tables.

Each function takes a session and the folder holding the Parquet line tables
(``event_lines``, ``prose_lines``, ``record_lines``, ``number_lines``,
``result_lines``, ``side_lines``) and their listing ``input_files``, and
returns a lazy DataFrame. Tables are read the way a text reader would see the
original files (see :mod:`lineworks.sources.tables`).

Plans follow three rules: per-line values that a report needs (length, key,
last field) are computed before the de-duplication shuffle so the text does
not travel when it is not needed; per-file facts (landing time, kind) are
joined after aggregating per file; and every per-key reduction is an
associative aggregate computed partially on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import (EVENT_KEY_PATTERN, NO_MATCH_KEY, RECORD_DATE_PATTERN,
                                      extract_key, field_count, has_key, is_hidden_path, last_field,
                                      parse_long_or_null, token_count, utc_day, utf16_length)
from lineworks.operators import events, integers, keys, lengths, loads, records, words
from lineworks.operators.joins import join_small
from lineworks.operators.replicate import replicate_side
from lineworks.operators.sort import counting_sort, sort_with_positions
from lineworks.sources import key_values
from lineworks.sources.raw_files import raw_file_lines
from lineworks.sources.tables import (LINE_TABLES, attach_file_info, load_visible,
                                      read_input_files, read_lines, read_table)

WORDCOUNT_RESULTS = "/data/out/wordcount/"
WORDMEAN_RESULTS = "/data/out/wordmean/"
NAMED_OUTPUTS = ("part", "name111", "name222")
SPLIT_PATTERNS = ("2015-0[1-5]", "2016-0[1-5]", "1995-0[1-5]")
LANDING_CUTOFF = "2016-06-15 00:00:00"

# Per-line values computed by the reader before copies are removed.
LINE_LENGTH = {"len": utf16_length}
EVENT_KEY = {"key": lambda line: extract_key(line, EVENT_KEY_PATTERN, NO_MATCH_KEY)}


def _prose(spark, base_dir, **kw):
    return load_visible(spark, base_dir, "prose_lines", **kw)


def _events(spark, base_dir, **kw):
    return load_visible(spark, base_dir, "event_lines", **kw)


def _records(spark, base_dir, **kw):
    return load_visible(spark, base_dir, "record_lines", **kw)


def _numbers(spark, base_dir, **kw):
    return load_visible(spark, base_dir, "number_lines", **kw)


def _results_under(spark, base_dir, folder: str):
    """Visible result lines of files whose path contains ``folder``."""
    files = read_input_files(spark, base_dir)
    lines = load_visible(spark, base_dir, "result_lines", input_files=files)
    chosen = files.where(F.col("path").contains(folder)).select("file_id")
    return join_small(lines, chosen, "file_id", "left_semi")


# --- lines -----------------------------------------------------------------

def read_raw_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of whole files, whatever their line ends, compression or byte-order mark."""
    return raw_file_lines(read_table(spark, base_dir, "text_files"))


def scan_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible prose lines, one row per position: ``file_id, byte_offset, line``."""
    return _prose(spark, base_dir)


def line_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-16 length of every visible prose line: ``file_id, byte_offset, len``."""
    return _prose(spark, base_dir, derive=LINE_LENGTH, keep_line=False)


# --- words -----------------------------------------------------------------

def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct token across all visible prose lines."""
    return words.word_counts(_prose(spark, base_dir))


def emit_word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``(word, 1)`` row per token of every visible prose line, not summed."""
    return words.emit_tokens(_prose(spark, base_dir))


def count_words_named_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts copied to the main output and each named output."""
    counts = words.word_counts(_prose(spark, base_dir))
    names = F.array(*[F.lit(n) for n in NAMED_OUTPUTS])
    return counts.select(F.explode(names).alias("output"), "word", "n")


def word_counts_all_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over prose and event lines read together."""
    both = _prose(spark, base_dir).select("line").unionByName(
        _events(spark, base_dir).select("line"))
    return words.word_counts(both)


def word_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each token in each visible prose file."""
    return words.word_counts(_prose(spark, base_dir), by=("file_id",))


def word_counts_per_landing_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each token per UTC day on which its file landed (NULL day if unknown)."""
    files = read_input_files(spark, base_dir)
    days = files.select("file_id", utc_day("modified_at").alias("day"))
    prose = _prose(spark, base_dir, input_files=files)
    return words.word_counts_by_file_group(prose, days, "day")


def mean_word_length_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token occurrences, their total length and the mean token length."""
    return words.token_totals(_prose(spark, base_dir))


def word_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token occurrences per token length (UTF-16 units) over the visible prose lines."""
    return words.word_length_histogram(_prose(spark, base_dir))


def tokens_per_line_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible prose lines per number of tokens (0 for blank lines)."""
    lines = _prose(spark, base_dir, derive={"tokens": token_count}, keep_line=False)
    return lines.groupBy("tokens").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def word_pair_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which prose tokens follow one another more often than chance would have it."""
    return words.pair_associations(_prose(spark, base_dir))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, 1% standard error)."""
    # The sketch ignores repeated tokens, so copies of a line need not be removed.
    return words.approx_distinct_words(_prose(spark, base_dir, dedup=False))


def approx_frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all token occurrences, with their counts."""
    return words.frequent_words(_prose(spark, base_dir), 0.001)


# --- lengths ---------------------------------------------------------------

def line_length_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of visible prose lines and their total length, as two tagged rows."""
    return lengths.line_stats(_prose(spark, base_dir, derive=LINE_LENGTH, keep_line=False))


def mean_line_length_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total length and mean length of the visible prose lines."""
    return lengths.length_totals(_prose(spark, base_dir, derive=LINE_LENGTH, keep_line=False))


def line_stats_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, total length and mean length of each visible event log file."""
    lens = _events(spark, base_dir, derive=LINE_LENGTH, keep_line=False)
    return lengths.with_mean(lengths.stats_by(lens, "file_id"))


def line_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible event log lines per length: the compact form of the length sort."""
    return lengths.length_histogram(_events(spark, base_dir, derive=LINE_LENGTH, keep_line=False))


def approx_line_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate event log line-length quantiles (rank error at most 1e-4)."""
    return lengths.approx_length_quantiles(
        _events(spark, base_dir, derive=LINE_LENGTH, keep_line=False))


def line_totals_per_landing_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and total length of event input per UTC landing day of the file."""
    files = read_input_files(spark, base_dir)
    per_file = lengths.stats_by(_events(spark, base_dir, derive=LINE_LENGTH, keep_line=False,
                                        input_files=files), "file_id")
    dated = attach_file_info(per_file, files.select(
        "file_id", utc_day("modified_at").alias("day")), "day")
    return dated.groupBy("day").agg(F.sum("lines").cast("long").alias("lines"),
                                    F.sum("length").cast("long").alias("length"))


def line_stats_per_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count and total length per kind of input over all line tables."""
    files = read_input_files(spark, base_dir)
    per_file = reduce(DataFrame.unionByName, [
        lengths.stats_by(load_visible(spark, base_dir, t, derive=LINE_LENGTH, keep_line=False,
                                      input_files=files), "file_id")
        for t in LINE_TABLES])
    kinds = attach_file_info(per_file, files, "kind")
    return kinds.groupBy("kind").agg(F.sum("lines").cast("long").alias("lines"),
                                     F.sum("length").cast("long").alias("length"))


def line_stats_per_kind_and_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and total length per input kind and UTC landing day of the files.

    Each feed's daily volume: per-file totals from every line table, then
    one join row per file for its kind and landing day (NULL when unknown).
    """
    files = read_input_files(spark, base_dir)
    per_file = reduce(DataFrame.unionByName, [
        lengths.stats_by(load_visible(spark, base_dir, t, derive=LINE_LENGTH, keep_line=False,
                                      input_files=files), "file_id")
        for t in LINE_TABLES])
    info = files.select("file_id", "kind", utc_day("modified_at").alias("day"))
    tagged = attach_file_info(per_file, info, "kind", "day")
    return tagged.groupBy("kind", "day").agg(F.sum("lines").cast("long").alias("lines"),
                                            F.sum("length").cast("long").alias("length"))


# --- event keys ------------------------------------------------------------

def event_key_of_each_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event key of every visible event log line: ``file_id, byte_offset, key``."""
    return _events(spark, base_dir, derive=EVENT_KEY, keep_line=False)


def event_key_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible event log lines per event key, exposing retries, hot keys and unmatched lines."""
    return keys.key_line_counts(_events(spark, base_dir, derive=EVENT_KEY, keep_line=False))


def distinct_event_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct event keys, the unmatched key counted once."""
    # A distinct count ignores repeated rows, so copies need not be removed first.
    return keys.distinct_key_count(_events(spark, base_dir, derive=EVENT_KEY, keep_line=False,
                                           dedup=False))


def approx_distinct_event_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct event keys (HyperLogLog++)."""
    return keys.approx_distinct_keys(_events(spark, base_dir, derive=EVENT_KEY, keep_line=False,
                                             dedup=False))


def approx_hot_event_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event keys carrying at least 1% of the event log lines, with their line counts."""
    return keys.hot_keys(_events(spark, base_dir, derive=EVENT_KEY, keep_line=False), 0.01)


def unmatched_event_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible event log lines in which no event key is found."""
    lines = _events(spark, base_dir, derive={"hit": lambda ln: has_key(ln, EVENT_KEY_PATTERN)})
    return lines.where(~F.col("hit")).select("file_id", "byte_offset", "line")


def first_line_per_event_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole line per event key; the smallest line, so reruns agree.

    ``min`` ignores repeated rows, so copies are not removed first: one
    shuffle, of partially reduced rows, instead of two.
    """
    return keys.smallest_line_per_key(_events(spark, base_dir, derive=EVENT_KEY, dedup=False))


def smallest_line_per_event_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest line (UTF-8 byte order) of each event key; repeatable and idempotent."""
    return keys.smallest_line_per_key(_events(spark, base_dir, derive=EVENT_KEY, dedup=False))


def first_event_line_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest-arrived line per key (the earliest of a set ignores repeated rows)."""
    files = read_input_files(spark, base_dir)
    keyed = _events(spark, base_dir, derive=EVENT_KEY, input_files=files, dedup=False)
    return keys.first_line_by_arrival(keyed, files)


def load_event_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per event id, from its line that arrived first."""
    files = read_input_files(spark, base_dir)
    lines = _events(spark, base_dir, input_files=files, dedup=False)
    return events.event_table(events.with_event(lines), files)


def join_multiline_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log records such as stack traces, each as one text with all its lines."""
    return events.multiline_records(_events(spark, base_dir, dedup=False))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits: when they began and ended, and how many lines they left."""
    found = {"user": lambda ln: F.when(ln.rlike(events.USER_PATTERN), F.regexp_extract(
                 ln, events.USER_PATTERN, 1)), "moment": events.event_moment}
    return events.user_visits(_events(spark, base_dir, derive=found, keep_line=False))


# --- records ---------------------------------------------------------------

def last_field_of_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last pipe-delimited field of every visible record line."""
    return _records(spark, base_dir, derive={"field": last_field}, keep_line=False)


def record_match_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record file: all visible lines and those whose last field is dated 2015-01 to 2015-05."""
    hit = {"hit": lambda ln: last_field(ln).rlike(RECORD_DATE_PATTERN)}
    lines = _records(spark, base_dir, derive=hit, keep_line=False)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("hit"), F.lit(1))).cast("long").alias("matched"))


def record_field_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible record lines per number of pipe-delimited fields, trailing pipes removed."""
    lines = _records(spark, base_dir, derive={"fields": field_count}, keep_line=False)
    return lines.groupBy("fields").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def filter_pad_dated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records dated 2015-01 to 2015-05 by their last field, padded and sorted."""
    kept = records.filter_pad(_records(spark, base_dir)).select("line")
    return sort_with_positions(spark, kept, "line")


def filter_last_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record lines whose last field contains a match of 2015-0[1-5], unpadded."""
    return records.filter_last_field(_records(spark, base_dir))


def append_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visible record line with the padding suffix appended."""
    return records.pad(_records(spark, base_dir))


def padded_dated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated records padded, unsorted, with their positions: ``file_id, byte_offset, line``."""
    return records.filter_pad(_records(spark, base_dir)).select("file_id", "byte_offset", "line")


def pad_records_to_full_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with missing-column markers up to the width of the widest one."""
    files = read_input_files(spark, base_dir)
    every = _records(spark, base_dir, input_files=files, dedup=False)
    once = _records(spark, base_dir, input_files=files, repeats="keys")
    return records.pad_to_full_width(once, every)


def records_by_pattern_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Padded record lines under each date pattern their last field matches."""
    return records.split_by_patterns(_records(spark, base_dir), SPLIT_PATTERNS)


def side_file_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every side line repeated once per visible record line, in line order."""
    record_lines = _records(spark, base_dir, keep_line=False)
    side = (read_lines(spark, base_dir, "side_lines").where(F.col("line").isNotNull())
            .dropDuplicates(["file_id", "byte_offset"]))
    return replicate_side(spark, record_lines, side)


# --- integers --------------------------------------------------------------

def invalid_integer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible number lines that are not 64-bit integers, with the reason."""
    return integers.invalid_integer_lines(_numbers(spark, base_dir))


def parse_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The value of every valid number line, with its position; other lines are left out."""
    numbers = _numbers(spark, base_dir, derive={"n": parse_long_or_null}, keep_line=False)
    return numbers.where(F.col("n").isNotNull()).select("file_id", "byte_offset", "n")


def record_amounts_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of records and summed amount per status.

    Counts lines whose fourth field is an amount such as ``12.50``.
    """
    field = {"status": lambda ln: F.get(F.split(ln, r"\|", -1), F.lit(2)),
             "amount": lambda ln: F.get(F.split(ln, r"\|", -1), F.lit(3))}
    priced = _records(spark, base_dir, derive=field, keep_line=False).where(
        F.col("amount").rlike(r"\A[0-9]+\.[0-9]{2}\z"))
    return priced.groupBy("status").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum(F.col("amount").cast("decimal(38,2)")).cast("decimal(38,2)").alias("amount"))


def event_lateness_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event lines per whole hour from the time in the line to the landing of its file.

    Helps to choose how long streaming jobs wait for late lines. NULL hours
    stand for lines without a valid time and files without a landing time.
    """
    files = read_input_files(spark, base_dir)
    moment = {"at": lambda ln: F.unix_millis(events.event_moment(ln))}
    times = _events(spark, base_dir, derive=moment, keep_line=False, input_files=files)
    # Lines of one file with the same time are counted first, so few rows meet the listing.
    counted = times.groupBy("file_id", "at").agg(F.count(F.lit(1)).alias("lines"))
    landed = attach_file_info(counted, files.select(
        "file_id", F.unix_millis("modified_at").alias("landed")), "landed")
    hours = F.floor((F.col("landed") - F.col("at")) / F.lit(3_600_000)).cast("long")
    return landed.groupBy(hours.alias("hours")).agg(F.sum("lines").cast("long").alias("lines"))


def validate_sorted_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place where a stored run of sorted integers stops ascending, and its invalid lines."""
    lines = read_table(spark, base_dir, "sorted_number_lines").where(
        F.col("line").isNotNull() & ~is_hidden_path("path"))
    return integers.order_breaks(lines.select("path", "file_id", "byte_offset", "line").distinct())


def sort_valid_integer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid number lines ascending by value with positions; invalid lines left out."""
    return integers.sort_integers(spark, _numbers(spark, base_dir), strict=False)


def sort_integer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict integer sort: fails (as specified) when any line is not an integer."""
    return integers.sort_integers(spark, _numbers(spark, base_dir), strict=True)


# --- sorts and unions ------------------------------------------------------

def sort_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All visible prose lines in UTF-8 byte order, with positions."""
    return sort_with_positions(spark, _prose(spark, base_dir).select("line"), "line")


def sort_line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event log line lengths ascending with positions (a counting sort)."""
    lens = _events(spark, base_dir, derive=LINE_LENGTH, keep_line=False).select("len")
    return counting_sort(spark, lens, "len")


def union_line_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prose lines, then record lines given twice, as one bag of lines."""
    files = read_input_files(spark, base_dir)
    inputs = ["prose_lines", "record_lines", "record_lines"]
    return reduce(DataFrame.unionByName, [
        load_visible(spark, base_dir, t, input_files=files).select("line") for t in inputs])


# --- stored results --------------------------------------------------------

def read_key_value_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ``key<TAB>integer`` result lines as typed rows; malformed lines left out."""
    return key_values.valid_key_values(load_visible(spark, base_dir, "result_lines"))


def rejected_key_value_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored result lines that are not ``key<TAB>integer``."""
    return key_values.rejected_key_values(load_visible(spark, base_dir, "result_lines"))


def sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """64-bit sum of the values of every stored result key, over all result files."""
    kv = key_values.valid_key_values(load_visible(spark, base_dir, "result_lines"))
    return key_values.sum_by_key(kv)


def merge_stored_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total per word over the stored word-count result files."""
    kv = key_values.valid_key_values(_results_under(spark, base_dir, WORDCOUNT_RESULTS))
    return key_values.sum_by_key(kv).select(F.col("key").alias("word"), F.col("total").alias("n"))


def word_count_changes_between_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that are new, gone or counted differently in a stored run than in the one before."""
    files = read_input_files(spark, base_dir)
    run = F.regexp_extract("path", f"{WORDCOUNT_RESULTS}([^/]+)/", 1)
    of_runs = files.select("file_id", run.alias("run")).where("run <> ''")
    kv = key_values.valid_key_values(load_visible(spark, base_dir, "result_lines", input_files=files))
    changes = key_values.changes_between_runs(join_small(kv, of_runs, "file_id"))
    return changes.withColumnRenamed("key", "word")


def mean_from_stored_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean line length from the stored count and length result files."""
    kv = key_values.valid_key_values(_results_under(spark, base_dir, WORDMEAN_RESULTS))
    return key_values.stored_totals_mean(kv)


# --- load validation -------------------------------------------------------

def repeated_line_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line position stored in more than one row of its table, with the copy count."""
    return loads.repeated_positions({t: read_lines(spark, base_dir, t) for t in LINE_TABLES})


def hidden_input_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed files hidden from directory readers, with how many lines they hold."""
    return loads.hidden_files_with_lines(
        read_input_files(spark, base_dir), {t: read_lines(spark, base_dir, t) for t in LINE_TABLES})
