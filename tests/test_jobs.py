"""The text jobs from files to files: readers, writers and output guards."""

from __future__ import annotations

import bz2
import glob
import gzip
import os

import pytest

from lineworks.__main__ import main
from lineworks.plans import jobs
from lineworks.sources.text_files import read_text_lines


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def read_parts(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)]


def test_reader_line_endings_bom_hidden_and_codecs(spark, scratch):
    d = os.path.join(scratch, "in")
    write(f"{d}/a.txt", b"a\nb\r\nc\rd\n\nlast")
    write(f"{d}/b.txt", b"\xef\xbb\xbfab\n")
    write(f"{d}/_h", b"hidden\n")
    write(f"{d}/.h", b"hidden\n")
    write(f"{d}/empty.txt", b"")
    write(f"{d}/z.gz", gzip.compress(b"gz1\ngz2\n"))
    write(f"{d}/z.bz2", bz2.compress(b"bz\n"))
    got = sorted(r.line for r in read_text_lines(spark, d).collect())
    assert got == sorted(["a", "b", "c", "d", "", "last", "ab", "gz1", "gz2", "bz"])


def test_same_path_twice_is_read_twice(spark, scratch):
    p = write(os.path.join(scratch, "in", "a.txt"), b"x\ny\n")
    assert read_text_lines(spark, [p, p]).count() == 4


def test_output_containing_input_is_refused(spark, scratch):
    src = write(os.path.join(scratch, "in", "a.txt"), b"to be\n")
    for out in [os.path.join(scratch, "in"), scratch, src]:
        with pytest.raises(ValueError, match="contains input"):
            jobs.word_count_job(spark, [os.path.join(scratch, "in")], out)
    assert os.path.exists(src)


def test_tokens_job_writes_unsummed_pairs(spark, scratch):
    src = write(os.path.join(scratch, "in", "a.txt"), b"to be or\n  not\tto be \n\nTo be,\n")
    out = os.path.join(scratch, "out")
    jobs.emit_tokens_job(spark, [src], out)
    assert sorted(read_parts(out)) == sorted(
        ["to\t1", "be\t1", "or\t1", "not\t1", "to\t1", "be\t1", "To\t1", "be,\t1"])
    jobs.emit_tokens_job(spark, [src], out)  # replaces existing output
    assert len(read_parts(out)) == 8


def test_word_count_named_outputs(spark, scratch):
    src = write(os.path.join(scratch, "in", "a.txt"), b"to be or\n  not\tto be \n\nTo be,\n")
    out = os.path.join(scratch, "out")
    jobs.word_count_job(spark, [src], out, named_outputs=["name111", "name222"])
    want = sorted(["To\t1", "be\t2", "be,\t1", "not\t1", "or\t1", "to\t2"])
    for name in ["part", "name111", "name222"]:
        assert sorted(read_parts(os.path.join(out, f"output={name}"))) == want


def test_line_stats_single_file_and_lazy(spark, scratch):
    src = write(os.path.join(scratch, "in", "a.txt"), "to be or\n  not\tto be \n\nTo 😀\n"
                .encode("utf-8"))
    out = os.path.join(scratch, "out")
    jobs.line_stats_job(spark, [src], out)
    files = data_files(out)
    assert len(files) == 1
    assert read_parts(os.path.dirname(files[0])) == ["count\t4", "length\t25"]  # emoji counts 2
    empty = write(os.path.join(scratch, "in2", "e.txt"), b"")
    out2 = os.path.join(scratch, "out2")
    jobs.line_stats_job(spark, [empty], out2)
    assert data_files(out2) == []
    assert os.path.exists(os.path.join(out2, "_SUCCESS"))


def test_mean_line_length_job_reads_back_totals(spark, scratch):
    src = write(os.path.join(scratch, "in", "a.txt"), b"to be or\n  not\tto be \n\nTo be,\n")
    row = jobs.mean_line_length_job(spark, [src], os.path.join(scratch, "out")).first()
    assert (row["count"], row["length"], row["mean"]) == (4, 26, 6.5)
    empty = write(os.path.join(scratch, "in2", "e.txt"), b"")
    row = jobs.mean_line_length_job(spark, [empty], os.path.join(scratch, "out2")).first()
    assert (row["count"], row["length"], row["mean"]) == (0, 0, None)


def test_sort_jobs_order_across_parts(spark, scratch):
    text = "\n".join(["10", "9", "-3", "+7", "007", "9223372036854775807"] * 50) + "\n"
    src = write(os.path.join(scratch, "in", "n.txt"), text.encode())
    out = os.path.join(scratch, "ints")
    jobs.sort_integers_job(spark, [src], out)
    got = [int(x) for x in read_parts(out)]
    assert got == sorted(got) and len(got) == 300
    out = os.path.join(scratch, "lens")
    jobs.sort_lengths_job(spark, [src], out)
    got = [int(x) for x in read_parts(out)]
    assert got == sorted(got) and len(got) == 300
    bad = write(os.path.join(scratch, "bad", "n.txt"), b"1\n 12\n")
    with pytest.raises(Exception, match="not a 64-bit integer"):
        jobs.sort_integers_job(spark, [bad], out)
    assert data_files(out) == [] and "_SUCCESS" not in os.listdir(out)


def test_dedup_job_key_order(spark, scratch):
    lines = ['{"eventId":"e1","v":2}', '{"eventId":"e1","v":1}', '{"eventId":""}',
             "plain text", '{"eventId": "e2"}', '{"n":{"eventId":"in"},"eventId":"out"}']
    src = write(os.path.join(scratch, "in", "e.txt"), ("\n".join(lines) + "\n").encode())
    out = os.path.join(scratch, "out")
    jobs.dedup_job(spark, [src], out)
    assert read_parts(out) == ['\t{"eventId":""}', 'NOMatch\tplain text',
                               'e1\t{"eventId":"e1","v":1}',
                               'in\t{"n":{"eventId":"in"},"eventId":"out"}']


def test_side_file_and_filter_pad_jobs(spark, scratch):
    src = write(os.path.join(scratch, "in", "r.txt"),
                b"1|a|2015-03-09\n2|b|2015-06-01\n4|d|2015-05-31||\n2015-02\n\n|||\n")
    side = write(os.path.join(scratch, "side", "s.txt"), b"b\na\nb\n")
    out = os.path.join(scratch, "out")
    jobs.side_file_job(spark, [src], out, side)
    assert read_parts(out) == ["a"] * 6 + ["b"] * 12
    out = os.path.join(scratch, "pad")
    jobs.filter_pad_job(spark, [src], out)
    assert read_parts(out) == ["1|a|2015-03-09|\\N", "2015-02|\\N", "4|d|2015-05-31|||\\N"]


def test_split_by_patterns_job(spark, scratch):
    src = write(os.path.join(scratch, "in", "r.txt"), b"1|a|2015-03-09\n2|b|2016-02-01\n")
    out = os.path.join(scratch, "out")
    jobs.split_by_patterns_job(spark, [src], out, ["2015-0[1-5]", "2016-0[1-5]", "1995-0[1-5]"])
    dirs = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "pattern=*")))
    assert len(dirs) == 2
    assert sorted(sum((read_parts(os.path.join(out, d)) for d in dirs), [])) == [
        "1|a|2015-03-09|\\N", "2|b|2016-02-01|\\N"]


def test_command_line(spark, scratch):
    from lineworks.__main__ import main

    src = write(os.path.join(scratch, "in", "a.txt"), b"a b a\n")
    out = os.path.join(scratch, "out")
    assert main(["wordcount", src, out]) == 0
    assert sorted(read_parts(out)) == ["a\t2", "b\t1"]


def test_jobs_over_line_tables(spark, data_root, scratch):
    from lineworks.__main__ import main
    from lineworks.plans import reports

    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "wc")
    assert main(["wordcount", "--table", "prose_lines", base, out]) == 0
    got = sorted(read_parts(out))
    want = sorted(f"{r.word}\t{r.n}" for r in reports.word_counts(spark, base).collect())
    assert got == want


def test_key_value_results_job_splits_rejected(spark, data_root, scratch):
    from lineworks.plans import reports

    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "kv")
    jobs.key_value_results_job(spark, base, out)
    accepted = spark.read.parquet(os.path.join(out, "output=accepted"))
    rejected = spark.read.parquet(os.path.join(out, "output=rejected"))
    assert accepted.count() == reports.read_key_value_results(spark, base).count()
    assert rejected.count() == reports.rejected_key_value_results(spark, base).count()
    assert rejected.where("line IS NULL").count() == 0


def test_sort_number_lines_job_quarantines(spark, data_root, scratch):
    from lineworks.plans import reports

    base = os.path.join(data_root, "odd")
    out, bad = os.path.join(scratch, "sorted"), os.path.join(scratch, "bad")
    jobs.sort_number_lines_job(spark, base, out, bad)
    got = [int(x) for x in read_parts(out)]
    assert got == sorted(got)
    assert len(got) == reports.sort_valid_integer_lines(spark, base).count()
    assert spark.read.parquet(bad).count() == reports.invalid_integer_lines(spark, base).count()


def test_mean_word_length_job(spark, scratch):
    src = write(os.path.join(scratch, "in", "a.txt"), b"to be or\n  not\tto be \n\nTo be,\n")
    out = os.path.join(scratch, "out")
    row = jobs.mean_word_length_job(spark, [src], out).first()
    assert (row["count"], row["length"], row["mean"]) == (8, 18, 2.25)
    assert sorted(read_parts(out)) == ["count\t8", "length\t18"]


def test_padding_to_full_width(spark, scratch):
    src = write(os.path.join(scratch, "in", "r.txt"), b"a|b|c\na||\n\na\n a |\n")
    out = os.path.join(scratch, "out")
    assert main(["padwidth", src, out]) == 0
    assert sorted(read_parts(out)) == sorted(
        ["a|b|c", "a||", r"|\N|\N", r"a|\N|\N", r" a ||\N"])


def test_raw_files_as_text(spark, scratch):
    write(os.path.join(scratch, "in", "a.gz"), gzip.compress(b"one\r") + gzip.compress(b"\ntwo"))
    write(os.path.join(scratch, "in", "b"), b"three\r\r")
    out = os.path.join(scratch, "out")
    assert main(["rawlines", os.path.join(scratch, "in"), out]) == 0
    assert sorted(read_parts(out)) == ["", "one", "three", "two"]


def test_event_table_by_day(spark, data_root, scratch):
    out, rejected = os.path.join(scratch, "out"), os.path.join(scratch, "rejected")
    dataset = os.path.join(data_root, "sf0.001")
    assert main(["eventtable", "--rejected", rejected, dataset, out]) == 0
    table, others = spark.read.parquet(out), spark.read.parquet(rejected)
    assert sorted(table.columns) == ["day", "event_id", "ts", "type", "user", "value"]
    assert any("day=2016-06-" in path for path in data_files(out))
    assert table.count() == table.select("event_id").distinct().count() > 100
    assert others.columns == ["file_id", "byte_offset", "line"] and others.where("line = ''").count() > 0
