"""Plain text files in and out: line readers and the text sinks of the jobs.

Reading uses Spark's text source, which splits at LF, CRLF and CR, decodes
gzip and bzip2 by file extension, skips names starting with ``_`` or ``.``
and drops a leading UTF-8 byte-order mark. Writing produces ``key<TAB>value``
lines with nothing quoted or escaped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TAB = "\t"


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row ``line`` per line of the files, directories or globs given.

    Several paths form one bag of lines; a path given twice is read twice.
    Only the text column is kept, even when a directory name looks like a
    ``key=value`` partition.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("value").alias("line"))


def _resolved(path: str) -> tuple[str, list[str]]:
    """The full form of a path or glob, and the full paths that exist for it."""
    session = SparkSession.active()
    place = session._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(session._jsc.sc().hadoopConfiguration())
    found = system.globStatus(place) or []
    return system.makeQualified(place).toString(), [f.getPath().toString() for f in found]


def check_output_path(output: str, inputs: Sequence[str]) -> None:
    """Refuse an output path equal to, containing, or inside any input path.

    Overwriting such an output would delete the input before it is read, or
    mix the output into the input. The file system resolves both, so paths
    with and without a host, globs and brace patterns are compared by what
    they stand for; an output that an input pattern would match is refused too.
    """
    out = _resolved(output)[0].rstrip("/") + "/"
    for given in inputs:
        full, found = _resolved(given)
        pattern = SparkSession.active()._jvm.org.apache.hadoop.fs.GlobPattern(full)
        for path in [*found, full]:
            path = path.rstrip("/") + "/"
            if path.startswith(out) or out.startswith(path) or pattern.matches(out[:-1]):
                raise ValueError(f"output {output!r} equals or contains input {given!r}")


def key_value_line(key: Column | str, value: Column | str | None = None) -> Column:
    """``key<TAB>value`` text (or the key alone); a NULL field fails the job."""
    cols = [key] if value is None else [key, value]
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    text = [c.cast("string") for c in cols]
    any_null = F.lit(False)
    for c in text:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.raise_error(F.lit("NULL field in a text output row"))
                  ).otherwise(F.concat_ws(TAB, *text))


def write_lines(df: DataFrame, path: str, line: Column | str = "line",
                inputs: Sequence[str] = (), partition_by: str | None = None) -> None:
    """Replace ``path`` with the text lines of ``df``, keeping its partition order."""
    check_output_path(path, inputs)
    cols = [F.col(line).alias("value") if isinstance(line, str) else line.alias("value")]
    if partition_by:
        cols.append(F.col(partition_by))
    writer = df.select(*cols).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_no_lines(spark: SparkSession, path: str, inputs: Sequence[str] = ()) -> None:
    """Replace ``path`` with an output that has no files, not even a mark of success."""
    check_output_path(path, inputs)
    (spark.createDataFrame([], "value string, output string").write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("output").text(path))


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None,
                     inputs: Sequence[str] = (), single_file: bool = False,
                     order_by: str | None = None, lazy: bool = False) -> None:
    """Write ``key<TAB>value`` lines to ``path`` (replacing it).

    ``single_file`` writes one file in ``order_by`` order (sorting inside the
    one partition, after the shuffle, so the order holds). ``lazy`` writes no
    data file when there are no rows: the lines go under a constant
    ``output=part`` partition folder, which a partitioned write creates only
    for rows that exist.
    """
    out = df.select(key_value_line(key, value).alias("line"),
                    *([F.col(order_by).alias("_o")] if order_by else []))
    if lazy:
        out = out.withColumn("output", F.lit("part"))
    if single_file:
        out = out.repartition(1)
    # Sorting by the partition column too means the writer adds no sort of its own.
    sort_cols = (["output"] if lazy else []) + (["_o"] if order_by else [])
    if order_by and not single_file:
        out = out.orderBy(*sort_cols)
    elif sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    write_lines(out, path, "line", inputs, partition_by="output" if lazy else None)


def write_named_outputs(df: DataFrame, path: str, names: Sequence[str], key: str,
                        value: str | None = None, inputs: Sequence[str] = ()) -> None:
    """Copy every row to each named output, one ``output=<name>/`` folder each.

    A single partitioned write, so the rows are computed once however many
    names there are.
    """
    rows = df.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("output"),
                     key_value_line(key, value).alias("line"))
    write_lines(rows, path, "line", inputs, partition_by="output")


def read_key_value_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Stored ``key<TAB>value`` text files as ``key STRING, value BIGINT`` rows.

    Every part file is read; each line splits at its first tab. Lines that
    are not ``key<TAB>integer`` are left out.
    """
    from lineworks.sources.key_values import parse_key_values

    lines = read_text_lines(spark, paths)
    return parse_key_values(lines).where("valid").select("key", "value")
