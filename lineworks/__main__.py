"""Command line: ``python -m lineworks JOB [options] INPUT... OUTPUT``.

Jobs over text files (or, with ``--table NAME``, over that line table of each
input dataset folder): tokens, wordcount, linestats, linemean, wordmean,
sortlengths, sortints, dedup, sidefile, filterpad, splitpatterns, padwidth.
``rawlines`` reads whole files as bytes and writes their lines.

Streaming jobs over a landing folder: ``stream JOB --listing LISTING LANDING
OUTPUT CHECKPOINT`` (see :mod:`lineworks.streaming.jobs`).

Jobs over one dataset folder: kvresults (accepted and rejected stored result
lines), sortnumbers (valid number lines sorted, the rest quarantined with
``--rejected``), eventtable (events by day, the other lines set aside likewise).
The Spark master and settings come from ``spark-submit`` or the environment as
usual.
"""

from __future__ import annotations

import argparse
import sys

from lineworks.plans import jobs
from lineworks.session import build_session


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="lineworks", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted([*jobs.JOBS, *jobs.DATASET_JOBS, "rawlines"]))
    p.add_argument("paths", nargs="+", help="one or more input paths, then the output path")
    p.add_argument("--named-output", action="append", default=[],
                   help="wordcount: extra output names (repeatable)")
    p.add_argument("--side", help="sidefile: the side file shipped to every task")
    p.add_argument("--pattern", action="append", default=[],
                   help="filterpad/splitpatterns/dedup: regex (splitpatterns: repeatable)")
    p.add_argument("--suffix", default=None, help="filterpad/splitpatterns/padwidth: padding suffix")
    p.add_argument("--lenient", action="store_true", help="sortints: skip bad lines")
    p.add_argument("--rejected", help="sortints --lenient, sortnumbers, eventtable: folder for the bad lines")
    p.add_argument("--table", default=None,
                   help="read this line table of each input dataset folder instead of text")
    p.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = p.parse_args(argv)
    if len(args.paths) < 2:
        p.error("give one or more input paths, then the output path")
    return args


def stream_main(argv: list[str]) -> int:
    """``stream JOB --listing LISTING LANDING OUTPUT CHECKPOINT [--continuous]``."""
    from lineworks.streaming.jobs import STREAM_JOBS, run_stream_job
    from lineworks.streaming.lines import BATCH_BYTES

    p = argparse.ArgumentParser(prog="lineworks stream",
                                description="run a streaming job over a landing folder")
    p.add_argument("job", choices=sorted(STREAM_JOBS))
    p.add_argument("landing", help="folder where Parquet line files land")
    p.add_argument("output")
    p.add_argument("checkpoint", help="the job's own checkpoint folder")
    p.add_argument("--listing", required=True, help="Parquet file listing (input_files)")
    p.add_argument("--continuous", action="store_true",
                   help="keep running; by default process what has landed and stop")
    p.add_argument("--interval", default=None,
                   help="with --continuous: time between micro-batches (default 30 seconds)")
    p.add_argument("--max-bytes-per-trigger", type=int, default=BATCH_BYTES,
                   help="how much of the landed files a micro-batch takes (default 256 MB)")
    p.add_argument("--max-files-per-trigger", type=int, default=None,
                   help="take this many files a micro-batch instead, whatever their size")
    p.add_argument("--state-partitions", type=int, default=None,
                   help="state partitions, fixed at the job's first start")
    p.add_argument("--copies-within", default=None,
                   help="remember line positions only this long (e.g. '7 days') to bound state")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(args.master, app_name=f"lineworks-stream-{args.job}")
    query = run_stream_job(spark, args.job, args.landing, args.listing, args.output,
                           args.checkpoint,
                           once=(args.interval or False) if args.continuous else True,
                           max_files_per_trigger=args.max_files_per_trigger,
                           max_bytes_per_trigger=args.max_bytes_per_trigger,
                           state_partitions=args.state_partitions,
                           copies_within=args.copies_within)
    query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "stream":
        return stream_main(argv[1:])
    args = parse_args(argv)
    inputs, output = args.paths[:-1], args.paths[-1]
    spark = build_session(args.master, app_name=f"lineworks-{args.job}")
    if args.job in jobs.DATASET_JOBS:
        if len(inputs) != 1:
            raise SystemExit(f"{args.job} takes one dataset folder, then the output path")
        if args.job == "kvresults":
            jobs.key_value_results_job(spark, inputs[0], output)
        elif args.rejected:
            jobs.DATASET_JOBS[args.job](spark, inputs[0], output, args.rejected)
        else:
            raise SystemExit(f"{args.job} needs --rejected")
        return 0
    if args.job == "rawlines":
        jobs.raw_files_job(spark, inputs, output)
        return 0
    kwargs = {"table": args.table}
    if args.job == "wordcount":
        kwargs["named_outputs"] = args.named_output
    elif args.job == "sidefile":
        if not args.side:
            raise SystemExit("sidefile needs --side")
        kwargs["side"] = args.side
    elif args.job in ("filterpad", "dedup") and args.pattern:
        kwargs["pattern"] = args.pattern[0]
    elif args.job == "splitpatterns":
        kwargs["patterns"] = args.pattern or ["2015-0[1-5]"]
    elif args.job == "sortints":
        kwargs["strict"] = not args.lenient
        kwargs["rejected"] = args.rejected
    if args.suffix is not None and args.job in ("filterpad", "splitpatterns", "padwidth"):
        kwargs["suffix"] = args.suffix
    result = jobs.JOBS[args.job](spark, inputs, output, **kwargs)
    if result is not None:
        for row in result.collect():
            print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
