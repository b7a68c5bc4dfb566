"""Run one job over a folder of landed tables.

    python -m usagelens JOB TABLES_DIR [--set NAME=VALUE ...] [--out PATH] [--show N]

JOB is a job name without its `_job` suffix, for example `by_task`,
`token_usage_by_model`, `backfill_transcripts` or `stream_append_events`;
`python -m usagelens --list` prints them all.  With `--out` the result is
written there as Parquet (the folder must not exist yet); otherwise the first
N rows are shown.  `--set` chooses a report's period, grouping, source, user or
limit, for example `token_usage /data --set group_by=model --set period=30d`.  Spark's web UI stays off unless `--ui` is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from usagelens.plans import editor, ingest, reports, streams, tasks, transcripts


def jobs() -> dict:
    """Every job of the plans modules, by name without the `_job` suffix."""
    found = {}
    for module in (reports, transcripts, tasks, editor, ingest, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m usagelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a choice of a report")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:28} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    choices = dict(choice.split("=", 1) for choice in args.set)
    if args.job not in (reports.CHOOSABLE if choices else available) or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    spark = (
        SparkSession.builder.appName(f"usagelens {args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if choices:
        result = reports.chosen_report(spark, args.tables_dir, args.job, choices)
    else:
        result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
