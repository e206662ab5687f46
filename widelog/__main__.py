"""Run one job from the command line (locally or under spark-submit).

    python -m widelog batch_uv_report /data/tables --param start=250310000000 \\
        --param stop=250317000000 --out /data/results/uv

Batch jobs come from :mod:`widelog.plans.batch`, stream runs from :mod:`widelog.streaming`.
The result is written as Parquet to ``--out`` (a new folder), or shown when ``--out`` is
absent.  ``--param name=value`` passes job parameters; values take the type of the parameter's
default (whole numbers, ISO times, durations in seconds, comma-separated lists).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from widelog.plans import batch
from widelog.streaming import feed, follow, newcomers, poll


def _jobs() -> dict:
    jobs = {name: getattr(batch, name) for name in dir(batch)
            if not name.startswith("_") and callable(getattr(batch, name))
            and getattr(getattr(batch, name), "__module__", "") == batch.__name__}
    for module in (feed, follow, newcomers, poll):
        for name in dir(module):
            if name.startswith("run_stream_"):
                jobs[name[len("run_"):]] = getattr(module, name)
    return jobs


def _typed(job, params: dict[str, str]) -> dict:
    """Convert text parameters to the type of the job's default (int, datetime, seconds)."""
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items()}
    typed = {}
    for name, text in params.items():
        if name not in defaults:
            raise SystemExit(f"unknown parameter {name!r}; known: {sorted(defaults)[2:]}")
        default = defaults[name]
        if isinstance(default, bool):
            typed[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            typed[name] = int(text)
        elif isinstance(default, datetime):
            typed[name] = datetime.fromisoformat(text)
        elif isinstance(default, timedelta):
            typed[name] = timedelta(seconds=float(text))
        elif isinstance(default, (list, tuple)):
            typed[name] = text.split(",")
        else:
            typed[name] = text
    return typed


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="widelog", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    params = _typed(jobs[args.job], dict(p.split("=", 1) for p in args.param))
    spark = SparkSession.builder.appName(f"widelog-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
