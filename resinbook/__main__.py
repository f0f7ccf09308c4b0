"""Command line: run one job on a snapshot folder.

    python -m resinbook JOB SNAPSHOT [--target DIR] [--out DIR] [--show N] [--master URL]

``--target`` lets a change job write its new tables as a published run
folder; ``--out`` writes the job's result as Parquet; otherwise the first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from resinbook import jobs
from resinbook.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m resinbook", description="Run one resinbook job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("snapshot", help="folder holding one <table>.parquet per business table")
    parser.add_argument("--target", help="folder under which a change job publishes its new tables")
    parser.add_argument("--out", help="folder to write the job's result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {"target": args.target} if args.target and "target" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.snapshot, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
