"""Run one job from the command line.

    python -m tessera JOB TABLES_DIR [--output PATH] [--show N] [--master URL]

Without ``--output`` the first rows are printed; with it the result is written as
Parquet to that path, which must not exist yet. ``python -m tessera --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera import jobs
from tessera.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; jobs: {', '.join(names)}")
    spark = build_session(f"tessera-{args.job}", args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
