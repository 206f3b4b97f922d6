"""Run one job over a folder of tables from the command line.

    python -m reviewforge --list
    python -m reviewforge top_reviewed_price /data/tables
    python -m reviewforge brand_scorecard /data/tables --out /data/answers/brand_scorecard
    python -m reviewforge brand_ratings /data/tables --explain

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet.  Jobs are the ``*_job(spark, folder)`` functions of the
``reviewforge.plans`` modules.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from reviewforge.session import build_session

MODULES = ["analytics", "approximate", "audit", "cleaning", "combined", "communities", "feeds", "history", "layout", "legacy",
           "models", "normalize", "quality", "recommend", "repair", "review_words", "summaries", "warehouse"]


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(f"reviewforge.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module.__name__:
                jobs[attr[:-len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reviewforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, such as top_reviewed_price")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead")
    parser.add_argument("--master", default=None, help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(master=args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
