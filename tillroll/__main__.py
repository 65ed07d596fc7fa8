"""Run one job by name over a data folder.

    python -m tillroll customer_spend /data/loyalty --out /data/reports/customer_spend

Without ``--out`` the first rows are printed.  Jobs are looked up by name
in the job modules of :mod:`tillroll.plans`.
"""

from __future__ import annotations

import argparse
import sys

from .plans import analytics, feeds, loyalty, retail, streams
from .session import build_session

JOB_MODULES = (loyalty, retail, feeds, streams, analytics)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and name.islower():
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, orc, json)")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode for --out: errorifexists (default), overwrite, append")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tillroll-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
