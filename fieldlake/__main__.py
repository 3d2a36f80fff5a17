"""Run one job from the command line.

    python -m fieldlake JOB RAW_FOLDER [--lake PATH] [--out PATH] [--show N]

JOB is a function name in ``fieldlake.plans.jobs`` (for example
``full_refresh`` or ``monthly_sighting_trends``). The result is shown, or
written as Parquet to ``--out``, which must not exist yet. With ``--lake``, jobs read the tables
stored there, and those that store tables replace them. Under spark-submit the session settings
come from the submit command; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from fieldlake.plans import jobs
from fieldlake.session import build_session


def available() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
                  and n != "lake")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldlake", description="Run a fieldlake job.")
    parser.add_argument("job", choices=available())
    parser.add_argument("raw_folder", help="folder holding the raw input tables")
    parser.add_argument("--lake", help="folder of a stored lake")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.raw_folder, **({"out": args.lake} if args.lake else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
