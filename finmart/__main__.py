"""Run one job: `python -m finmart JOB DATA_DIR [--out PATH] [--master URL] [--show N] [--set NAME=VALUE ...]`.

Without `--out` the first rows are printed; with it the result is written
as Parquet (replacing PATH). `--set` gives a job its own parameters, such as
`store`, `batch_id` or `day`. `python -m finmart --list` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="finmart", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the source tables as {table}.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:40s} {(job.__doc__ or '').strip().splitlines()[0] if job.__doc__ else ''}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and a data folder (see --list)")
    settings = dict(s.partition("=")[::2] for s in args.set)
    unknown = set(settings) - set(list(inspect.signature(JOBS[args.job]).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master, f"finmart-{args.job}")
    result = JOBS[args.job](spark, args.data_dir, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
