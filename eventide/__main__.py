"""Run a job by name: ``python -m eventide <job> <data_dir> [--out <folder>] [--show N]``.

Without ``--out`` the job's result is counted and a few rows shown; with it
the result is written as Parquet to that folder.
"""

from __future__ import annotations

import argparse

from eventide.catalog import JOBS
from eventide.session import builder


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet of the landed topics")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = builder(f"eventide-{args.job}", args.master).getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        print(f"{df.count()} rows")
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
