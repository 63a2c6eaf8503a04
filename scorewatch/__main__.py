"""Run one monitoring job: ``python -m scorewatch <job> <tables folder> [--out PATH] [--show N]``.

With ``--out`` the result is written as Parquet; otherwise the first rows are printed.
Under ``spark-submit`` the cluster's master and settings apply.
"""

from __future__ import annotations

import argparse

from scorewatch.jobs import JOBS
from scorewatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scorewatch", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the monitored <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session()
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
