"""Command line: run one named job over a folder of landed tables.

    python -m tallyflow list
    python -m tallyflow run <job> <tables_folder> [--out <folder>] [--show N] [--master local[8]]

With ``--out`` the result is written as Parquet to a folder that must not exist yet;
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master) if args.master else build_session()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
