"""Command-line interface: ``list`` the built-in jobs, or ``run`` one on an archive."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from signalloom.jobs import JOBS
from signalloom.session import local_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        parser.error(
            f"{args.job} keeps no table of its own; use --output to save its result"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    if args.local:
        spark = local_session(args.local)
    else:
        spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    result_df = job(
        spark, args.archive, **({"target": args.target} if args.target else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="signalloom", description="Run a ready-made job on a signal archive."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list"
    )
    run_parser.add_argument(
        "archive", help="the folder that holds the archive's tables"
    )
    run_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--target",
        help="where the job keeps its store or live table, or a new folder for its export",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to show (default 20)",
    )
    run_parser.add_argument(
        "--local",
        metavar="CORES",
        help="start a session tuned for this machine; omit under spark-submit",
    )
    return parser


if __name__ == "__main__":
    main()
