"""Command line: list the jobs, or run one over a folder of tables.

    python -m lakeforge list
    python -m lakeforge run sales-by-state-category /lake/raw --show 20
    python -m lakeforge run word-count-raw /lake/raw --output /lake/reports/words --format parquet

The session comes from ``spark-submit`` settings when launched that way;
``--master`` sets one for local runs. Jobs that keep intermediate data need
``spark.checkpoint.dir`` (``--checkpoint-dir``) on a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lakeforge.jobs import JOBS
from lakeforge.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, then list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="python -m lakeforge")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding the tables as <name>.parquet")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints and work data")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    owned = SparkSession.getActiveSession() is None
    spark = build_session(args.master, f"lakeforge {args.job}", conf=conf)
    result = JOBS[args.job](spark, args.root)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
