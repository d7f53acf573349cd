"""Run a keyedflow job from the command line.

    python -m keyedflow list
    python -m keyedflow run balance_movements /data/bank --show 20
    python -m keyedflow run balance_movements /data/bank --out /data/out/movements

``run`` builds the job over the tables in the folder and either shows the
first rows or writes the full result as parquet (replacing earlier output).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from keyedflow.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyedflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the topic logs and tables")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--out", help="write the result as parquet to this folder")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"keyedflow-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
