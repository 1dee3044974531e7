"""Command line: run the daily pipeline, one build, or one query.

    python -m martwright daily  --feeds /data/feeds --warehouse /shared/wh [--through 2026-06-30]
    python -m martwright build  --feeds /data/feeds --warehouse /shared/wh [--run-date 2026-07-01]
    python -m martwright query  NAME --feeds /data/feeds [--out /shared/out/NAME]

The session's ``spark.checkpoint.dir`` must name a shared folder; query results
are printed, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from martwright.plans import queries
from martwright.plans.pipeline import DailyPipeline


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="martwright")
    sub = ap.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="land, build and refresh every delivery day not yet done")
    daily.add_argument("--feeds", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--through")
    build = sub.add_parser("build", help="one build from empty over every delivery up to the run date")
    build.add_argument("--feeds", required=True)
    build.add_argument("--warehouse", required=True)
    build.add_argument("--run-date", default="2026-07-01")
    query = sub.add_parser("query", help="run one query over the delivery tables")
    query.add_argument("name")
    query.add_argument("--feeds", required=True)
    query.add_argument("--out")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"martwright-{args.command}").getOrCreate()
    if args.command == "daily":
        p = DailyPipeline(spark, args.feeds, args.warehouse).run(through=args.through)
        p.table_counts().show(50, truncate=False)
    elif args.command == "build":
        p = DailyPipeline(spark, args.feeds, args.warehouse).run_single(dt.date.fromisoformat(args.run_date))
        p.table_counts().show(50, truncate=False)
    else:
        df = getattr(queries, args.name)(spark, args.feeds)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
