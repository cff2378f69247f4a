"""Command line: run one job, or the full refresh, and write the result.

    spark-submit orderflow/cli.py job gold_daily_revenue <table folder> <output path>
    spark-submit orderflow/cli.py stream <topic message table> <root> [--every 10]
    spark-submit orderflow/cli.py update <landing root> <root>
    spark-submit orderflow/cli.py refresh <landing root> <store root> [--mode corrected] [--as-of 2026-07-01]

The session comes from spark-submit (master, memory, spark.checkpoint.dir, warehouse).
Results are written as Parquet, replacing what is at the output path.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _jobs():
    from orderflow.jobs import batch, streams

    found = {}
    for module in (batch, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    found.pop("run_folder", None)
    return found


def _stream(spark: SparkSession, messages: str, root: str, every: int | None) -> int:
    from orderflow.sources.schemas import TOPIC_MESSAGE
    from orderflow.streaming.bronze import messages_to_bronze
    from orderflow.streaming.landing import stream_table

    folder, _, name = messages.rstrip("/").rpartition("/")
    if messages_to_bronze(spark, stream_table(spark, folder or ".", name, TOPIC_MESSAGE), root, every):
        spark.streams.awaitAnyTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderflow")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job over a folder of raw tables")
    job.add_argument("name")
    job.add_argument("tables")
    job.add_argument("output")
    refresh = sub.add_parser("refresh", help="build every layer from landed JSON files")
    refresh.add_argument("landing_root")
    refresh.add_argument("store_root")
    refresh.add_argument("--mode", choices=["compat", "corrected"], default="compat")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="date that tenure is counted to; today by default")
    stream = sub.add_parser("stream", help="land topic messages and load them into bronze tables")
    stream.add_argument("messages", help="Parquet table of topic messages, a folder that grows or a file")
    stream.add_argument("root")
    stream.add_argument("--every", type=int, metavar="SECONDS", help="keep running and look for new messages this often")
    update = sub.add_parser("update", help="bring bronze, silver and gold up to date from newly landed files")
    update.add_argument("landing_root")
    update.add_argument("root")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0
    spark = SparkSession.builder.appName(f"orderflow-{args.command}").getOrCreate()
    if args.command == "job":
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name}")
        jobs[args.name](spark, args.tables).write.mode("overwrite").parquet(args.output)
        return 0
    if args.command == "stream":
        return _stream(spark, args.messages, args.root, args.every)
    from orderflow.plans.refresh import DataCheckError, refresh_all
    from orderflow.sources.tables import TableStore

    try:
        if args.command == "update":
            from orderflow.streaming.incremental import refresh_new_files

            refresh_new_files(spark, args.landing_root, args.root)
            return 0
        refresh_all(spark, args.landing_root, TableStore(spark, args.store_root), as_of=args.as_of, mode=args.mode)
    except DataCheckError as exc:
        print(exc, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
