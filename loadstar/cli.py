"""Run one job from the command line.

    python -m loadstar JOB BASE_DIR [--master URL] [--checkpoint-dir DIR]
                       [--show N | --output PATH]
    python -m loadstar load TABLE TARGET --url JDBC_URL --load-date DAY [...]
    python -m loadstar fill DATABASE --url JDBC_URL --cutoff DAY --run-date DAY [...]
    python -m loadstar sales VIEW WORK_DIR --servers HOSTS --group ID --topic NAME [...]

In the first form, JOB is the name of a job in :mod:`loadstar.plans.reports`,
:mod:`loadstar.plans.warehouse` or :mod:`loadstar.streaming.jobs`; BASE_DIR
holds the tables as ``<table>.parquet``. Without ``--output`` the first rows
are shown; with it the whole result is written as Parquet. The others load one
database table into a warehouse table, fill a new warehouse database, and keep
sales totals of the live log topic until stopped.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable
from pathlib import Path

from loadstar.operators import ingest
from loadstar.plans import daily, reports, warehouse
from loadstar.session import build_session
from loadstar.sources import jdbc
from loadstar.streaming import jobs as stream_jobs


def available_jobs() -> dict[str, Callable]:
    """Public functions of the job modules that take ``(spark, base_dir)``."""
    found = {}
    for module in (reports, warehouse, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def _database_parser(command: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=f"python -m loadstar {command}", description=description)
    parser.add_argument("--url", required=True, help="JDBC address of the source database")
    parser.add_argument("--properties", help="JSON file with reader options: user, password, driver")
    parser.add_argument("--quote", default='"', help="the database's quote for column names")
    parser.add_argument("--master", default=None)
    return parser


def _properties(args: argparse.Namespace) -> dict | None:
    return json.loads(Path(args.properties).read_text()) if args.properties else None


def fill(argv: list[str]) -> None:
    """Fill a new warehouse database: a snapshot of each table, then the changes since."""
    parser = _database_parser("fill", fill.__doc__)
    parser.add_argument("database", help="warehouse database to fill")
    parser.add_argument("--cutoff", required=True, help="yyyyMMdd; the snapshot takes rows changed before it")
    parser.add_argument("--run-date", required=True, help="yyyyMMdd; load date of the changes since")
    args = parser.parse_args(argv)
    daily.database_to_warehouse(build_session(args.master), args.url, args.database, args.cutoff, args.run_date,
                                _properties(args), args.quote).show(1000, truncate=False)


def sales(argv: list[str]) -> None:
    """Keep hourly sales totals of the live log topic up to date until stopped."""
    parser = argparse.ArgumentParser(prog="python -m loadstar sales", description=sales.__doc__)
    parser.add_argument("view", help="catalog view that shows the totals, such as reports.hourly_sales")
    parser.add_argument("work_dir", help="shared folder for progress and results; give the same one to resume")
    parser.add_argument("--servers", required=True, help="brokers, such as host1:9092,host2:9092")
    parser.add_argument("--group", required=True, help="consumer group")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--every", default="1 minute", help="time between updates")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    stream_jobs.topic_to_sales_totals(build_session(args.master), args.servers, args.group, args.topic, args.view,
                                      args.work_dir, args.every).awaitTermination()


def load(argv: list[str]) -> None:
    """Load a database table into a warehouse table, whole or by its cursor."""
    parser = _database_parser("load", load.__doc__)
    parser.add_argument("table", help="table of the source database")
    parser.add_argument("target", help="warehouse table, such as ods.ods_order_master")
    parser.add_argument("--load-date", required=True, help="yyyyMMdd; a snapshot takes rows changed before it")
    parser.add_argument("--mode", choices=("incremental", "any-column", "snapshot", "redo"), default="incremental",
                        help="redo first removes this load date and later ones")
    parser.add_argument("--time-cols", nargs="+", default=["modified_time"])
    parser.add_argument("--key", default="id", help="numeric column that splits the scan")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    source = jdbc.scan(spark, args.url, args.table, args.key, properties=_properties(args), quote=args.quote)
    if args.mode == "snapshot":
        n_rows = ingest.snapshot_load(source, args.target, args.load_date, args.time_cols).count()
    elif args.mode == "redo":
        if len(args.time_cols) > 1:
            parser.error("redo takes one time column")
        n_rows = ingest.redo_load(source, args.target, args.load_date, args.time_cols[0]).n_rows
    elif args.mode == "incremental" and len(args.time_cols) == 1:
        n_rows = ingest.incremental_load(source, args.target, args.load_date, args.time_cols[0]).n_rows
    else:
        n_rows = ingest.incremental_load_columns(source, args.target, args.load_date, args.time_cols,
                                                 any_column=args.mode == "any-column").n_rows
    print(f"{args.target}: {n_rows} rows loaded")


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    commands = {"load": load, "fill": fill, "sales": sales}
    if argv and argv[0] in commands:
        commands[argv[0]](argv[1:])
        return
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m loadstar", description="Run one loadstar job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("base_dir")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, used only when spark.checkpoint.dir is unset")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
