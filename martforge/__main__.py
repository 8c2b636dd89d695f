"""Command line: run the daily refresh or a single job.

    python -m martforge refresh --source DIR --root DIR [--as-of 2023-10-01] [--stop-after STAGE]
    python -m martforge job NAME --source DIR --out DIR
    python -m martforge check --spec SUITE.json --root DIR --layer core
    python -m martforge list

Spark settings come from ``spark-submit`` / ``spark-defaults.conf``; the
recommended ones (``martforge.session.RECOMMENDED_CONF``) are applied on top
when not already set.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from martforge import queries
from martforge.operators.suites import run_suite, suite_from_spec
from martforge.plans.refresh import STAGES, RefreshRun
from martforge.plans.storage import Warehouse
from martforge.session import RECOMMENDED_CONF


def _session() -> SparkSession:
    """The session, with recommended settings filled in where ``spark-submit``
    or the defaults file left them unset (set before the session starts, since
    some are static)."""
    given = SparkConf()
    builder = SparkSession.builder.appName("martforge")
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def job_names() -> list[str]:
    """Every public job in ``martforge.queries`` taking (spark, source_dir)."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the gated daily rebuild")
    refresh.add_argument("--source", required=True, help="folder of <extract>.parquet or <extract>.csv")
    refresh.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="format of the extracts")
    refresh.add_argument("--root", required=True, help="warehouse root on shared storage")
    refresh.add_argument("--as-of", default=dt.date.today().isoformat())
    refresh.add_argument("--run-id", default=None)
    refresh.add_argument("--stop-after", choices=STAGES, default=None)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", choices=job_names())
    job.add_argument("--source", required=True)
    job.add_argument("--out", required=True)
    check = sub.add_parser("check", help="run a suite from a JSON spec on a published layer")
    check.add_argument("--spec", required=True, help="suite as written by suite_to_spec")
    check.add_argument("--root", required=True, help="warehouse root")
    check.add_argument("--layer", required=True, choices=("staging", "core", "marts"))
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = _session()
    if args.command == "refresh":
        run = RefreshRun(
            spark,
            args.source,
            args.root,
            dt.date.fromisoformat(args.as_of),
            run_id=args.run_id,
            stop_after=args.stop_after,
            source_format=args.format,
        )
        results = run.run()
        for r in results:
            print(f"{r.stage:15s} {r.status:8s} {r.row_count:>12d} {r.seconds:8.1f}s {r.error or ''}")
        strict_failed = any(r.status == "failed" and r.stage != "soft_checks" for r in results)
        return 1 if strict_failed else 0
    if args.command == "check":
        with open(args.spec, encoding="utf-8") as fh:
            suite = suite_from_spec(json.load(fh))
        tables = Warehouse(spark, args.root).tables(args.layer)
        rows = run_suite(suite, tables).collect()
        for r in rows:
            print(f"{r.table_name:30s} {r.check_name:20s} {r.column_name:40s} {r.failing_rows} {r.success}")
        failed = sum(not r.success for r in rows)
        return 1 if failed and suite.severity == "strict" else 0
    getattr(queries, args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
