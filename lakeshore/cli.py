"""Run one job from the command line.

    python -m lakeshore gold_dau /lake/saas/2026-06-17 --show 20
    python -m lakeshore gold_monthly_churn /lake/saas/2026-06-17 --output /lake/reports/churn
    python -m lakeshore report_dau_recent /lake/saas/2026-06-17 --param as_of="2026-06-30 00:00:00"

Under spark-submit the cluster's session settings apply; jobs write their own tables
under the session's warehouse (see lakeshore.session.warehouse_root).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeshore.plans import (analytics, cdc, discovery, erasure, incremental, models, pipelines,
                             quality, restatements, resync)
from lakeshore.sources.lake import write_table
from lakeshore.streaming import jobs as streaming, refresh

JOB_MODULES = (models, cdc, discovery, quality, analytics, pipelines, incremental, erasure, resync,
               restatements, streaming, refresh)


def available_jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes (spark, source_dir, ...) and
    returns a DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if (list(signature.parameters)[:2] == ["spark", "source_dir"]
                    and signature.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="lakeshore", description="Run one lakeshore job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding the source tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword parameter of the job (repeatable; numbers stay text unless the job converts)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing "
                                         "(a new path: an existing one is never replaced)")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        annotation = inspect.signature(jobs[args.job]).parameters[key].annotation
        params[key] = int(value) if annotation in ("int", int) else value
    spark = SparkSession.builder.appName(f"lakeshore-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir, **params)
    if args.output:
        write_table(result, args.output, mode="errorifexists")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
