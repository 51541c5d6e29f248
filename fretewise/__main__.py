"""Command line: run one job over a folder of feed tables and print or save its result.

    python -m fretewise list
    python -m fretewise star_schema_etl /data/feeds
    python -m fretewise headline_kpis /data/feeds --show 20
    python -m fretewise late_order_list /data/feeds --out /data/reports/late_orders

The session comes from ``fretewise.session.build_session`` unless a cluster
session already exists (``spark-submit``), in which case that one is used.
"""

from __future__ import annotations

import argparse
import inspect

from fretewise.ml import alerts
from fretewise.ml import jobs as ml_jobs
from fretewise.plans import checks, dashboard, etl, exports, incremental, incremental_star, reports, routes
from fretewise.sources import feeds
from fretewise.streaming import jobs as stream_jobs

MODULES = (etl, feeds, checks, reports, dashboard, exports, incremental, incremental_star, routes, ml_jobs, alerts, stream_jobs)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            returns_frame = sig.return_annotation in ("DataFrame", "'DataFrame'")
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and not required and returns_frame \
                    and not name.startswith("read_"):
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fretewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding oms_orders.parquet, tms_deliveries.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    from pyspark.sql import SparkSession

    from fretewise.session import build_session

    spark = SparkSession.getActiveSession() or build_session()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
