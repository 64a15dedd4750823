"""Run one job from the command line.

    python -m spendlake budget_status_report /data/tables --output /data/out/status
    python -m spendlake dashboard_kpis_by_user /data/tables --show 20

The job is looked up by name among the jobs in :mod:`spendlake.plans` and the
batch and stream forms in :mod:`spendlake.streaming`. Its result is written as
Parquet to ``--output`` and/or printed (``--show``). Jobs that need a caller's
extractor or mapper are run from Python instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from spendlake.plans import (budget_jobs, dashboard_jobs, ledger_jobs, receipt_jobs,
                             spending_jobs, tax_jobs)
from spendlake.streaming import (alerts_stream, budgets_stream, ledger_stream, metrics_stream,
                                 receipts_stream)

MODULES = (budget_jobs, spending_jobs, ledger_jobs, receipt_jobs, tax_jobs, dashboard_jobs,
           alerts_stream, budgets_stream, ledger_stream, metrics_stream, receipts_stream)
CALLER_SUPPLIED = {"extractor", "mapper"}


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m spendlake")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--n", type=int)
    parser.add_argument("--vocabulary")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)

    fn = find_job(args.job)
    params = inspect.signature(fn).parameters
    if CALLER_SUPPLIED & set(params):
        raise SystemExit(f"{args.job} needs a caller-supplied function; run it from Python")
    kwargs = {}
    for option, param in (("as_of", "as_of"), ("n", "n"), ("vocabulary", "vocabulary")):
        value = getattr(args, option)
        if value is not None:
            if param not in params:
                raise SystemExit(f"{args.job} takes no --{option.replace('_', '-')}")
            kwargs[param] = value
    spark = SparkSession.builder.appName(f"spendlake {args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
