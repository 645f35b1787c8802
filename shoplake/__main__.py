"""Command line: run the whole build, one job, or the data tests.

    python -m shoplake build --landing PATH --store PATH [--as-of YYYY-MM-DD]
    python -m shoplake run JOB --landing PATH --out PATH [--as-of YYYY-MM-DD]
    python -m shoplake test --landing PATH [--as-of YYYY-MM-DD]

Without ``--master`` the session comes from ``spark-submit`` (or a local
session when run directly with Python).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake import jobs
from shoplake.session import ensure_checkpoint_dir, local_session
from shoplake.sources.tables import TableStore


def _session(master: str | None) -> SparkSession:
    if master and master.startswith("local"):
        cores = master[len("local["):-1] if master.startswith("local[") else "1"
        return local_session(cores=8 if cores == "*" else int(cores))
    active = SparkSession.getActiveSession()
    spark = active or SparkSession.builder.appName("shoplake").getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _job_kwargs(fn, as_of: date | None) -> dict:
    params = inspect.signature(fn).parameters
    return {"as_of": as_of} if as_of is not None and "as_of" in params else {}


def report(summary: DataFrame) -> int:
    """Print the outcome of every data test; 1 when one failed."""
    rows = summary.collect()
    for r in rows:
        print(f"{'PASS' if r.passed else 'FAIL'} {r.test} {r.model}.{r.column_name}: {r.failures}")
    return 0 if all(r.passed for r in rows) else 1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplake")
    parser.add_argument("--master", default=None, help="e.g. local[8]; default: the submit session")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="publish all tables and reports, run the data tests; exit 1 when one fails")
    build.add_argument("--landing", required=True)
    build.add_argument("--store", required=True)
    build.add_argument("--as-of", type=date.fromisoformat)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--landing", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--as-of", type=date.fromisoformat)
    test = sub.add_parser("test", help="run the data tests; exit 1 when any fails")
    test.add_argument("--landing", required=True)
    test.add_argument("--as-of", type=date.fromisoformat)
    args = parser.parse_args(argv)

    spark = _session(args.master)
    if args.command == "build":
        jobs.build_tables(spark, args.landing, as_of=args.as_of, store_root=args.store).show(200, truncate=False)
        return report(TableStore(spark, args.store).read("tests/quality_summary"))
    if args.command == "run":
        fn = getattr(jobs, args.job, None)
        if fn is None or not callable(fn) or args.job.startswith("_"):
            parser.error(f"unknown job {args.job!r}")
        result = fn(spark, args.landing, **_job_kwargs(fn, args.as_of))
        result.write.mode("errorifexists").parquet(args.out)
        return 0
    return report(jobs.quality_summary(spark, args.landing, as_of=args.as_of))


if __name__ == "__main__":
    sys.exit(main())
