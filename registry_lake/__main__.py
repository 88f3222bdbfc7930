"""Command-line runner, for ``spark-submit`` or ``python -m registry_lake``.

    python -m registry_lake refresh LANDING_ROOT LAKE_DIR --as-of YYYY-MM-DD --resolver MODULE:NAME
    python -m registry_lake run JOB TABLES_DIR OUTPUT [--period YYYYMM] [--resolver MODULE:NAME]
    python -m registry_lake list

``run`` executes one job over the Parquet tables in TABLES_DIR and writes its result to OUTPUT
as Parquet (replacing it). The session comes from ``SparkSession.builder.getOrCreate()``, so
master, memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` configured.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from registry_lake.plans import (
    access,
    analytics,
    bronze,
    citizens,
    conform,
    gold,
    indicators,
    landing,
    models,
    patterns,
    quality,
    silver,
    steps,
)

JOB_MODULES = (gold, indicators, citizens, access, patterns, analytics, conform, quality, silver, landing, models, bronze, steps)


def _jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if (list(signature.parameters)[:2] == ["spark", "tables_dir"]
                    and signature.return_annotation == "DataFrame"):
                jobs[name] = fn
    return jobs


def load_resolver(name: str):
    """The geocoding resolver ``module:name``; a class is called without arguments."""
    module, _, attribute = name.partition(":")
    found = getattr(importlib.import_module(module), attribute)
    return found() if inspect.isclass(found) else found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="registry_lake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the monthly refresh, archive to silver")
    refresh.add_argument("landing_root")
    refresh.add_argument("lake_dir")
    refresh.add_argument("--as-of", required=True)
    refresh.add_argument("--resolver", required=True, help="geocoding service to call, as module:name")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--period", default=None)
    run.add_argument("--resolver", default=None)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        if "resolver" in inspect.signature(jobs[args.job]).parameters and not args.resolver:
            parser.error(f"{args.job} looks places up: name the service with --resolver module:name")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"registry_lake {args.command}").getOrCreate()
    if args.command == "refresh":
        from registry_lake.plans import medallion

        medallion.refresh(spark, args.landing_root, args.lake_dir, args.as_of,
                          load_resolver(args.resolver)).show(truncate=False)
        return 0
    job = jobs[args.job]
    kwargs = {}
    if args.period is not None and "period" in inspect.signature(job).parameters:
        kwargs["period"] = args.period
    if "resolver" in inspect.signature(job).parameters:
        kwargs["resolver"] = load_resolver(args.resolver)
    job(spark, args.tables_dir, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
