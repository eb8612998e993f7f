"""Run one job from the command line.

    python -m courtside JOB DATA_FOLDER OUTPUT
    python -m courtside JOB DATA_FOLDER --show 20
    python -m courtside --list
    spark-submit --py-files courtside.zip courtside/__main__.py JOB DATA_FOLDER OUTPUT

JOB is the name of a ``(spark, folder)`` function in ``courtside.plans``.
The result is written as Parquet to OUTPUT (replacing it), or shown.
The session comes from the environment (master, checkpoint directory and
other settings as given to spark-submit or in spark-defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from courtside.plans import analysis, changes, crawl, exports, models, pages, quarantine, report, streams, warehouse

JOB_MODULES = (analysis, changes, crawl, exports, models, pages, quarantine, report, streams, warehouse)


def jobs() -> dict:
    """Every public ``(spark, folder)`` function of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside", description="Run one box-score job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="data folder holding the Parquet tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows instead")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.folder or (args.output is None and args.show is None):
        parser.print_usage(sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"courtside {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
