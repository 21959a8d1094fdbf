"""Run one job from the command line.

    python -m roadwatch JOB DATA_DIR [--out PATH] [--show N]
    spark-submit roadwatch/__main__.py JOB DATA_DIR --out PATH

JOB is the name of a ``(spark, data_dir)`` job in ``roadwatch.plans`` or
``roadwatch.streaming.jobs`` (``python -m roadwatch --list`` prints them).
With ``--out`` the result is written there as Parquet; otherwise ``--show``
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadwatch.plans import cleaning_jobs, detection_jobs, enforcement_jobs, exploration, reports, site_counts, violation_tables
from roadwatch.sources.sinks import write_table
from roadwatch.streaming import jobs as streaming_jobs

MODULES = (
    cleaning_jobs, violation_tables, site_counts, reports, exploration, enforcement_jobs, detection_jobs, streaming_jobs
)
# Report jobs are listed under the names of the reports they write.
ALIASES = {"pattern_report": reports.run_pattern_report, "hotspot_report": reports.run_hotspot_report}


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    found.update(ALIASES)
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="roadwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = SparkSession.builder.appName(f"roadwatch-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
