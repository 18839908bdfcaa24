"""Command line: run one job over a registry folder and write its result as Parquet.

    python -m neurocohort --list
    spark-submit --py-files neurocohort.zip neurocohort/__main__.py cohort_summary /data/registry /out/cohort
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from neurocohort import jobs
from neurocohort.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "location"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    runnable = available()
    parser = argparse.ArgumentParser(prog="neurocohort", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(runnable))
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet for the eight extracts")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(runnable)))
        return
    if not (args.location and args.output):
        parser.error("job, location and output are required")
    spark = SparkSession.builder.appName(f"neurocohort-{args.job}").getOrCreate()
    runnable[args.job](spark, args.location).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
