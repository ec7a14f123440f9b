"""Run one job over an input folder and save or show its result.

    spark-submit --py-files cinelake.zip cinelake/cli.py most_voted_movies /data/drop --show 10
    python -m cinelake.cli catalogue_refined_build /data/drop --output /lake/exports/movies

Jobs are the public functions of the plan modules that take ``(spark, input_dir)``,
need no other argument and return a DataFrame.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import adhoc_sql, artist, audits, catalogue, films, landing, people, refresh, trusted_zone

PLAN_MODULES = (artist, trusted_zone, catalogue, audits, landing, adhoc_sql, refresh, people, films)


def available_jobs() -> dict:
    """Job name → function for every plan function runnable with defaults."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            defaults_only = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "input_dir"] and returns_frame and defaults_only:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the job and print or save its result."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description="Run a cinelake job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("input_dir", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet (replaces the folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cinelake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.input_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
