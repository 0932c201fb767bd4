"""Run one named job from the command line.

    spark-submit --py-files ratecraft.zip ratecraft/__main__.py JOB INPUT_FOLDER [--output PATH] [--show N]
    python -m ratecraft model_comparison /data/ratings-drop --show 10

The job's result is written as parquet to ``--output`` (the path must not
exist yet), or shown on the console.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ratecraft.plans import personal, queries


def jobs() -> dict:
    return {
        name: fn
        for module in (queries, personal)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ratecraft", description="Run a rating-analysis job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding ratings, movie_lines, year_fixes and rating_lines as parquet")
    parser.add_argument("--output", help="write the result as parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ratecraft-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
