"""Run a ready-made query over a folder of tables and write its result as Parquet.

    python -m clickflow QUERY INPUT_FOLDER OUTPUT_PATH [--show N]
    python -m clickflow --list

QUERY is a function name from ``clickflow.plans`` (for example
``daily_course_clicks`` or ``click_stats_job``). The output path is replaced.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickflow.plans import access, counters, jobs, text
from clickflow.session import builder

PLAN_MODULES = (access, counters, text, jobs)


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Ready-made queries by name."""
    out = {}
    for module in PLAN_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def run(spark: SparkSession, query: str, folder: str, output: str) -> DataFrame:
    """Run ``query`` over ``folder`` and write the result to ``output`` (replacing it)."""
    queries = available()
    if query not in queries:
        raise SystemExit(f"unknown query {query!r}; try --list")
    result = queries[query](spark, folder)
    result.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("input_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(available().items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if not (args.query and args.input_folder and args.output_path):
        parser.error("QUERY, INPUT_FOLDER and OUTPUT_PATH are required")
    spark = builder(f"clickflow-{args.query}").getOrCreate()
    written = run(spark, args.query, args.input_folder, args.output_path)
    if args.show:
        written.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
