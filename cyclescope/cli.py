"""Run one query from the command line and write its result.

    python -m cyclescope.cli labelled_panel /data/economy --output /out/panel
    spark-submit --py-files cyclescope.zip cyclescope/cli.py labelled_panel /data/economy
    python -m cyclescope.cli --list

The session comes from the environment (spark-submit settings or a local
default); set spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from cyclescope.plans import files, loads, observations, panel, recession, reports, study, tables, web
from cyclescope.streaming import jobs

#: Every public function of these modules that takes a session and an input folder is a query.
MODULES = (observations, tables, panel, recession, study, reports, loads, files, web, jobs)


def find_queries() -> dict[str, Callable]:
    return {
        name: function for module in MODULES for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        and inspect.signature(function).return_annotation == "DataFrame"
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and all(p.default is not p.empty for p in list(inspect.signature(function).parameters.values())[2:])
    }


QUERIES = find_queries()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="folder to write the result to (default: show it)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES or not args.data_dir:
        parser.error("give a known query name and the input folder")
    spark = SparkSession.builder.appName(f"cyclescope {args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
