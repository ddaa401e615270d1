"""Run one job or report from the command line.

    python -m feedlens feed_reports.daily_keyword_sentiment /data/tables
    python -m feedlens scoring.score_posts_typed /data/tables --output /data/out/typed

The first argument names a function of a module in ``feedlens.plans``
(``module.function``) taking ``(spark, tables_dir)``.  Its rows are shown, or
written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under feedlens.plans, e.g. feed_reports.language_mix_daily")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be module.function")
    function = getattr(importlib.import_module(f"feedlens.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"feedlens {args.job}").getOrCreate()
    result = function(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
