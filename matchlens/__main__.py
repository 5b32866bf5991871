"""Run one job over a folder of landed tables and write its result as parquet.

    python -m matchlens plans.requests:team_match_summaries /data/landed /data/out/team

The job is named as module:function below the matchlens package; any
function taking (spark, base_dir) works. The session is the one spark-submit
provides (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from .session import apply_runtime_conf


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m matchlens")
    ap.add_argument("job", help="module:function below matchlens, e.g. plans.requests:team_match_summaries")
    ap.add_argument("base_dir", help="folder holding the landed tables as <name>.parquet")
    ap.add_argument("out", help="output folder for the result (must not exist)")
    args = ap.parse_args(argv)
    module, _, func = args.job.partition(":")
    fn = getattr(importlib.import_module(f"matchlens.{module}"), func)
    spark = SparkSession.builder.appName(f"matchlens {args.job}").getOrCreate()
    apply_runtime_conf(spark)
    fn(spark, args.base_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
