"""Run one job on a folder of input tables and save its result.

    python -m engagekit plans.retention:retention_dashboard_refresh /data/app /out/retention \\
        --param as_of=2022-06-30 --format parquet

The job is named by its module under ``engagekit`` and its function; extra
``--param name=value`` pairs are passed as keyword arguments (numbers are
converted). Spark settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="engagekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under engagekit, e.g. plans.active_users:daily_active_users")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--param", action="append", default=[], help="keyword argument as name=value")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.split(":")
    job = getattr(importlib.import_module(f"engagekit.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"engagekit {func_name}").getOrCreate()
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
