"""Run one report from the command line and store its result.

    spark-submit --py-files flockscope.zip flockscope/__main__.py zone_profile s3a://bucket/tables s3a://bucket/out/zone_profile
    python -m flockscope zone_profile /data/tables /data/out/zone_profile --format csv

The session comes from the environment (``spark-submit`` settings or a local
default); the result replaces whatever the output folder held.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from flockscope import queries
from flockscope.session import with_scale_settings


def report_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flockscope", description="Run a flockscope report.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet, or text files for reports on raw lines")
    parser.add_argument("output", help="folder to write the report to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--work", help="folder of an earlier run to continue")
    parser.add_argument("--table", help="catalog table of an earlier run to replace or add to")
    parser.add_argument("--lost-values", help="new folder for counts of values lost while reading raw lines")
    args = parser.parse_args(argv)
    report = getattr(queries, args.report)
    kept = {name: value for name in ("work", "table", "lost_values") if (value := getattr(args, name))}
    if unknown := kept.keys() - inspect.signature(report).parameters.keys():
        parser.error(f"{args.report} takes no --{min(unknown).replace('_', '-')}")

    spark = with_scale_settings(SparkSession.builder.appName(f"flockscope-{args.report}"),
                                args.shuffle_partitions).getOrCreate()
    result = report(spark, args.tables, **kept)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
