"""Run one goldleaf job from the command line, for spark-submit or a scheduler.

    python -m goldleaf analytics.report_customers --source /data/extracts --out /reports/customers
    python -m goldleaf loads.refresh_warehouse --source /data/extracts --warehouse /warehouse/sales

The job is named as ``<module>.<function>`` inside :mod:`goldleaf.jobs`.  Its
result is written as Parquet to ``--out`` when given, otherwise shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="goldleaf", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. analytics.report_customers")
    parser.add_argument("--source", required=True, help="folder holding the six raw extracts")
    parser.add_argument("--as-of", help="reference date (YYYY-MM-DD) for jobs that take one")
    parser.add_argument("--warehouse", help="warehouse folder for jobs that write tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"goldleaf.jobs.{module_name}"), function_name)
    accepted = inspect.signature(job).parameters
    options = {}
    if args.as_of and "as_of" in accepted:
        options["as_of"] = args.as_of
    if args.warehouse and "warehouse_dir" in accepted:
        options["warehouse_dir"] = args.warehouse

    spark = SparkSession.builder.appName(f"goldleaf {args.job}").getOrCreate()
    result = job(spark, args.source, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
