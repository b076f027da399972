"""Run one published job and store its result, or load a batch into a lasting warehouse.

    spark-submit eventmart/__main__.py order_specific_time /data/events /data/out/order_specific_time
    spark-submit eventmart/__main__.py refresh /data/batches/2024-05-01 /warehouse
    python -m eventmart --list

``refresh`` lands a folder of nested events in the raw zone under the given root,
appends to the dimension and facts there and rebuilds the summaries.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventmart.jobs import campaigns, customers, events, ingest, models, orders, warehouse
from eventmart.plans.warehouse import refresh
from eventmart.session import use_utc

JOB_MODULES = (orders, customers, events, campaigns, ingest, warehouse, models)


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    jobs[name] = fn
    return jobs


def refresh_warehouse(spark: SparkSession, batch: str, root: str) -> None:
    """Load the batch of events at ``batch`` into the warehouse under ``root`` and print its row counts."""
    use_utc(spark)
    refresh(spark, spark.read.parquet(batch), root).show(truncate=False)


def main() -> None:
    parser = argparse.ArgumentParser(prog="eventmart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, or refresh")
    parser.add_argument("source_dir", nargs="?", help="folder holding the input tables as <name>.parquet; for refresh, the batch of events")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet, overwritten); for refresh, the warehouse root")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in [*jobs, "refresh"] or not args.source_dir or not args.output:
        parser.error("give a known job, a source folder and an output folder")
    spark = SparkSession.builder.appName(f"eventmart-{args.job}").getOrCreate()
    if args.job == "refresh":
        refresh_warehouse(spark, args.source_dir, args.output)
        return
    jobs[args.job](spark, args.source_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
