"""Run one job over a folder of tables and write its result.

    spark-submit --py-files releval.zip releval/cli.py JOB DATA_DIR OUTPUT [--format parquet]
    spark-submit releval/cli.py --list

The session comes from spark-submit (master, resources, and
``spark.checkpoint.dir``, which jobs that materialize data require).  The
output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from releval.jobs import entities, evaluation, ingest, labeling, logs, responses, sampling, streams

_MODULES = (logs, ingest, streams, sampling, responses, labeling, evaluation, entities)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function ``(spark, data_dir)`` of ``releval.jobs``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def run(spark: SparkSession, job: str, data_dir: str, output: str, fmt: str = "parquet") -> None:
    """Run ``job`` and write its result to ``output`` (failing if it exists)."""
    df = available_jobs()[job](spark, data_dir)
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.save(output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="releval", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in jobs:
        parser.error("give a known JOB, DATA_DIR and OUTPUT (see --list)")
    spark = SparkSession.builder.appName(f"releval-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
