"""Command line: replay and store every run, or write one job's result.

    python -m pitchside ingest --tables DIR --out ROOT
    python -m pitchside run JOB --tables DIR --out PATH

``--tables`` holds the captured-traffic tables as ``<name>.parquet``. On a
cluster, submit with ``spark-submit`` and set ``spark.checkpoint.dir`` to a
shared folder; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pitchside import jobs
from pitchside.plans.ingest import incremental_ingest
from pitchside.session import build_session
from pitchside.sources.inputs import Inputs


def _job_names() -> list[str]:
    return sorted(name for name, value in vars(jobs).items()
                  if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitchside", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    commands = parser.add_subparsers(dest="command", required=True)
    ingest = commands.add_parser("ingest", help="replay every run and store tables and documents")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--out", required=True)
    run = commands.add_parser("run", help="write one job's result as Parquet")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.master:
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.appName("pitchside").getOrCreate()
    if args.command == "ingest":
        incremental_ingest(Inputs.load(spark, args.tables), args.out).show(truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
