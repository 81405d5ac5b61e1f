"""The command line writes a job's result and stores an ingest."""

from __future__ import annotations

from pathlib import Path

from pitchside import jobs
from pitchside.__main__ import main
from pitchside.session import scratch_path

from .conftest import table_dir


def test_run_writes_the_job_result(spark):
    out = scratch_path(spark, "cli")
    main(["run", "pending_matches", "--tables", table_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == jobs.pending_matches(spark, table_dir("sf0.001")).count()


def test_ingest_stores_tables_and_documents(spark):
    out = scratch_path(spark, "cli")
    main(["ingest", "--tables", table_dir("sf0.001"), "--out", out])
    assert {p.name for p in Path(out, "raw").iterdir()} >= {"seasons", "season_matches", "scrape_runs"}
    assert list(Path(out, "documents").rglob("events.json"))
