"""Storing runs: all at once, in two parts, again, and after a restart."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchside.plans import reports
from pitchside.plans.ingest import STORED_SCHEMAS, ingest_runs, stored_counts
from pitchside.plans.replay import Replay
from pitchside.session import scratch_path
from pitchside.sources.documents import list_document_files
from pitchside.sources.inputs import INPUT_TABLES, Inputs
from pitchside.sources.tables import StoredTables, scan_run_partitions, stored_schema

from .conftest import table_dir


def _tables(spark, root):
    return {name: sorted((tuple(r) for r in scan_run_partitions(spark, root, name, schema).collect()), key=repr)
            for name, schema in STORED_SCHEMAS.items()}


def _documents(spark, root):
    return {r.match_path: r.document for r in list_document_files(spark, f"{root}/documents", with_content=True).collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def whole(request, spark):
    """The inputs, and a store that took them in one ingest."""
    inputs, root = Inputs.load(spark, table_dir(request.param)), scratch_path(spark, "whole")
    ingest_runs(inputs, root)
    return inputs, root


def test_stored_rows_are_those_of_the_replay(spark, whole):
    inputs, root = whole
    r, tables = Replay(inputs), _tables(spark, root)
    assert len(tables["seasons"]) == r.seasons_step.count()
    assert len(tables["season_matches"]) == r.matches_step.count()
    assert len(tables["scrape_runs"]) == r.classified.count()
    assert set(_documents(spark, root)) == {x.match_path for x in reports.final_documents(r).collect()}
    assert not [p for p in Path(root, "documents").rglob("*") if ".tmp-" in p.name]


def test_two_parts_store_the_same_as_one(spark, whole):
    inputs, root = whole
    parts = scratch_path(spark, "parts")
    ingest_runs(inputs, parts, before=dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc))
    first = {p: p.stat().st_mtime_ns for p in Path(parts, "raw").rglob("run_id=*/*.parquet") if "HIVE_DEFAULT" not in str(p)}
    later = ingest_runs(inputs, parts)
    assert later.inputs.captures.count() < inputs.captures.count()
    assert later.inputs.response_bodies.join(later.inputs.captures, "capture_id", "left_anti").isEmpty()
    assert _tables(spark, parts) == _tables(spark, root)
    assert _documents(spark, parts) == _documents(spark, root)
    assert stored_counts(spark, parts).exceptAll(stored_counts(spark, root)).isEmpty()
    assert all(p.stat().st_mtime_ns == at for p, at in first.items()), "earlier runs' partitions stay as they are"
    assert ingest_runs(inputs, parts) is None, "nothing is new the second time"


def test_a_restarted_run_leaves_nothing_of_its_first_attempt(spark, whole):
    """The second attempt, made up for the test, has no captures and so stores nothing."""
    inputs, _ = whole
    root = scratch_path(spark, "restart")
    ingest_runs(inputs, root)
    before = _tables(spark, root)
    run = max(before["seasons"], key=lambda row: row[-2])[-1]
    again = inputs.run_requests.where(F.col("run_id") == run).withColumn("attempt", (F.col("attempt") + 5).cast(inputs.run_requests.schema["attempt"].dataType))
    ingest_runs(replace(inputs, run_requests=inputs.run_requests.unionByName(again)), root)
    after = _tables(spark, root)
    for name in ("seasons", "season_matches", "monthly_matches"):
        assert after[name] == [row for row in before[name] if row[-1] != run]
    assert [row for row in after["scrape_runs"] if row[-1] != run] == [row for row in before["scrape_runs"] if row[-1] != run]


def test_sql_reads_every_feed_column(spark, whole):
    _, root = whole
    schema = stored_schema(spark, root, "monthly_matches", STORED_SCHEMAS["monthly_matches"])
    assert len(schema) > len(STORED_SCHEMAS["monthly_matches"])
    names = StoredTables(spark, root, STORED_SCHEMAS).read_sql(
        "SELECT DISTINCT homeTeamName FROM monthly_matches WHERE homeTeamName IS NOT NULL AND season_id <> :none", {"none": "x"})
    assert names.count() > 1


def test_a_second_ingest_reads_new_files_only(spark, whole, tmp_path):
    """Visits come in as new files. Some log entries and bodies arrive a file earlier than their capture."""
    inputs, root = whole
    late = F.col("run_id").isin([r.run_id for r in inputs.run_requests.select("run_id").distinct().orderBy("run_id").collect()[::3]])
    captures = inputs.captures.withColumn("late", late)
    growing = {name: getattr(inputs, name).join(captures.select("capture_id", "late"), "capture_id", "left")
               .withColumn("late", F.coalesce("late", F.lit(False)) & (F.col("capture_id") % 2 == 0)) for name in ("network_log", "response_bodies")}
    store = scratch_path(spark, "files")
    for name in INPUT_TABLES:
        if name not in ("captures", "run_requests", *growing):
            getattr(inputs, name).write.parquet(f"{tmp_path}/{name}.parquet")
    seen = []
    for part in (False, True):
        for name, rows in {"captures": captures, "run_requests": inputs.run_requests.withColumn("late", late), **growing}.items():
            rows.where(F.col("late") == part).drop("late").write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        files = {str(p) for p in tmp_path.glob("network_log.parquet/*.parquet")}
        read = {f.removeprefix("file://") for f in ingest_runs(Inputs.load(spark, str(tmp_path)), store).inputs.network_log.inputFiles()}
        seen.append((files, read & files))
    assert seen[0][1] == seen[0][0] and seen[1][1] == seen[1][0] - seen[0][0]
    ids = lambda at: {name: {row[-1] for row in rows} for name, rows in _tables(spark, at).items()}
    assert ids(store)["scrape_runs"] <= ids(root)["scrape_runs"]
    # Runs are taken in another order than their clocks, so compare what doesn't depend on it: the events of each document.
    assert set(_documents(spark, store)) == set(_documents(spark, root))
