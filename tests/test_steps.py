"""Each step stores what it is there for. Results are compared with loops elsewhere; here it is what lies in the store."""

from __future__ import annotations

from pathlib import Path

import pytest

from pitchside import jobs
from pitchside.plans import reports
from pitchside.plans.ingest import STORED_SCHEMAS
from pitchside.sources.documents import list_document_files
from pitchside.sources.tables import scan_run_partitions

from .conftest import table_dir


@pytest.fixture
def stores(monkeypatch, tmp_path):
    """The folders that jobs write to, by name."""
    made = {}

    def path(spark, name):
        made[name] = f"{tmp_path}/{name}-{len(list(tmp_path.iterdir()))}"
        Path(made[name]).mkdir()
        return made[name]

    monkeypatch.setattr(jobs, "scratch_path", path)
    return made


def _count(spark, store, table):
    return scan_run_partitions(spark, store, table, STORED_SCHEMAS.get(table, jobs.ingest._schema())).count()


def test_steps_store_their_tables_and_rejects(spark, stores):
    root = table_dir("odd")
    rejected = {r.reason: r.n for r in jobs.rejected_rows(spark, root).groupBy("reason").count().withColumnRenamed("count", "n").collect()}
    of_seasons = sum(rejected.get(x, 0) for x in ("no_season_page", "no_dropdown", "bad_option"))
    assert jobs.seasons_step(spark, root).count() == _count(spark, stores["stored"], "seasons") > 0
    assert _count(spark, stores["stored"], "rejects") == of_seasons
    assert jobs.matches_step(spark, root).count() == _count(spark, stores["stored"], "season_matches") > 0
    assert _count(spark, stores["stored"], "monthly_matches") >= _count(spark, stores["stored"], "season_matches")
    assert _count(spark, stores["stored"], "rejects") == sum(rejected.values()) - of_seasons
    saved = {r.match_path for r in jobs.events_step(spark, root).select("match_path").collect()}
    assert {r.match_path for r in list_document_files(spark, f"{stores['stored']}/documents").collect()} == saved
    assert _count(spark, stores["stored"], "scrape_runs") == reports.scrape_runs_audit(jobs._replay(spark, root)).count()


def test_restarts_replace_partitions(spark, stores):
    root = table_dir("sf0.001")
    jobs.restart_run(spark, root)
    replaced = stores["ingest"]
    jobs.run_entry_point(spark, root)
    for table in ("seasons", "season_matches", "scrape_runs"):
        runs = {r.run_id for r in spark.read.parquet(f"{root}/run_requests.parquet").where("attempt > 1").select("run_id").collect()}
        rows = [sorted(map(tuple, scan_run_partitions(spark, store, table, STORED_SCHEMAS[table]).where("run_id is not null").collect()), key=repr)
                for store in (replaced, stores["ingest"])]
        of_restarted = [[r for r in part if r[-1] in runs] for part in rows]
        assert len(of_restarted[0]) == len(of_restarted[1])
