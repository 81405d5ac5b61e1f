"""Every job's physical plans avoid cartesian products, nested-loop joins and Python UDFs."""

from __future__ import annotations

import pytest

import pitchside.operators.history as history
import pitchside.plans.replay as replay
from pitchside import jobs
from pitchside.sources import tables

from .conftest import table_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
# Jobs that write files or run streams; their work is covered by their own tests.
SIDE_EFFECTS = {"scan_run_partitions", "write_run_partition", "sql_over_tables", "write_match_documents",
                "incremental_ingest", "ingest_new_runs", "stream_flatten_network_log", "stream_response_counts",
                "stream_live_page_outcomes"}
JOBS = sorted(name for name, value in vars(jobs).items()
              if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
              and name not in SIDE_EFFECTS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pair_joins_or_python(spark, name, monkeypatch):
    plans = []
    original = replay.materialize

    def recording(df, label="stage"):
        plans.append(_plan(df))
        return original(df, label)

    monkeypatch.setattr(replay, "materialize", recording)
    monkeypatch.setattr(history, "materialize", recording)
    write = tables.write_run_partition
    monkeypatch.setattr(tables, "write_run_partition", lambda df, *a, **b: (plans.append(_plan(df)), write(df, *a, **b)))
    plans.append(_plan(getattr(jobs, name)(spark, table_dir("sf0.001"))))
    for plan in plans:
        for word in FORBIDDEN:
            assert word not in plan, f"{name}: {word}"
