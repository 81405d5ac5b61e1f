"""Shared fixtures: one local Spark session, the test tables, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from pitchside.session import build_session

# Timestamps collected from Spark become naive local times; make local time UTC.
os.environ["TZ"] = "UTC"
time.tzset()

INPUT_TABLES = ("tournaments", "month_overrides", "run_requests", "captures",
                "network_log", "response_bodies", "object_listing")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def table_dir(name: str) -> str:
    """A test-table folder by name: sf0.001, sf0.01, sf0.1 or odd."""
    return str(data_root() / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", 8, checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
                            driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the input tables of ``folder``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected: pd.DataFrame) -> None:
    """Spark DataFrame ``actual`` holds exactly the rows of ``expected`` (as a multiset)."""
    columns = list(expected.columns)
    assert actual.columns == columns, f"columns {actual.columns} != {columns}"
    got = rows_of(actual.toPandas(), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n got  {g}\n want {w}"
