"""Stored tables, bound SQL parameters and the document sink."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pitchside.session import scratch_path
from pitchside.sources import documents as docs
from pitchside.sources import tables

SCHEMA = StructType([StructField("capture_id", LongType()), StructField("step", StringType()),
                     StructField("captured_at", TimestampType())])
WHEN = dt.datetime(2025, 1, 2, 3, 4, 5)


def _rows(spark, run_id, ids):
    return spark.createDataFrame([(i, "events", WHEN, run_id) for i in ids],
                                 "capture_id bigint, step string, captured_at timestamp, run_id string")


def _stored(spark, root):
    return sorted(tuple(r) for r in tables.scan_run_partitions(spark, root, "captures", SCHEMA)
                  .select("capture_id", "run_id").collect())


def test_run_ids_stay_text_and_reruns_replace(spark):
    root = scratch_path(spark, "stored")
    tables.write_run_partition(_rows(spark, "007", [1, 2]).unionByName(_rows(spark, "backfill-x", [3])),
                               root, "captures")
    tables.write_run_partition(_rows(spark, "007", [4]), root, "captures")
    assert _stored(spark, root) == [(3, "backfill-x"), (4, "007")]


def test_writing_a_run_twice_equals_once(spark):
    root = scratch_path(spark, "stored")
    for _ in range(2):
        tables.write_run_partition(_rows(spark, "a", [1, 2]), root, "captures")
    assert _stored(spark, root) == [(1, "a"), (2, "a")]


def test_empty_write_creates_nothing(spark):
    root = scratch_path(spark, "stored")
    tables.write_run_partition(_rows(spark, "a", [1]), root, "captures")
    tables.write_run_partition(_rows(spark, "b", [1]).limit(0), root, "captures", run_id="empty-run")
    assert not Path(tables.table_path(root, "captures"), "run_id=empty-run").exists()
    assert _stored(spark, root) == [(1, "a")]


def test_missing_table_reads_empty(spark):
    assert tables.scan_run_partitions(spark, scratch_path(spark, "none"), "captures", SCHEMA).count() == 0


def test_bound_parameters_are_data(spark):
    names = ["l'équipe", "o'neil united", "plain"]
    df = spark.createDataFrame([(n, f"https://x.test/{i}") for i, n in enumerate(names)],
                               "tournament_name string, tournament_url string")
    store = tables.StoredTables(spark, scratch_path(spark, "stored"), {}, extra={"tournaments": df})
    for name in names:
        row = store.fetch_one("SELECT tournament_name FROM tournaments WHERE tournament_name = :n", {"n": name})
        assert row.tournament_name == name
    assert store.fetch_one("SELECT * FROM tournaments WHERE tournament_name = :n", {"n": "x' OR '1'='1"}) is None


def test_documents_are_written_under_their_paths(spark):
    root = scratch_path(spark, "documents")
    rows = [("t/1/202501/10", '{"matchId": 10}'), ("t/1/202502/11", '{"matchId": 11, "name": "O\'Neil"}')]
    docs.write_match_documents(spark.createDataFrame(rows, "match_path string, document string"), root)
    docs.write_match_documents(spark.createDataFrame(rows[:1], "match_path string, document string")
                               .selectExpr("match_path", "'{\"matchId\": 10, \"v\": 2}' AS document"), root)
    files = sorted(str(p.relative_to(root)) for p in Path(root).rglob("*") if p.is_file())
    assert files == ["t/1/202501/10/events.json", "t/1/202502/11/events.json"]
    listed = {r.match_path: r.document for r in docs.list_document_files(spark, root, with_content=True).collect()}
    assert listed == {"t/1/202501/10": '{"matchId": 10, "v": 2}', rows[1][0]: rows[1][1]}
    assert not [f for f in os.listdir(Path(root, "t/1/202501/10")) if ".tmp-" in f]


def test_document_root_may_be_a_file_uri(spark):
    root = scratch_path(spark, "documents")
    rows = spark.createDataFrame([("t/1/202501/12", '{"matchId": 12}')], "match_path string, document string")
    docs.write_match_documents(rows, "file:" + root)
    assert Path(root, "t/1/202501/12/events.json").read_text() == '{"matchId": 12}'
    assert [r.match_path for r in docs.list_document_files(spark, "file:" + root).collect()] == ["t/1/202501/12"]
