"""Stages whose rows or memory must follow the captures, however many runs and matches there are."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitchside.functions.columns import FEED, LIVE
from pitchside.operators import live_pages, pages
from pitchside.operators.history import with_validity
from pitchside.plans import reports
from pitchside.plans.replay import Replay
from pitchside.session import materialize
from pitchside.sources import tables
from pitchside.sources.inputs import Inputs

from .conftest import table_dir


def test_unchanged_versions_are_left_out(spark):
    rows = [(7, None, 1), (7, None, 2), (7, "a", 3), (7, "a", 4), (7, "b", 5), (7, "a", 6), (8, "a", 2)]
    found = with_validity(spark.createDataFrame(rows, "id int, starttime string, run_key int"), ["id"])
    assert sorted(tuple(row) for row in found.orderBy("id", "run_key").collect() if row.id == 7 and row.run_key > 1) == [
        (7, "a", 3, 5), (7, "a", 6, None), (7, "b", 5, 6)]
    assert found.where("starttime is null").select("run_key", "valid_to").collect() == [(1, 3)]


def test_saved_documents_need_no_whole_work_lists(spark):
    r = Replay(Inputs.load(spark, table_dir("sf0.01")))
    documents = reports.saved_documents(r)
    assert "classified" not in vars(r) and "scoped_worklist" not in vars(r)
    columns = ["run_id", "match_path", "capture_id", "url"]
    saved = sorted(r.saved.select(*columns).collect())
    assert saved and saved == sorted(r.classified.where("status = 'saved'").select(*columns).collect())
    assert documents.count() == len({row.match_path for row in saved})


def test_documents_are_stored_whole(spark):
    Inputs.load(spark, table_dir("sf0.01"))
    stored = materialize(spark.range(50).selectExpr("parse_json('{\"matchId\": ' || id || '}') AS doc"))
    file = next(Path(name.removeprefix("file:").replace("///", "/")) for name in stored.inputFiles())
    assert [column.path for column in pq.ParquetFile(file).schema] == ["doc.value", "doc.metadata"]


def test_payload_loses_edge_space_and_one_semicolon(spark):
    texts = ["{a: 1};\r\n    ", " \n{a: 1}", "{a: '; '} ;;\n", ";", "  ", "", "{a: 1};\u2028"]
    rows = spark.createDataFrame([(i, f'x; require.config.params["args"] = {text}') for i, text in enumerate(texts)], "i int, s string")
    found = [row.p for row in rows.orderBy("i").select(live_pages.payload_of(rows.s).alias("p")).collect()]
    assert found == ["{a: 1}", "{a: 1}", "{a: '; '} ;", "", "", "", "{a: 1}"]


def test_search_for_scripts_skips_the_payload(spark):
    assignment = 'require.config.params["args"] = {a: 1};'
    page = f"<html><script>x</script><script>{assignment}</script>"
    others = [f"<!-- <script>{assignment}</script> -->", f"<script>{assignment}</SCRIPT >", f"<script>{assignment}", f"{assignment} {page}",
              f"<!-- {assignment} --> {page}", f"<script a='{assignment}'>1</script>", f"<script>{assignment} '</b>'</script>", "", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([page, *others])], "i int, s string")
    whole = live_pages.payload_of(live_pages.marker_script(rows.s))
    short = live_pages.assigned_payload(live_pages.assigned_text(rows.s))
    found = rows.orderBy("i").select(whole.alias("whole"), F.trim(short).alias("short")).collect()
    assert found[0].short == "{a: 1}" and [row.short for row in found] == [row.whole for row in found]


def test_small_runs_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(60).selectExpr("id", "'run-' || id AS run_id")
    tables.write_run_partition(rows, str(tmp_path), "small")
    files = [file.name for file in (tmp_path / "raw/small").rglob("part-*.parquet")]
    assert len(files) == 60 and len({name.split("-")[1] for name in files}) > 1


def test_live_pages_are_searched_for_their_script_once(spark):
    found = spark.createDataFrame([(1, "live", "u", 1, "r", "<script></script>")],
                                  "capture_id long, kind string, url string, seq long, request_id string, body string")
    plan = pages.parse_pages(found)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("<script") == 1


def test_documents_are_parsed_by_small_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        texts = spark.range(400_000).selectExpr("id % 1000 AS k", "sha2(string(id), 512) AS text").groupBy("k").agg({"text": "collect_list"})
        stored = materialize(texts.selectExpr("k", "to_variant_object(`collect_list(text)`) AS doc"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(stored.inputFiles()) >= 12  # 51 MB, of which half are left when compressed


def test_only_pages_that_become_documents_are_parsed(spark):
    page = '<script>require.config.params["args"] = {matchId: 1};</script>'
    seen = [(1, 1, "a"), (1, 2, "b"), (2, 1, "b")]  # visit, order, page
    bodies = spark.createDataFrame([(visit, url, page) for visit, _, url in seen], "capture_id long, request_id string, body string")
    r = Replay(replace(Inputs.load(spark, table_dir("odd")), response_bodies=bodies))
    r.targets = spark.createDataFrame([(visit, n, "Network.responseReceived", url, url, LIVE) for visit, n, url in seen],
                                      "capture_id long, seq long, method string, request_id string, url string, kind string")
    r.visited_matches = spark.createDataFrame([(1,)], "capture_id long")
    assert [(row.capture_id, row.url) for row in r.visited_documents.collect()] == [(1, "b")]


def test_fixtures_are_taken_out_by_several_tasks(spark):
    r = Replay(Inputs.load(spark, table_dir("odd")))
    feeds = spark.range(15_000).selectExpr("id AS capture_id", "'u' AS url")
    r.month_feeds = feeds.selectExpr("*", "'202401' AS date", "sha1(string(capture_id)) AS season_id").repartition("capture_id")
    r.parsed_pages = feeds.selectExpr("*", f"'{FEED}' AS kind", "array('{\"id\": 1}') AS matches")
    assert len(r.fixtures.inputFiles()) > 4
