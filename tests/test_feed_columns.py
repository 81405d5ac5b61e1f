"""Feed keys, dropdown ids and log messages that are easy to lose. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchside.operators import fixture_feeds as ff
from pitchside.operators.responses import target_responses
from pitchside.operators.season_pages import dropdown_options


def test_keys_keep_their_values_whatever_their_case(spark):
    elements = ['{"id": 1, "homeScore": 2, "date": "x", "pos": 7, "run_id": "r"}', '{"id": 2, "HomeScore": 3, "Date": "y", "ID": 9}']
    fixtures = spark.createDataFrame([(1, "202501", i, "s", i + 1, e) for i, e in enumerate(elements)],
                                     "capture_id long, date string, pos int, season_id string, id long, fixture string")
    columns = ff.monthly_columns(ff.feed_key_inventory(fixtures))
    rows = [r.asDict() for r in ff.build_monthly_matches(fixtures, columns).orderBy("pos").collect()]
    value = lambda row, name: next(v for k, v in row.items() if k.lower() == name)
    assert [value(r, "homescore") for r in rows] == [2, 3]
    assert [value(r, "feed_date") for r in rows] == ["x", "y"]
    assert [value(r, "feed_pos") for r in rows] == [7, None] and [value(r, "feed_id") for r in rows] == [None, 9]
    assert [r["date"] for r in rows] == ["202501"] * 2 and [value(r, "feed_run_id") for r in rows] == ["r", None]


def test_only_names_in_pages_ignore_case(spark):
    pages = [('<SELECT ID="seasons"><option>', False), ('<SELECT x ID="seasons"></SELECT>', True), ("<select id='SEASONS'></select>", False)]
    rows = spark.createDataFrame(pages, "body string, expected boolean").withColumn("found", dropdown_options(F.col("body")).isNotNull())
    assert all(r.found == r.expected for r in rows.collect())


def test_messages_with_escapes_are_parsed(spark):
    message = (r'{"message":{"method":"Network.responseReceived","params":{"requestId":"1",'
               r'"\u0072esponse":{"url":"https://s\u0069te.test/matches/5/live","status":200}}}}')
    log = spark.createDataFrame([(1, 1, 5, "INFO", message)], "capture_id long, seq long, timestamp long, level string, message string")
    captures = spark.createDataFrame([(1, "events")], "capture_id long, step string")
    assert [r.url for r in target_responses(log, captures, "https://site.test").collect()] == ["https://site.test/matches/5/live"]
