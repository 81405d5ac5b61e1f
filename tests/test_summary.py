"""Run counts with feeds that name no month, and league tables from the stored fixtures."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.functions.columns import FEED, SEASON_PAGE
from pitchside.plans import reports
from pitchside.plans.replay import Replay
from pitchside.sources.inputs import Inputs

from .conftest import table_dir


def test_feeds_without_a_month_count_as_dropped(spark):
    """One visit's feed addresses lose their month for the test."""
    inputs = Inputs.load(spark, table_dir("sf0.01"))
    kinds = frozenset({SEASON_PAGE, FEED})
    visit = Replay(inputs, page_kinds=kinds).season_visits.orderBy("capture_id").first()
    message = F.when(F.col("capture_id") == visit.capture_id, F.regexp_replace("message", r"([?&])d=\d{6}", "$1x=1")).otherwise(F.col("message"))
    r = Replay(replace(inputs, network_log=inputs.network_log.withColumn("message", message)), page_kinds=None)
    urls = r.month_keys.join(r.season_visits.where(F.col("run_id") == visit.run_id), "capture_id", "left_semi")
    months = r.found_months.where(F.col("run_id") == visit.run_id).count()
    row = reports.run_summary(r).where((F.col("run_id") == visit.run_id) & (F.col("step") == "matches")).first()
    assert row.total == months and row.duplicates_dropped == urls.count() - months > 0


def test_standings(spark):
    r = Replay(Inputs.load(spark, table_dir("sf0.01")), page_kinds=frozenset({SEASON_PAGE, FEED}))
    stored = r.kept_months.select("run_id", "as_of", "capture_id", "date").join(r.fixtures, ["capture_id", "date"]).where("id is not null")
    newest = {}
    for row in stored.collect():
        feed = json.loads(row.fixture)
        start = next((v for k, v in feed.items() if k.lower() == "starttime"), None)
        key = row.as_of, row.run_id, start is not None, str(start), row.date, row.capture_id, row.pos
        if row.id not in newest or key > newest[row.id][0]:
            newest[row.id] = key, row.season_id, feed
    expected = defaultdict(lambda: [0] * 7)
    for _, season, feed in newest.values():
        goals = [feed.get("homeScore"), feed.get("awayScore")]
        teams = [feed.get("homeTeamId"), feed.get("awayTeamId")]
        if None in goals or None in teams or any(g != int(g) for g in goals):
            continue
        for team, own, other in ((teams[0], *goals), (teams[1], *goals[::-1])):
            won, drawn = own > other, own == other
            for i, n in enumerate((1, won, drawn, own < other, own, other, 3 * won + drawn)):
                expected[season, team][i] += int(n)
    rows = jobs.season_standings(spark, table_dir("sf0.01")).collect()
    assert {(x.season_id, x.team_id): [x.played, x.won, x.drawn, x.lost, x.goals_for, x.goals_against, x.points] for x in rows} == dict(expected)
    assert all(x.team_name for x in rows)
