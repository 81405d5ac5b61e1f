"""The closed-form Spark replay equals a run-by-run loop over the same captures."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitchside.operators import fixture_feeds as ff
from pitchside.plans import reports
from pitchside.plans.replay import Replay
from pitchside.sources.inputs import Inputs

from .conftest import table_dir
from .replay_loop import LoopReplay, kickoff_of


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def both(request, spark):
    r = Replay(Inputs.load(spark, table_dir(request.param)))
    return r, LoopReplay(r)


def _spark_rows(df, columns):
    return sorted((tuple(row[c] for c in columns) for row in df.select(*columns).collect()), key=repr)


def _loop_rows(rows, columns):
    return sorted((tuple(row[c] for c in columns) for row in rows), key=repr)


def _same(df, rows, columns):
    got, want = _spark_rows(df, columns), _loop_rows(rows, columns)
    assert len(got) == len(want)
    assert got == want


def test_seasons_step(both):
    r, loop = both
    cols = ["run_id", "tournament_name", "id", "url", "season_prefix", "tournament_prefix", "start_year",
            "created_ts"]
    _same(r.seasons_step, loop.seasons, cols)


def test_select_seasons(both):
    r, loop = both
    _same(r.select_seasons, loop.selected, ["run_id", "id", "tournament_name", "url", "season_prefix",
                                            "start_year"])


def test_matches_step(both):
    r, loop = both
    _same(r.matches_step, loop.sm, ["run_id", "match_id", "match_path", "match_url", "date", "season_id",
                                    "created_ts"])


def test_match_worklist(both):
    r, loop = both
    _same(r.match_worklist, loop.worklist, ["run_id", "match_id", "match_path", "match_url", "date",
                                            "season_id"])


def test_kickoff_and_played(both):
    r, loop = both
    _same(r.played_scoped, loop.outcomes, ["run_id", "match_path", "starttime", "bad", "played"])


def test_outcomes(both):
    r, loop = both
    _same(r.classified, loop.outcomes, ["run_id", "match_path", "match_id", "status", "reason"])


def test_saved_documents(both):
    r, loop = both
    saved = r.events_step()
    _same(saved, loop.saved, ["run_id", "match_path", "match_id", "capture_id", "url"])
    docs = {(row.run_id, row.match_path): json.loads(row.document) for row in saved.collect()}
    for row in loop.saved:
        assert docs[(row["run_id"], row["match_path"])] == json.loads(row["document"])


def test_every_scoped_row_has_one_outcome(both):
    r, _ = both
    dup = r.classified.groupBy("run_id", "match_path").count().where(F.col("count") > 1)
    assert dup.count() == 0


def test_run_summary(both):
    r, loop = both
    got = {(x.run_id, x.step): (x.total, x.saved, x.duplicates_dropped) for x in reports.run_summary(r).collect()}
    want = {(rid, step): (total, saved, dup) for rid, step, total, saved, dup in loop.summary}
    assert got == want
    for x in reports.run_summary(r).collect():
        assert x.saved + x.skipped + x.failed == x.total


def test_storage_modes(both):
    r, loop = both
    got = sorted(tuple(x) for x in r.new_seasons().select("run_id", "mode", "tournament_name", "id").collect())
    assert got == sorted(set(loop.new_seasons))
    got = sorted(tuple(x) for x in r.new_months().select("run_id", "mode", "season_id", "date").collect())
    assert got == sorted(set(loop.new_months))


def test_latest_seasons(both):
    r, loop = both
    best, runs = {}, {}
    for s in loop.seasons:
        key = (s["tournament_name"], s["id"])
        runs.setdefault(key, set()).add(s["run_id"])
        if key not in best or (s["created_ts"], s["run_id"]) > (best[key]["created_ts"], best[key]["run_id"]):
            best[key] = s
    want = sorted((k[0], k[1], v["run_id"], v["url"], len(runs[k])) for k, v in best.items())
    got = sorted((x.tournament_name, x.id, x.run_id, x.url, x.runs_seen) for x in reports.latest_seasons(r).collect())
    assert got == want


def test_latest_fixtures_and_kickoff_changes(both):
    r, loop = both
    by_id = {}
    for f in loop.monthly:
        if f["id"] is not None:
            by_id.setdefault(f["id"], []).append(f)
    want = sorted(
        (i, best["starttime"], best["date"], best["run_id"], len(rows))
        for i, rows in by_id.items()
        for best in [max(rows, key=lambda f: (f["created_ts"], f["run_id"], _text(f["starttime"]), f["date"]))])
    got = sorted((x.id, x.starttime, x.date, x.run_id, x.versions) for x in reports.latest_fixtures(r).collect())
    assert got == want
    changes = []
    for i, rows in by_id.items():
        rows = sorted(rows, key=lambda f: (f["created_ts"], f["run_id"], _text(f["starttime"])))
        for prev, cur in zip(rows, rows[1:]):
            if prev["starttime"] != cur["starttime"]:
                changes.append((i, cur["run_id"], prev["starttime"], cur["starttime"]))
    got = sorted((x.id, x.run_id, x.old_starttime, x.new_starttime) for x in reports.kickoff_changes(r).collect())
    assert got == sorted(changes)


def test_document_index(both):
    r, loop = both
    last = {}
    for o in loop.saved:
        last[o["match_path"]] = o["run_id"]
    want = {p: ("run", rid, p in loop.listed) for p, rid in last.items()}
    for p in loop.listed - set(last):
        want[p] = ("listing", None, True)
    got = {x.match_path: (x.source, x.run_id, x.pre_existing) for x in reports.document_index(r).collect()}
    assert got == want


def _text(value):
    return (value is not None, value or "")


def _latest_seasons(loop):
    best = {}
    for s in loop.seasons:
        key = (s["tournament_name"], s["id"])
        if key not in best or (s["created_ts"], s["run_id"]) > (best[key]["created_ts"], best[key]["run_id"]):
            best[key] = s
    return best


def _plan(r, loop):
    overrides = {x.season_id: list(x.months) for x in r.inputs.month_overrides.collect()}
    plan = []
    for (tournament, sid), s in _latest_seasons(loop).items():
        for ord_, month in enumerate(overrides.get(sid, [8, 9, 10, 11, 12, 1, 2, 3, 4, 5])):
            year = s["start_year"] + (0 if month >= 8 else 1)
            plan.append((tournament, sid, month, s["start_year"], ord_, f"{year:04d}{month:02d}"))
    return plan


def test_season_month_plan(both):
    r, loop = both
    got = sorted(tuple(x) for x in reports.season_month_plan(r).select(
        "tournament_name", "season_id", "month", "start_year", "ord", "date").collect())
    assert got == sorted(_plan(r, loop))


def test_missing_month_feeds(both):
    r, loop = both
    found = {(m["season_id"], m["date"]) for rows in loop.month_feeds.values() for m in rows}
    captured = {c["visited_url"].rsplit("/", 1)[-1] for rows in loop.captures.values() for c in rows
                if c["step"] == "matches"}
    want = sorted((t, sid, date, year, sid in captured) for t, sid, _, year, _, date in _plan(r, loop)
                  if (sid, date) not in found)
    got = sorted(tuple(x) for x in reports.missing_month_feeds(r).select(
        "tournament_name", "season_id", "date", "start_year", "captured_season").collect())
    assert got == want


def test_season_coverage(both):
    r, loop = both
    clock = dt.datetime(2026, 1, 1)
    documents = loop.listed | {o["match_path"] for o in loop.saved}
    stored_ids = {m["match_id"] for m in loop.sm if m["match_path"] in documents}
    latest = {}
    for f in loop.monthly:
        if f["id"] is None:
            continue
        key = (f["created_ts"], f["run_id"], _text(f["starttime"]), f["date"])
        if f["id"] not in latest or key > latest[f["id"]][0]:
            latest[f["id"]] = (key, f)
    counts = {}
    for i, (_, f) in latest.items():
        c = counts.setdefault(f["season_id"], [0, 0, 0, 0, 0])
        c[0] += 1
        kickoff = kickoff_of(f["starttime"])
        if i in stored_ids:
            c[1] += 1
        elif f["starttime"] not in (None, "") and kickoff is None:
            c[4] += 1
        elif kickoff is not None and kickoff >= clock:
            c[3] += 1
        else:
            c[2] += 1
    want = sorted((t, sid, *counts.get(sid, [0, 0, 0, 0, 0])) for t, sid in _latest_seasons(loop))
    got = sorted(tuple(x) for x in reports.season_coverage(r).select(
        "tournament_name", "season_id", "matches", "stored", "pending", "not_played", "bad_starttime").collect())
    assert got == want


def test_rescheduled_matches(both):
    r, loop = both
    dates, paths, seasons = {}, {}, {}
    for rows in loop.season_matches.values():
        for m in rows:
            dates.setdefault(m["match_id"], set()).add(m["date"])
            paths.setdefault(m["match_id"], set()).add(m["match_path"])
            seasons.setdefault(m["match_id"], set()).add(m["season_id"])
    want = sorted((i, sorted(d), len(paths[i]), min(seasons[i])) for i, d in dates.items() if len(d) > 1)
    got = sorted((x.match_id, list(x.dates), x.paths, x.season_id)
                 for x in ff.rescheduled_matches(r.season_matches_all).collect())
    assert got == want
