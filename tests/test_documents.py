"""Tables made from saved match documents, against Python's reading of the documents."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from pitchside import jobs
from pitchside.plans import match_data, reports
from pitchside.plans.replay import Replay
from pitchside.sources.inputs import Inputs

from .conftest import table_dir
from .replay_loop import kickoff_of


@pytest.fixture(scope="module")
def replay(spark):
    return Replay(Inputs.load(spark, table_dir("sf0.01")))


@pytest.fixture(scope="module")
def documents(replay):
    return {r.match_path: json.loads(r.document) for r in reports.final_documents(replay).collect()}


def _events(document):
    data = document.get("matchCentreData")
    events = data.get("events") if isinstance(data, dict) else None
    return events if isinstance(events, list) else None


def _name(event, key):
    return (event.get(key) or {}).get("displayName")


def test_event_counts(replay, documents):
    rows = match_data.document_event_counts(reports.saved_documents(replay)).collect()
    assert {r.match_path for r in rows} == set(documents)
    for r in rows:
        events = _events(documents[r.match_path])
        if events is None:
            assert r.events is r.untyped is r.counts is None
        else:
            names = Counter(_name(e, "type") for e in events)
            untyped = names.pop(None, 0)
            assert (r.events, r.untyped, r.counts) == (len(events), untyped, dict(names))


def test_events(replay, documents):
    rows = {(r.match_path, r.pos): r for r in match_data.match_events(reports.saved_documents(replay)).collect()}
    expected = {(path, i): e for path, d in documents.items() for i, e in enumerate(_events(d) or [])}
    assert rows.keys() == expected.keys() and rows
    for key, e in expected.items():
        r = rows[key]
        assert (r.event_id, r.minute, r.second, r.team_id, r.player_id) == tuple(e.get(k) for k in ("eventId", "minute", "second", "teamId", "playerId"))
        assert (r.x, r.y, r.is_touch) == (e.get("x"), e.get("y"), e.get("isTouch"))
        assert (r.event_type, r.period, r.outcome) == tuple(_name(e, k) for k in ("type", "period", "outcomeType"))
        assert (json.loads(r.qualifiers) if r.qualifiers else None) == e.get("qualifiers")
        assert r.match_id == int(key[0].rpartition("/")[2])


def test_player_seasons(spark, replay, documents):
    rows = {(r.season_id, r.player_id): r for r in jobs.player_season_stats(spark, table_dir("sf0.01")).collect()}
    wrong = {r.match_path for r in jobs.documents_to_refetch(spark, table_dir("sf0.01")).collect()}
    xg = {(r.match_path, r.pos): r.xg for r in jobs.expected_goals(spark, table_dir("sf0.01")).collect()}
    newest = {}
    for r in sorted(reports.final_documents(replay).collect(), key=lambda r: (r.created_ts, r.run_id, r.match_path)):
        if r.match_path not in wrong:
            parts = r.match_path.split("/")
            newest.pop((parts[-3], parts[-1]), None)
            newest[parts[-3], parts[-1]] = r.match_path
    sums, names = defaultdict(Counter), {}
    for (season, _), path in newest.items():
        names |= {(season, int(i)): name for i, name in (documents[path]["matchCentreData"].get("playerIdNameDictionary") or {}).items() if name is not None}
        seen = set()
        for pos, e in enumerate(_events(documents[path])):
            player, kind = e.get("playerId"), _name(e, "type")
            if player is not None:
                seen.add(player)
                sums[season, player].update(
                    passes=kind == "Pass", passes_completed=kind == "Pass" and _name(e, "outcomeType") == "Successful",
                    shots=kind in match_data.SHOTS, goals=kind == "Goal", xg=xg.get((path, pos), 0.0))
        for player in seen:
            sums[season, player]["matches"] += 1
    assert rows.keys() == sums.keys() and rows
    for key, expected in sums.items():
        r = rows[key]
        for name in ("matches", "passes", "passes_completed", "shots", "goals"):
            assert r[name] == expected[name]
        assert r.xg == pytest.approx(expected["xg"], abs=1e-6) and r.player_name == names.get(key)


def _whole(value):
    try:
        return int(float(value)) if float(value) == int(float(value)) else None
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mismatches(spark, folder):
    replay = Replay(Inputs.load(spark, table_dir(folder)))
    newest = {}
    kept = replay.kept_months.select("run_id", "as_of", "capture_id", "date").join(replay.fixtures, ["capture_id", "date"])
    for f in kept.where("id is not null").collect():
        fixture = {k.lower(): v for k, v in json.loads(f.fixture).items()}
        start = fixture.get("starttime")
        age = (f.as_of, f.run_id, start is not None, start or "", f.date, f.capture_id, f.pos)
        newest[f.id] = max(newest.get(f.id, (age, fixture)), (age, fixture), key=lambda x: x[0])
    expected = set()
    for r in reports.final_documents(replay).collect():
        document, match = json.loads(r.document), _whole(r.match_path.rpartition("/")[2])
        centre, fixture = document.get("matchCentreData"), newest.get(match, (None, {}))[1]
        centre = centre if isinstance(centre, dict) else {}
        score = [_whole(s) for s in (centre.get("score") or "").split(":")]
        score = score if len(score) == 2 else [None, None]
        times = [t if kickoff_of(t) else None for t in (fixture.get("starttime"), centre.get("startTime"))]
        pairs = {"match_id": (match, _whole(document.get("matchId"))), "kickoff": times,
                 "home_team": (_whole(fixture.get("hometeamid")), _whole((centre.get("home") or {}).get("teamId"))),
                 "away_team": (_whole(fixture.get("awayteamid")), _whole((centre.get("away") or {}).get("teamId"))),
                 "home_score": (_whole(fixture.get("homescore")), score[0]), "away_score": (_whole(fixture.get("awayscore")), score[1])}
        expected |= {(r.match_path, field, r.run_id, str(a), str(b)) for field, (a, b) in pairs.items() if None not in (a, b) and a != b}
    rows = [tuple(r) for r in jobs.document_mismatches(spark, table_dir(folder)).collect()]
    assert sorted(rows) == sorted(expected)
