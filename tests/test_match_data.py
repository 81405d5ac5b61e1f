"""Chances of shots, values of passes, and documents of no use. All matches and events are made up for the tests."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.plans import match_data as md

EVENTS = "match_path string, pos int, team_id long, x double, y double, event_type string, outcome string"


def _events(spark, matches=12, length=150, seed=4):
    draw, rows = random.Random(seed), []
    for m in range(matches):
        for pos in range(length):
            kind = draw.choice(["Pass"] * 8 + ["Foul", *md.SHOTS])
            x = None if draw.random() < 0.05 else draw.choice([0.0, 25.0, 50.0, 100.0, draw.uniform(-2, 102)])
            rows.append((f"t/1/202401/{m}", pos, draw.choice([1, 2, None]), x, draw.uniform(0, 100), kind, draw.choice(["Successful", "Unsuccessful", None])))
    return rows, spark.createDataFrame(rows, EVENTS)


def test_goal_chances_equal_a_fit_by_many_small_steps(spark):
    rows, events = _events(spark)
    taken = md.shots(events)
    scored = md.add_goal_chances(taken, md.learn_goal_chances(taken)).collect()
    own = {(r[0], r[1]): r for r in rows if r[5] in md.SHOTS and r[3] is not None}
    assert {(r.match_path, r.pos) for r in scored} == own.keys()
    for r in scored:
        x, y = own[r.match_path, r.pos][3:5]
        at = np.array([(100 - x) * 1.05, (y - 50) * 0.68])
        posts = [np.array([0, side * 3.66]) - np.array([-at[0], at[1]]) for side in (-1, 1)]
        cosine = np.dot(*posts) / (np.linalg.norm(posts[0]) * np.linalg.norm(posts[1]))
        assert r.distance == pytest.approx(np.linalg.norm(at)) and r.angle == pytest.approx(math.acos(max(-1.0, min(1.0, cosine))), abs=1e-6)
        assert r.is_goal == (own[r.match_path, r.pos][5] == "Goal")
    table = np.array([[1, r.distance / 50, r.angle] for r in scored])
    goals, weights = np.array([r.is_goal for r in scored], float), np.zeros(3)
    for _ in range(60_000):
        weights += 2 * table.T @ (goals - 1 / (1 + np.exp(-table @ weights))) / len(goals)
    assert np.array([r.xg for r in scored]) == pytest.approx(1 / (1 + np.exp(-table @ weights)), abs=1e-3)
    assert sum(r.xg for r in scored) == pytest.approx(goals.sum(), abs=0.01)


@pytest.mark.parametrize("goals", [[], [True], [False, False], [True] * 3 + [False] * 3])
def test_goal_chances_without_a_finite_fit(spark, goals):
    taken = spark.createDataFrame([("m", i, 5.0 + 4 * i, 1 / (i + 1), g) for i, g in enumerate(goals)],
                                  "match_path string, pos int, distance double, angle double, is_goal boolean")
    assert all(0 <= r.xg <= 1 for r in md.add_goal_chances(taken, md.learn_goal_chances(taken)).collect())


def test_pass_values_solve_their_equation(spark):
    rows, events = _events(spark)
    made = md.moves(events)
    values = md.learn_zone_values(made)
    found = {(r.match_path, r.pos): (r.value_before, r.value_after) for r in md.value_passes(made, values).collect()}
    zone = lambda x, y: (min(15, max(0, math.floor(x * 16 / 100))), min(11, max(0, math.floor(y * 12 / 100))))
    by_place, acts = {(r[0], r[1]): r for r in rows}, []
    for path, pos, team, x, y, kind, outcome in rows:
        if x is not None and kind in ("Pass", *md.SHOTS):
            then, end = by_place.get((path, pos + 1)), None
            if kind == "Pass" and outcome == "Successful" and then and then[3] is not None:
                same = team is not None and team == then[2]
                end = zone(then[3], then[4]) if same else zone(100 - then[3], 100 - then[4])
            acts.append(((path, pos), zone(x, y), kind, end))
    value = {}
    for _ in range(400):
        total, n = {}, {}
        for _, at, kind, end in acts:
            n[at] = n.get(at, 0) + 1
            total[at] = total.get(at, 0) + (kind == "Goal") + (value.get(end, 0.0) if end else 0.0)
        value = {at: total[at] / n[at] for at in n}
    expected = {key: (value[at], value.get(end, 0.0) if end else None) for key, at, kind, end in acts if kind == "Pass"}
    assert found.keys() == expected.keys()
    for key, pair in expected.items():
        assert found[key] == pytest.approx(pair, abs=1e-9)
    empty = md.moves(events.limit(0))
    assert md.value_passes(empty, md.learn_zone_values(empty)).count() == 0


def test_documents_to_refetch(spark):
    events = {"events": [{"eventId": 1}]}
    saved = {1: {"matchId": 1, "matchCentreData": events}, 2: {"matchId": 9, "matchCentreData": events}, 3: {"matchCentreData": events},
             4: {"matchId": 4, "matchCentreData": {"events": []}}, 5: {"matchId": 5, "matchCentreData": {"events": 3}}, 6: {"matchId": 6}}
    documents = spark.createDataFrame([(f"p/{i}", json.dumps(d)) for i, d in saved.items()], "match_path string, d string").select("match_path", F.parse_json("d").alias("doc"))
    index = spark.createDataFrame([*((f"p/{i}", i, "run", "r") for i in saved), ("p/7", 7, "listing", None), ("p/8", 8, "listing", None), ("p/x", None, "listing", None)],
                                  "match_path string, match_id long, source string, run_id string")
    listing = spark.createDataFrame([("p/1", 0), ("p/7", 0), ("p/8", 10), ("p/x", 0)], "match_path string, size long")
    rows = {r.match_path: r for r in md.documents_to_refetch(index, listing, documents, "https://site.test").collect()}
    assert {k: r.reason for k, r in rows.items()} == {"p/2": "wrong_match", "p/3": "wrong_match", "p/4": "no_events", "p/5": "no_events",
                                                      "p/6": "no_events", "p/7": "empty", "p/x": "empty"}
    assert rows["p/7"].match_url == "https://site.test/matches/7/live" and rows["p/x"].match_url is None
