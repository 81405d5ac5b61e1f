"""What hosts cost page visits, against a plain loop over log entries."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from pitchside import jobs
from pitchside.operators import network_log as nl
from pitchside.sources.inputs import Inputs

from .conftest import table_dir

ENDS = ("Network.loadingFinished", "Network.loadingFailed")


def _expected(entries, steps):
    sent, ended = {}, {}
    for capture, seq, message in sorted(entries, key=lambda e: (e[0], e[1])):
        try:
            inner = json.loads(message)["message"]
            key = capture, inner["params"]["requestId"]
        except (ValueError, KeyError, TypeError):
            continue
        if capture in steps and inner.get("method") == "Network.requestWillBeSent":
            sent[key] = inner["params"]
        elif capture in steps and inner.get("method") in ENDS:
            ended[key] = inner
    groups = defaultdict(lambda: [set(), 0, 0, 0, 0, 0.0])
    for key, params in sent.items():
        url, end = (params.get("request") or {}).get("url"), ended.get(key)
        host = None
        if url is not None and "://" in url:
            host = url.split("://", 1)[1]
            for mark in "/:?#":
                host = host.split(mark, 1)[0]
            host = host.lower()
        row = groups[steps[key[0]], host]
        row[0].add(key[0])
        row[1] += 1
        row[3] += end is None
        if end is not None:
            row[2] += end["method"] == ENDS[1]
            row[4] += int(end["params"].get("encodedDataLength") or 0) if end["method"] == ENDS[0] else 0
            if None not in (end["params"].get("timestamp"), params.get("timestamp")):
                row[5] += end["params"]["timestamp"] - params["timestamp"]
    return {key: (len(row[0]), *row[1:]) for key, row in groups.items()}


def _same(rows, expected):
    found = {(r.step, r.host): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][:5] == row[:5] and found[key][5] == pytest.approx(row[5], abs=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traffic(spark, folder):
    i = Inputs.load(spark, table_dir(folder))
    steps = {r.capture_id: r.step for r in i.captures.collect()}
    entries = {(r.capture_id, r.seq, r.message) for r in i.network_log.where("capture_id is not null and message is not null").collect()}
    _same(jobs.visit_traffic(spark, table_dir(folder)).collect(), _expected(entries, steps))


def test_redirects_missing_numbers_and_unknown_visits(spark):
    """Log entries made up for the test."""
    def entry(capture, seq, method, id_, **params):
        return capture, seq, json.dumps({"message": {"method": f"Network.{method}", "params": {"requestId": id_, **params}}})

    entries = [
        entry(1, 1, "requestWillBeSent", "a", request={"url": "https://Old.test/x"}, timestamp=1.0),
        entry(1, 2, "requestWillBeSent", "a", request={"url": "https://New.test:80/x"}, timestamp=2.0),
        entry(1, 3, "loadingFinished", "a", timestamp=4.5, encodedDataLength=70),
        entry(1, 4, "requestWillBeSent", "b", request={"url": "data:text/plain,x"}),
        entry(1, 5, "loadingFailed", "b", timestamp=5.0, encodedDataLength=9),
        entry(2, 1, "requestWillBeSent", "a", request={"url": "ws://new.test?y"}, timestamp=1.0),
        entry(2, 2, "loadingFinished", "c", timestamp=1.0, encodedDataLength=5),
        entry(3, 1, "requestWillBeSent", "a", request={"url": "https://new.test"}), (1, 6, "{")]
    log = spark.createDataFrame(entries * 2, "capture_id long, seq long, message string")
    captures = spark.createDataFrame([(1, "events"), (2, "events")], "capture_id long, step string")
    rows = nl.visit_traffic(log, captures).collect()
    _same(rows, {("events", "new.test"): (2, 2, 0, 1, 70, 2.5), ("events", None): (1, 1, 1, 0, 0, 0.0)})
    _same(rows, _expected(entries, {1: "events", 2: "events"}))
