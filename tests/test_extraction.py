"""Page and feed extraction equals a reading with Python's own HTML and JSON parsers."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pytest

from pitchside import jobs
from pitchside.functions.columns import FEED, SEASON_PAGE
from pitchside.plans import reports
from pitchside.plans.replay import Replay
from pitchside.sources.inputs import Inputs

from .conftest import table_dir


class SeasonsDropdown(HTMLParser):
    """Options of the first <select id="seasons">: (value, stripped text)."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.depth = 0
        self.done = False
        self.options: list[list] = []
        self.current = None

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "select" and not self.done and self.depth == 0 and attrs.get("id") == "seasons":
            self.depth = 1
        elif tag == "option" and self.depth:
            self.current = [attrs.get("value"), ""]
            self.options.append(self.current)

    def handle_endtag(self, tag):
        if tag == "select" and self.depth:
            self.depth = 0
            self.done = True
        if tag == "option":
            self.current = None

    def handle_data(self, data):
        if self.current is not None:
            self.current[1] += data

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def folder(request):
    return table_dir(request.param)


@pytest.fixture(scope="module")
def replay(folder, spark):
    return Replay(Inputs.load(spark, folder))


def test_season_options(replay):
    want = []
    for row in replay.pages(SEASON_PAGE).select("capture_id", "body").collect():
        parser = SeasonsDropdown()
        parser.feed(row.body)
        for pos, (value, text) in enumerate(parser.options):
            want.append((row.capture_id, pos, value, text.strip()))
    got = [tuple(r) for r in replay.season_options.select("capture_id", "pos", "value", "label").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_season_option_parsing(replay):
    def parse(value, label):
        season = value.split("Seasons/", 1)[1].split("/", 1)[0] if value and "Seasons/" in value else None
        head = label.split("/", 1)[0]
        year = int(head) if head.strip().lstrip("+-").isdigit() else None
        reason = "bad_option" if season is None or year is None else None
        return season, year, reason is None and year >= 2013, reason

    want = [(r.capture_id, r.pos, *parse(r.value, r.label)) for r in replay.season_options.collect()]
    got = [tuple(r) for r in replay.parsed_options.select(
        "capture_id", "pos", "season_id", "start_year", "kept", "reason").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _feed_elements(replay):
    feeds = replay.month_feeds.join(replay.pages(FEED).select("capture_id", "url", "body"), ["capture_id", "url"])
    for row in feeds.collect():
        try:
            doc = json.loads(row.body)
        except ValueError:
            continue
        tournaments = doc.get("tournaments") if isinstance(doc, dict) else None
        if not tournaments or not isinstance(tournaments[0], dict):
            continue
        for pos, element in enumerate(tournaments[0].get("matches") or []):
            yield row, pos, element


def _integral_id(element):
    value = element.get("id")
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return int(value) if float(value).is_integer() else None


def test_explode_fixtures(replay):
    want = sorted(((row.capture_id, row.date, pos, row.season_id, _integral_id(el), el)
                   for row, pos, el in _feed_elements(replay)), key=repr)
    got = sorted(((r.capture_id, r.date, r.pos, r.season_id, r.id, json.loads(r.fixture))
                  for r in replay.fixtures.collect()), key=repr)
    assert got == want


def _json_type(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def test_feed_key_inventory(replay, folder, spark):
    elements, feeds = Counter(), defaultdict(set)
    for row, _, element in _feed_elements(replay):
        for key, value in element.items():
            elements[(key, _json_type(value))] += 1
            feeds[(key, _json_type(value))].add((row.capture_id, row.date))
    want = sorted((k, t, n, len(feeds[(k, t)])) for (k, t), n in elements.items())
    got = sorted(tuple(r) for r in jobs.feed_key_inventory(spark, folder).collect())
    assert got == want


def test_monthly_starttime(replay, folder, spark):
    def starttime(element):
        for key, value in element.items():
            if key.lower() == "starttime":
                return value if value is None or isinstance(value, str) else json.dumps(value)
        return None

    want = sorted(((row.capture_id, row.date, pos, starttime(el)) for row, pos, el in _feed_elements(replay)),
                  key=repr)
    monthly = jobs.build_monthly_matches(spark, folder)
    got = sorted((tuple(r) for r in monthly.select("capture_id", "date", "pos", "starttime").collect()), key=repr)
    assert got == want


def test_rejected_rows(replay):
    steps = {c.capture_id: c.step for c in replay.inputs.captures.collect()}
    pages = {p.capture_id: p for p in replay.pages(SEASON_PAGE).select("capture_id", "url", "body").collect()}
    want = [("no_season_page", c, "seasons", None, None, None)
            for c, step in steps.items() if step == "seasons" and c not in pages]
    for c, page in pages.items():
        parser = SeasonsDropdown()
        parser.feed(page.body)
        if not parser.done and not parser.depth:
            want.append(("no_dropdown", c, steps[c], page.url, None, None))
    for o in replay.parsed_options.where("reason = 'bad_option'").collect():
        want.append(("bad_option", o.capture_id, steps[o.capture_id], pages[o.capture_id].url, o.pos, o.label))
    for k in replay.month_keys.where("date is null").collect():
        want.append(("no_month", k.capture_id, steps[k.capture_id], k.url, None, None))
    for f in replay.pages(FEED).select("capture_id", "url", "body").collect():
        try:
            json.loads(f.body)
        except ValueError:
            want.append(("bad_feed", f.capture_id, steps[f.capture_id], f.url, None, None))
    for row, pos, element in _feed_elements(replay):
        if _integral_id(element) is None:
            want.append(("null_match_id", row.capture_id, steps[row.capture_id], row.url, pos, element))
    got = []
    for x in reports.rejected_rows(replay).collect():
        detail = json.loads(x.detail) if x.reason == "null_match_id" else x.detail
        got.append((x.reason, x.capture_id, x.step, x.url, x.pos, detail))
    assert sorted(got, key=repr) == sorted(want, key=repr)
