"""A brute-force replay: every run, one after another, in plain Python.

This is the obvious, slow way to replay runs: loop over runs in order, keep
the stored tables in lists, and apply each step's rules literally. It starts
from the per-capture extraction results (season records, month feeds, listed
matches, live-page readings), so it checks the run-by-run logic of the
Spark replay independently of how Spark orders and joins it.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

from pyspark.sql import functions as F

KICKOFF = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")


def _records(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def kickoff_of(text):
    if text is None or not KICKOFF.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def starttime_of(fixture_json):
    element = json.loads(fixture_json)
    for key, value in element.items():
        if key.lower() == "starttime":
            if value is None:
                return None
            return value if isinstance(value, str) else json.dumps(value)
    return None


def _text_key(value):
    """Order of text with null lowest."""
    return (value is not None, value or "")


class LoopReplay:
    """Stored tables after every run, computed run by run."""

    def __init__(self, r):
        self.runs = sorted(_records(r.runs.drop("run_key")), key=lambda x: (x["as_of"], x["run_id"]))
        self.captures = defaultdict(list)
        for c in _records(r.inputs.captures):
            self.captures[(c["run_id"], c["attempt"], c["step"])].append(c)
        self.built = defaultdict(list)
        for row in _records(r.built_seasons):
            self.built[row["capture_id"]].append(row)
        self.month_feeds = defaultdict(list)
        for row in _records(r.month_feeds):
            self.month_feeds[row["capture_id"]].append(row)
        self.season_matches = defaultdict(list)
        for row in _records(r.season_matches_all):
            self.season_matches[(row["capture_id"], row["date"])].append(row)
        self.fixtures = defaultdict(list)
        for row in _records(r.fixtures):
            row["starttime"] = starttime_of(row["fixture"])
            self.fixtures[(row["capture_id"], row["date"])].append(row)
        self.live_urls = defaultdict(list)
        for row in _records(r.target_urls("live")):
            self.live_urls[row["capture_id"]].append(row)
        self.live_pages = {(row["capture_id"], row["url"]): row
                           for row in _records(r.parsed("live").select(
                               "capture_id", "url", F.to_json("doc").alias("document"), "reason"))}
        self.listed = {row["match_path"] for row in _records(r.stored_listing.select("match_path"))}
        self.feed_urls = defaultdict(int)
        for row in _records(r.month_keys.select("capture_id")):
            self.feed_urls[row["capture_id"]] += 1
        self._replay()

    def _capture(self, run, step, url=None):
        ids = [c["capture_id"] for c in self.captures.get((run["run_id"], run["attempt"], step), [])
               if url is None or c["visited_url"] == url]
        return max(ids) if ids else None

    def _replay(self):
        self.seasons, self.sm, self.monthly = [], [], []
        self.selected, self.worklist, self.scoped, self.outcomes, self.saved = [], [], [], [], []
        self.summary, self.new_seasons, self.new_months = [], [], []
        saved_paths = set()
        for run in self.runs:
            rid, as_of = run["run_id"], run["as_of"]
            # seasons
            cap = self._capture(run, "seasons")
            stored_keys = {(s["tournament_name"], s["id"]) for s in self.seasons}
            extracted = self.built.get(cap, [])
            before = len(self.seasons)
            tournament_seen = any(t == run["tournament_name"] for t, _ in stored_keys)
            for e in extracted:
                if (e["tournament_name"], e["id"]) not in stored_keys:
                    self.new_seasons.append((rid, "incremental", e["tournament_name"], e["id"]))
                if not tournament_seen:
                    self.new_seasons.append((rid, "skip_if_present", e["tournament_name"], e["id"]))
                self.new_seasons.append((rid, "force", e["tournament_name"], e["id"]))
                if run["force_seasons"] or (e["tournament_name"], e["id"]) not in stored_keys:
                    self.seasons.append({**e, "created_ts": as_of, "run_id": rid})
            self.summary.append((rid, "seasons", len(extracted), len(self.seasons) - before, None))
            # select seasons
            latest = {}
            for s in self.seasons:
                if s["tournament_name"] != run["tournament_name"]:
                    continue
                if s["id"] not in latest or (s["created_ts"], s["run_id"]) > (latest[s["id"]]["created_ts"],
                                                                               latest[s["id"]]["run_id"]):
                    latest[s["id"]] = s
            chosen = [s for i, s in latest.items() if run["season"] is None or i == run["season"]]
            self.selected += [{**s, "run_id": rid} for s in chosen]
            # matches
            stored_months = {(m["season_id"], m["date"]) for m in self.sm}
            found = kept = urls = 0
            for s in chosen:
                cap = self._capture(run, "matches", s["url"])
                if cap is None:
                    continue
                urls += self.feed_urls.get(cap, 0)
                season_stored = any(sid == s["id"] for sid, _ in stored_months)
                for month in self.month_feeds.get(cap, []):
                    found += 1
                    key = (month["season_id"], month["date"])
                    if key not in stored_months:
                        self.new_months.append((rid, "incremental") + key)
                    if not season_stored:
                        self.new_months.append((rid, "skip_if_present") + key)
                    self.new_months.append((rid, "force") + key)
                    if not run["force_matches"] and key in stored_months:
                        continue
                    kept += 1
                    for m in self.season_matches.get((cap, month["date"]), []):
                        self.sm.append({**m, "created_ts": as_of, "run_id": rid})
                    for f in self.fixtures.get((cap, month["date"]), []):
                        self.monthly.append({**f, "created_ts": as_of, "run_id": rid})
            self.summary.append((rid, "matches", found, kept, urls - found))
            # events
            season_ids = {s["id"] for s in self.seasons if s["tournament_name"] == run["tournament_name"]}
            work = {(m["match_id"], m["match_path"], m["match_url"], m["date"], m["season_id"])
                    for m in self.sm if m["season_id"] in season_ids}
            fixtures_by_id = defaultdict(list)
            for f in self.monthly:
                fixtures_by_id[f["id"]].append(f)
            for w in sorted(work, key=repr):
                row = dict(zip(["match_id", "match_path", "match_url", "date", "season_id"], w))
                self.worklist.append({"run_id": rid, **row})
                if not self._in_scope(run, row):
                    continue
                versions = fixtures_by_id.get(row["match_id"], [])
                best = max(versions, key=lambda f: (f["created_ts"], f["run_id"], _text_key(f["starttime"])),
                           default=None)
                starttime = best["starttime"] if best else None
                kickoff = kickoff_of(starttime)
                bad = starttime not in (None, "") and kickoff is None
                played = None if bad else (True if starttime in (None, "") else kickoff < as_of.replace(tzinfo=None))
                stored = row["match_path"] in self.listed or row["match_path"] in saved_paths
                out = {"run_id": rid, **row, "starttime": starttime, "bad": bad, "played": played,
                       "capture_id": None, "url": None, "document": None}
                if bad:
                    status, reason = "failed", "bad_starttime"
                elif not played:
                    status, reason = "skipped", "not_yet_played"
                elif not run["force_events"] and stored:
                    status, reason = "skipped", "already_scraped"
                else:
                    status, reason = self._visit(run, row, out)
                out.update(status=status, reason=reason)
                self.outcomes.append(out)
            mine = [o for o in self.outcomes if o["run_id"] == rid]
            for o in mine:
                if o["status"] == "saved":
                    saved_paths.add(o["match_path"])
                    self.saved.append(o)
            self.summary.append((rid, "events", len(mine), sum(o["status"] == "saved" for o in mine), None))

    @staticmethod
    def _in_scope(run, row):
        scope = run["scope"]
        if scope == "range":
            return run["range_from"] <= row["date"] <= run["range_to"]
        if scope == "season":
            return row["season_id"] == run["season"]
        if scope == "match":
            return run["match"].isdigit() and row["match_id"] == int(run["match"])
        return True

    def _visit(self, run, row, out):
        cap = self._capture(run, "events", row["match_url"])
        out["capture_id"] = cap
        urls = self.live_urls.get(cap, []) if cap is not None else []
        if not urls:
            return "failed", "no_response"
        url = max(urls, key=lambda u: u["first_seq"])["url"]
        out["url"] = url
        page = self.live_pages.get((cap, url))
        if page is None:
            return "failed", "no_body"
        if page["reason"] is not None:
            return "failed", page["reason"]
        out["document"] = page["document"]
        return "saved", None
