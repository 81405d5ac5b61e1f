"""The plan of the next capture, against plain Python over the reports that it draws on."""

from __future__ import annotations

from collections import Counter

import pytest

from pitchside import jobs
from pitchside.plans import reports
from pitchside.plans.replay import Replay
from pitchside.sources.inputs import Inputs

from .conftest import table_dir
from .replay_loop import kickoff_of


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_next_visits(spark, folder):
    r = Replay(Inputs.load(spark, table_dir(folder)))
    seasons, missing = reports.latest_seasons(r).collect(), reports.missing_month_feeds(r).collect()
    index = {d.match_path for d in reports.document_index(r).select("match_path").collect()}
    starts = {f.id: f.starttime for f in reports.latest_fixtures(r).collect()}
    failed = Counter(a.match_id for a in reports.scrape_runs_audit(r).where("status = 'failed'").collect())
    expected = {}
    for t in r.inputs.tournaments.collect():
        if t.tournament_name not in {s.tournament_name for s in seasons}:
            expected.setdefault((t.tournament_name, t.tournament_url), ("seasons", "no_seasons", None, None))
    for s in seasons:
        months = sorted({m.date for m in missing if (m.tournament_name, m.season_id) == (s.tournament_name, s.id)})
        if months:
            expected.setdefault((s.tournament_name, s.url), ("matches", "missing_months", months, None))
    matches = r.matches_step.select("match_id", "match_path", "match_url").distinct().collect()
    stored = {m.match_id for m in matches if m.match_path in index}
    visits = []
    for m in matches:
        start = starts[m.match_id]
        kickoff = kickoff_of(start)
        played = not start or (kickoff is not None and kickoff < reports.COVERAGE_AS_OF.replace(tzinfo=None))
        if m.match_id not in stored and played:
            visits.append((m, "no_document"))
    visits += [(d, "unusable_document") for d in jobs.documents_to_refetch(spark, table_dir(folder)).collect() if d.match_url]
    for m, reason in visits:
        tournament = "/".join(m.match_path.split("/")[:-3]) or None
        expected.setdefault((tournament, m.match_url), ("events", reason, None, failed[m.match_id]))
    rows = jobs.next_visits(spark, table_dir(folder)).collect()
    assert {(v.tournament_name, v.url): tuple(v)[2:] for v in rows} == expected and len(rows) == len(expected)
