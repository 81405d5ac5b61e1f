"""Jobs over a folder of captured-traffic tables, one function per result.

Every job takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns a lazy DataFrame with a fixed schema.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import FEED, LIVE, SEASON_PAGE
from pitchside.operators import fixture_feeds as ff
from pitchside.operators import live_pages as lp
from pitchside.operators import network_log as nl
from pitchside.operators import responses as rs
from pitchside.plans import match_data as md
from pitchside.plans import reports
from pitchside.plans.replay import Replay, list_stored_documents as _listed
from pitchside.plans import attempts, ingest, standings
from pitchside.session import materialize, scratch_path
from pitchside.sources import documents as docs
from pitchside.sources import tables
from pitchside.sources.inputs import Inputs, read_table, table_source
from pitchside.streaming import jobs as st

# Runs from here on count as new in ``ingest_new_runs``.
NEW_RUNS_FROM = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
CAPTURE_COLUMNS = ["capture_id", "run_id", "attempt", "step", "visited_url", "captured_at"]


SEASONS_ONLY = frozenset({SEASON_PAGE})
FEEDS_ONLY = frozenset({FEED})
SEASONS_AND_FEEDS = frozenset({SEASON_PAGE, FEED})


def _replay(spark: SparkSession, root: str, page_kinds: frozenset[str] | None = None) -> Replay:
    """The replay of all runs; ``page_kinds`` limits which captured pages are parsed."""
    return Replay(Inputs.load(spark, root), page_kinds=page_kinds)


def _capture_rows(spark: SparkSession, root: str) -> DataFrame:
    return Inputs.load(spark, root).captures.select(*CAPTURE_COLUMNS)


def _stored(rows: DataFrame, table: str, store: str | None = None) -> DataFrame:
    """Write rows as run partitions of a store, by default a fresh one, and read them back."""
    spark = rows.sparkSession
    store = store or scratch_path(spark, "stored")
    tables.write_run_partition(rows, store, table)
    return tables.scan_run_partitions(spark, store, table, rows.drop("run_id").schema).select(*rows.columns)


def _rejects(r: Replay, *steps: str) -> DataFrame:
    """What the steps reject, with the run of each visit."""
    return reports.rejected_rows(r, steps).join(r.inputs.captures.select("capture_id", "run_id"), "capture_id", "left")


# ---- captured traffic --------------------------------------------------------

def flatten_network_log(spark: SparkSession, root: str) -> DataFrame:
    """Every browser log entry once, with method, request id, response URL, status and params lifted out."""
    return nl.flatten_network_log(Inputs.load(spark, root).network_log)


def response_urls(spark: SparkSession, root: str) -> DataFrame:
    """Log entries that carry a response with a URL, and that URL."""
    return nl.response_urls(Inputs.load(spark, root).network_log)


def validate_network_log(spark: SparkSession, root: str) -> DataFrame:
    """Per capture: log rows, repeats, unparseable messages, backwards timestamps, unknown capture."""
    i = Inputs.load(spark, root)
    runs = i.captures.select("capture_id", "run_id")
    tables.write_run_partition(nl.unparseable_entries(i.network_log).join(runs, "capture_id", "left"),
                               scratch_path(spark, "stored"), "log_quarantine")
    return nl.validate_network_log(i.network_log, i.captures)


def orphan_response_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bodies no log entry of their capture asked for, or whose capture is unknown."""
    i = Inputs.load(spark, root)
    return nl.orphan_response_bodies(i.response_bodies, i.network_log, i.captures)


def latest_capture_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The capture that counts per run attempt, step and visited URL (the highest capture_id)."""
    return rs.latest_capture_per_url(Inputs.load(spark, root).captures)


def filter_season_pages(spark: SparkSession, root: str) -> DataFrame:
    """Season-page URLs of season visits, with first seq and response count."""
    return _replay(spark, root).target_urls(SEASON_PAGE)


def filter_fixture_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fixture-feed URLs of season visits, with first seq and response count."""
    return _replay(spark, root).target_urls(FEED)


def filter_live_pages(spark: SparkSession, root: str) -> DataFrame:
    """Live match-page URLs of match visits, with first seq and response count."""
    return _replay(spark, root).target_urls(LIVE)


def select_responses(spark: SparkSession, root: str) -> DataFrame:
    """'Network.responseReceived' entries whose URL is a target URL of the same capture."""
    return _replay(spark, root).selected


def attach_response_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Selected responses with their fetched, non-empty body."""
    r = _replay(spark, root)
    return rs.attach_response_bodies(r.selected, r.inputs.response_bodies)


def first_response(spark: SparkSession, root: str) -> DataFrame:
    """The earliest selected response with a body: per capture for season pages, per URL otherwise."""
    return _replay(spark, root).first_responses


def capture_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Season and match visits without a target URL: log size, responses, first response URLs."""
    r = _replay(spark, root)
    found = r.targets.where(F.col("kind").isin(SEASON_PAGE, LIVE)).select("capture_id")
    return nl.capture_diagnostics(r.inputs.captures, r.inputs.network_log, found)


def visit_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, failures, bytes and waiting time that each host costs page visits, by step."""
    i = Inputs.load(spark, root)
    return nl.visit_traffic(i.network_log, i.captures)


# ---- seasons -----------------------------------------------------------------

def extract_season_options(spark: SparkSession, root: str) -> DataFrame:
    """Each option of the first seasons dropdown of every season page: value and trimmed label."""
    return _replay(spark, root, SEASONS_ONLY).season_options


def parse_season_options(spark: SparkSession, root: str) -> DataFrame:
    """Season id and start year of each option; seasons from 2013 on are kept, unreadable ones flagged."""
    return _replay(spark, root, SEASONS_ONLY).parsed_options.drop("label")


def build_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Season records (URL, tournament and season prefixes) from the kept options of each season page."""
    return _replay(spark, root, SEASONS_ONLY).built_seasons


def run_entry_point(spark: SparkSession, root: str) -> DataFrame:
    """Run the seasons, matches and events steps of every run into a store.

    Returns each run as it was resolved: kept attempt, clock, scope, force cascade and 1-based run order.
    """
    ingest.ingest_runs(Inputs.load(spark, root), scratch_path(spark, "ingest"))
    return reports.run_entry_point(_replay(spark, root))


def seasons_step(spark: SparkSession, root: str) -> DataFrame:
    """Season rows each run stores: new to its tournament, or all when forced. Rejected pages and options are stored, too."""
    r, store = _replay(spark, root, SEASONS_ONLY), scratch_path(spark, "stored")
    tables.write_run_partition(_rejects(r, "seasons"), store, "rejects")
    return _stored(r.seasons_step.drop("run_key"), "seasons", store)


def new_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons each run would store under the incremental, skip_if_present and force modes."""
    return _replay(spark, root, SEASONS_ONLY).new_seasons()


def select_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the stored seasons of its tournament the matches step works on."""
    return _replay(spark, root, SEASONS_ONLY).select_seasons.select(
        "run_id", "id", "tournament_name", "url", "season_prefix", "start_year")


def flag_current_season(spark: SparkSession, root: str) -> DataFrame:
    """Per run, whether each selected season has the numerically largest id."""
    return _replay(spark, root, SEASONS_ONLY).flag_current_season()


def latest_seasons(spark: SparkSession, root: str) -> DataFrame:
    """One current row per tournament season from all stored season rows."""
    return reports.latest_seasons(_replay(spark, root, SEASONS_ONLY))


def season_month_plan(spark: SparkSession, root: str) -> DataFrame:
    """Months whose fixture feeds should be captured for each known season."""
    return reports.season_month_plan(_replay(spark, root, SEASONS_ONLY))


# ---- matches -----------------------------------------------------------------

def extract_month_key(spark: SparkSession, root: str) -> DataFrame:
    """Month key and season id of each captured fixture-feed URL."""
    return _replay(spark, root).month_keys


def dedupe_month_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The first feed URL per capture and month, with the month's storage path."""
    return _replay(spark, root).month_feeds


def explode_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed match of each chosen monthly feed."""
    return _replay(spark, root, FEEDS_ONLY).fixtures


def feed_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Keys and JSON types of fixture elements across all feeds."""
    return ff.feed_key_inventory(_replay(spark, root, FEEDS_ONLY).fixtures)


def build_monthly_matches(spark: SparkSession, root: str) -> DataFrame:
    """The monthly fixture table: every feed key but incidents and bets as a column."""
    r = _replay(spark, root, FEEDS_ONLY)
    columns = ff.monthly_columns(ff.feed_key_inventory(r.fixtures))
    return ff.build_monthly_matches(r.fixtures, columns)


def build_season_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each listed match routed to its storage path, live-page URL, month and season."""
    return _replay(spark, root, FEEDS_ONLY).season_matches_all


def new_months(spark: SparkSession, root: str) -> DataFrame:
    """Months each run would store per season under the three storage modes."""
    return _replay(spark, root, SEASONS_AND_FEEDS).new_months()


def matches_step(spark: SparkSession, root: str) -> DataFrame:
    """Season-match rows each run stores for the months it keeps.

    The monthly fixtures and what was rejected are stored first: a month counts as done once its season matches are.
    """
    r, store = _replay(spark, root, SEASONS_AND_FEEDS), scratch_path(spark, "stored")
    tables.write_run_partition(ingest.monthly_rows(r), store, "monthly_matches")
    tables.write_run_partition(_rejects(r, "matches"), store, "rejects")
    return _stored(r.matches_step.drop("run_key"), "season_matches", store)


def rescheduled_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches listed under more than one month."""
    return ff.rescheduled_matches(_replay(spark, root, FEEDS_ONLY).season_matches_all)


def missing_month_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Planned season months with no captured fixture feed yet."""
    return reports.missing_month_feeds(_replay(spark, root, SEASONS_AND_FEEDS))


def latest_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """One current fixture row per match id, the newest stored row winning."""
    return reports.latest_fixtures(_replay(spark, root, SEASONS_AND_FEEDS))


def kickoff_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches whose kick-off text changed from one stored row to the next."""
    return reports.kickoff_changes(_replay(spark, root, SEASONS_AND_FEEDS))


# ---- events ------------------------------------------------------------------

_WORK = ["run_id", "match_id", "match_path", "match_url", "date", "season_id"]


def match_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the stored matches of its tournament's stored seasons."""
    return _replay(spark, root, SEASONS_AND_FEEDS).match_worklist.select(*_WORK)


def worklist_by_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Work lists of runs scoped to a month range."""
    return _replay(spark, root, SEASONS_AND_FEEDS).worklist_for("range").select(*_WORK)


def worklist_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Work lists of runs scoped to one season."""
    return _replay(spark, root, SEASONS_AND_FEEDS).worklist_for("season").select(*_WORK)


def worklist_by_match(spark: SparkSession, root: str) -> DataFrame:
    """Work lists of runs scoped to one match."""
    return _replay(spark, root, SEASONS_AND_FEEDS).worklist_for("match").select(*_WORK)


def attach_start_time(spark: SparkSession, root: str) -> DataFrame:
    """Each work-list match with its kick-off text as stored up to the run."""
    r = _replay(spark, root, SEASONS_AND_FEEDS)
    return r.attach_start_time(r.match_worklist).select("run_id", "match_path", "match_id", "starttime")


def filter_played_matches(spark: SparkSession, root: str) -> DataFrame:
    """Whether each work-list match was played by the run's clock, or has a malformed kick-off."""
    return reports.filter_played_matches(_replay(spark, root, SEASONS_AND_FEEDS))


def list_stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Matches with a stored events.json document, from the store listing."""
    return _listed(Inputs.load(spark, root).object_listing)


def pending_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the played, scoped matches with no stored document (or all played ones when forced)."""
    return _replay(spark, root).pending_matches().select(*_WORK, "starttime")


def extract_embedded_script(spark: SparkSession, root: str) -> DataFrame:
    """The match payload of each captured live page, or why there is none."""
    return lp.extract_embedded_script(_replay(spark, root).pages(LIVE))


def parse_embedded_json(spark: SparkSession, root: str) -> DataFrame:
    """The match document read from each payload, or bad_json."""
    return lp.parse_embedded_json(lp.extract_embedded_script(_replay(spark, root).pages(LIVE)))


def match_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each pending match with the live page used and its document or failure reason."""
    return reports.match_documents(_replay(spark, root))


def classify_match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one outcome (status, reason) per scoped work-list match of every run."""
    return _replay(spark, root).classified.select("run_id", "match_path", "match_id", "status", "reason")


def events_step(spark: SparkSession, root: str) -> DataFrame:
    """Match documents each run saves. Each is written as a file, and every outcome to the scrape_runs table."""
    r, store = _replay(spark, root), scratch_path(spark, "stored")
    docs.write_match_documents(reports.final_documents(r), f"{store}/documents")
    audit = reports.scrape_runs_audit(r)
    tables.write_run_partition(audit.withColumn("run_id", F.col("scrape_run_id")), store, "scrape_runs")
    return r.events_step().drop("run_key")


def scrape_runs_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per scoped work-list match per run (the scrape_runs table)."""
    rows = reports.scrape_runs_audit(_replay(spark, root))
    return _stored(rows.withColumn("run_id", F.col("scrape_run_id")), "scrape_runs").drop("run_id")


def _saved_documents(r: Replay) -> DataFrame:
    """The saved match documents as a table; an ingest stores the same (``ingest.stored_documents``)."""
    return materialize(reports.saved_documents(r), "match_documents")


def match_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of all saved match documents as a stored table of typed columns."""
    return _stored(md.match_events(_saved_documents(_replay(spark, root))), "match_events")


def document_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events of each saved match document, counted by type."""
    return md.document_event_counts(_saved_documents(_replay(spark, root)))


def documents_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents of no use: empty, of another match, or without events."""
    r = _replay(spark, root)
    return _unusable_documents(r, _saved_documents(r))


def _unusable_documents(r: Replay, documents: DataFrame) -> DataFrame:
    return md.documents_to_refetch(reports.document_index(r), r.stored_listing, documents)


def next_visits(spark: SparkSession, root: str) -> DataFrame:
    """Pages that the next capture should visit, and why, given all that runs have stored."""
    r = _replay(spark, root)
    return reports.next_visits(r, _unusable_documents(r, _saved_documents(r)))


def expected_goals(spark: SparkSession, root: str) -> DataFrame:
    """Every shot's chance of becoming a goal, learned from all shots by distance and angle."""
    taken = materialize(md.shots(md.match_events(_saved_documents(_replay(spark, root)))), "shots")
    return md.add_goal_chances(taken, materialize(md.learn_goal_chances(taken), "goal_chances"))


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each player's matches, passes, shots, goals and expected goals by season."""
    r = _replay(spark, root)
    documents = _saved_documents(r)
    unusable = materialize(_unusable_documents(r, documents), "unusable")
    return md.player_season_stats(documents, unusable, materialize(md.learn_goal_chances(md.shots(md.match_events(documents))), "goal_chances"))


def document_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Fields in which a saved match document disagrees with the stored fixture of its match."""
    r = _replay(spark, root)
    monthly = _stored_fixtures(r).read_sql("SELECT * FROM monthly_matches")
    return md.document_mismatches(_saved_documents(r), md.newest_fixtures(monthly))


def expected_threat(spark: SparkSession, root: str) -> DataFrame:
    """Every pass with how likely play leads to a goal from where it starts and from where it ends."""
    made = materialize(md.moves(materialize(md.match_events(_saved_documents(_replay(spark, root))).drop("qualifiers"), "events")), "moves")
    return md.value_passes(made, materialize(md.learn_zone_values(made), "zone_values"))


def document_index(spark: SparkSession, root: str) -> DataFrame:
    """Every match path holding a document after all runs, with its origin."""
    return reports.document_index(_replay(spark, root))


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season: matches stored, pending, not yet played or with unreadable kick-off."""
    return reports.season_coverage(_replay(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Items found, saved, skipped and failed per run and step."""
    return reports.run_summary(_replay(spark, root))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Captured items extraction cannot use, each with a reason."""
    return _stored(_rejects(_replay(spark, root), "seasons", "matches"), "rejects").select(*reports.REJECT_COLUMNS)


def restart_run(spark: SparkSession, root: str) -> DataFrame:
    """Runs submitted more than once: the attempt kept and the captures it replaces.

    All runs are stored by their first attempts. Then the later attempts replace those partitions, and no others.
    """
    inputs, store = Inputs.load(spark, root), scratch_path(spark, "ingest")
    first = inputs.run_requests.groupBy("run_id").agg(F.min("attempt").alias("attempt"))
    ingest.ingest_runs(replace(inputs, run_requests=inputs.run_requests.join(first, ["run_id", "attempt"], "left_semi")), store)
    ingest.ingest_runs(inputs, store)
    return reports.restart_run(_replay(spark, root))


def stored_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows each run keeps in each stored table, and the rows that its restarts replaced."""
    return attempts.stored_table_history(Inputs.load(spark, root), scratch_path(spark, "history"))


def approx_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct response URLs per tournament and step."""
    return reports.approx_distinct_urls(_replay(spark, root))


def approx_body_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Body-length percentiles per step and page kind."""
    return reports.approx_body_size_quantiles(_replay(spark, root))


# ---- stored tables and documents -----------------------------------------------

def _capture_schema(spark: SparkSession, root: str):
    return _capture_rows(spark, root).drop("run_id").schema


def scan_run_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Captures stored as a run-partitioned table, read back with run_id as text."""
    store = scratch_path(spark, "stored")
    tables.write_run_partition(_capture_rows(spark, root), store, "captures")
    return tables.scan_run_partitions(spark, store, "captures", _capture_schema(spark, root)) \
        .select(*CAPTURE_COLUMNS)


def write_run_partition(spark: SparkSession, root: str) -> DataFrame:
    """Captures written per run, the first run written again and an empty run, read back.

    All runs go out in one partitioned write (each run replaces only its own
    partition); the first run by earliest capture is then written again, and
    an empty frame under its own run id writes nothing.
    """
    store = scratch_path(spark, "stored")
    rows = _capture_rows(spark, root)
    tables.write_run_partition(rows, store, "captures")
    first = rows.groupBy("run_id").agg(F.min("captured_at").alias("t")).orderBy("t", "run_id").first()
    if first is not None:
        tables.write_run_partition(rows.where(F.col("run_id") == first.run_id), store, "captures")
    tables.write_run_partition(rows.limit(0), store, "captures", run_id="empty-run")
    return tables.scan_run_partitions(spark, store, "captures", _capture_schema(spark, root)) \
        .select(*CAPTURE_COLUMNS)


def sql_over_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tournaments looked up by bound name through SQL over the registered views."""
    tournaments = Inputs.load(spark, root).tournaments
    store = tables.StoredTables(spark, scratch_path(spark, "stored"), ingest.STORED_SCHEMAS,
                                extra={"tournaments": tournaments})
    query = "SELECT tournament_name, tournament_url FROM tournaments WHERE tournament_name = :name"
    names = [row.tournament_name for row in tournaments.select("tournament_name").collect()]  # a fixed, small table
    found = [store.read_sql(query, {"name": name}) for name in names]
    return reduce(DataFrame.unionByName, found, tournaments.select("tournament_name", "tournament_url").limit(0))


def write_match_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every run's final documents written as files, then read back from the folder."""
    final = reports.final_documents(_replay(spark, root))
    folder = scratch_path(spark, "documents")
    docs.write_match_documents(final, folder)
    written = docs.list_document_files(spark, folder, with_content=True).select("match_path", "document")
    return written.join(final.select("match_path", "run_id", "created_ts"), "match_path", "left") \
        .select("match_path", "document", "run_id", "created_ts")


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """All runs replayed and stored; rows per stored table and run."""
    return ingest.incremental_ingest(Inputs.load(spark, root), scratch_path(spark, "ingest"))


def ingest_new_runs(spark: SparkSession, root: str) -> DataFrame:
    """What the runs from May 2025 on add to a store that holds all earlier ones.

    The earlier runs are ingested first. The later ones then start from the
    stored tables and documents, and read only their own captures.
    """
    inputs, store = Inputs.load(spark, root), scratch_path(spark, "ingest")
    ingest.ingest_runs(inputs, store, before=NEW_RUNS_FROM)
    added = ingest.ingest_runs(inputs, store)
    if added is None:
        return spark.createDataFrame([], "run_id string, item string, path string, created_ts timestamp")
    return ingest.added_items(added)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each season's league table, by SQL over the stored monthly fixtures and their feed columns."""
    return _stored_fixtures(_replay(spark, root, SEASONS_AND_FEEDS)).read_sql(standings.SEASON_STANDINGS)


def _stored_fixtures(r: Replay) -> tables.StoredTables:
    """The monthly fixtures of all runs as a stored table, with teams and scores."""
    spark, store = r.inputs.spark, scratch_path(r.inputs.spark, "stored")
    tables.write_run_partition(ingest.monthly_rows(r), store, "monthly_matches")
    return tables.StoredTables(spark, store, {"monthly_matches": standings.MONTHLY_WITH_SCORES})


# ---- streaming -------------------------------------------------------------------

def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return st.stream_of(spark, table_source(root, name), read_table(spark, root, name).schema)


def stream_flatten_network_log(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "flattened_log")
    st.flatten_log_stream(_stream(spark, root, "network_log"), out, out + "_checkpoint")
    return st.flattened_log(spark, out)


def stream_response_counts(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "response_counts")
    st.response_counts_stream(_stream(spark, root, "network_log"), Inputs.load(spark, root).captures,
                              out, out + "_checkpoint")
    return st.response_counts(spark, out)


def stream_live_page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "live_outcomes")
    inputs = st.live_outcome_inputs(_stream(spark, root, "captures"), _stream(spark, root, "network_log"),
                                    _stream(spark, root, "response_bodies"))
    st.live_outcomes_stream(inputs, out, out + "_checkpoint")
    return st.live_outcomes(spark, out)
