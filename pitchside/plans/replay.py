"""The seasons -> matches -> events steps of every run, as one DataFrame plan.

Each run reads what it and earlier runs stored. Because the first run to
produce an item always stores it, every "already stored?" test becomes a
comparison with the smallest run key among the item's producers, and every
"newest stored row as of run r" lookup becomes a join on the item key against
version validity intervals. Work grows with captures, fixtures and work-list
rows; nothing loops over runs or collects to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside import DEFAULT_SITE_ROOT
from pitchside.functions.columns import (
    FEED, LIVE, SEASON_PAGE, blank_to_null, kickoff_is_bad, parse_kickoff, run_key,
)
from pitchside.operators import fixture_feeds as ff
from pitchside.operators import live_pages as lp
from pitchside.operators import pages as pg
from pitchside.operators import responses as rs
from pitchside.operators import season_pages as sp
from pitchside.operators.history import first_key, valid_at, with_validity
from pitchside.session import LIST_TASK_SIZE, materialize, task_sizes
from pitchside.sources.inputs import Inputs

WORKLIST_COLUMNS = ["match_id", "match_path", "match_url", "date", "season_id"]
# Columns of a run (r) and of an available match (a) that make a row of its work list.
WORKLIST_ROW = ["r.run_id", *(f"a.{c}" for c in WORKLIST_COLUMNS),
                "r.run_key", "r.as_of", "r.attempt", "r.tournament_name", "r.force_events", "r.scope"]
SCOPES = ("range", "season", "match", "all")
# Columns of a run (r) and of the season version (v) that it selects.
SELECTED_SEASON = ["r.run_id", "v.id", "r.tournament_name", "v.url", "v.season_prefix", "v.start_year",
                   "r.attempt", "r.run_key", "r.as_of", "r.force_matches"]


def resolve_runs(run_requests: DataFrame, tournaments: DataFrame) -> DataFrame:
    """One row per run: its kept attempt, clock, scope and force cascade.

    The highest attempt is the one that counts; its ``started_at`` is the run's
    clock (``as_of``). A full date range wins over a season, which wins over a
    match. Forcing seasons forces matches, and forcing either forces events.
    """
    latest = (
        run_requests.distinct()
        .groupBy("run_id")
        .agg(F.max_by(F.struct(*[c for c in run_requests.columns if c != "run_id"]), "attempt").alias("r"))
        .select("run_id", "r.*")
    )
    known = F.broadcast(tournaments.select("tournament_name").distinct().withColumn("known", F.lit(True)))
    start, end = blank_to_null(F.col("start_date")), blank_to_null(F.col("end_date"))
    season, match = blank_to_null(F.col("season")), blank_to_null(F.col("match"))
    scope = (F.when(start.isNotNull() & end.isNotNull(), "range")
             .when(season.isNotNull(), "season").when(match.isNotNull(), "match").otherwise("all"))
    force_seasons = F.coalesce("force_refresh_seasons", F.lit(False))
    force_matches = force_seasons | F.coalesce("force_refresh_matches", F.lit(False))
    force_events = force_matches | F.coalesce("force_refresh_events", F.lit(False))
    return (
        latest.join(known, "tournament_name", "left")
        .select(
            "run_id", "attempt", F.col("started_at").alias("as_of"),
            "tournament_name", "tournament_url",
            F.coalesce("known", F.lit(False)).alias("known"),
            scope.alias("scope"),
            F.when(scope == "range", _month_of(start)).alias("range_from"),
            F.when(scope == "range", _month_of(end)).alias("range_to"),
            season.alias("season"), match.alias("match"),
            force_seasons.alias("force_seasons"), force_matches.alias("force_matches"),
            force_events.alias("force_events"),
        )
        .withColumn("run_key", run_key(F.col("as_of"), F.col("run_id")))
    )


def _month_of(date_text: Column) -> Column:
    """``yyyyMM`` of a ``yyyy-MM-dd`` bound: dashes removed, first six characters."""
    return F.substring(F.regexp_replace(date_text, "-", ""), 1, 6)


def list_stored_documents(listing: DataFrame) -> DataFrame:
    """Matches with a stored ``events.json``, from one listing of the store.

    Only keys ending exactly in ``/events.json`` count, whatever their size;
    temporary names, other letter cases, screenshots and folder markers do not.
    """
    suffix = "/events.json"
    path = F.expr(f"left(key, length(key) - {len(suffix)})")
    segment = F.substring_index(path, "/", -1)
    return (
        listing.where(F.col("key").endswith(suffix))
        .select(path.alias("match_path"),
                F.when(segment.rlike(r"^\d+$"), segment.try_cast("bigint")).alias("match_id"),
                "size", "last_modified")
    )


@dataclass(frozen=True)
class StoredState:
    """Rows that earlier runs stored, each with its ``run_key``: the starting state of a replay of later runs."""

    seasons: DataFrame
    season_matches: DataFrame
    monthly_matches: DataFrame
    saved_documents: DataFrame


class Replay:
    """Lazy, shared DataFrames for every step of every run.

    Attributes are built on first use and reused, so a job that needs several
    of them plans each once.
    """

    def __init__(self, inputs: Inputs, site_root: str = DEFAULT_SITE_ROOT, min_year: int = sp.MIN_START_YEAR,
                 page_kinds: frozenset[str] | None = None, stored: StoredState | None = None):
        self.inputs = inputs
        # What runs outside ``inputs`` have stored; None means that there are none.
        self.stored = stored
        self.site_root = site_root
        self.min_year = min_year
        # Page kinds whose bodies are read and parsed; None means all of them.
        # A job that needs only season pages or feeds never touches live pages.
        self.page_kinds = page_kinds

    def _with_stored(self, rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
        """Rows of this replay's runs, and what earlier runs stored of the same kind."""
        rows = rows.select(*columns)
        return rows if self.stored is None else rows.unionByName(getattr(self.stored, table).select(*columns))

    # ---- runs and captures -------------------------------------------------

    @cached_property
    def runs(self) -> DataFrame:
        return resolve_runs(self.inputs.run_requests, self.inputs.tournaments)

    @cached_property
    def capture_runs(self) -> DataFrame:
        """Each capture with its run's tournament."""
        return self.inputs.captures.join(
            self.runs.select("run_id", "tournament_name", "tournament_url"), "run_id", "left")

    @cached_property
    def latest_captures(self) -> DataFrame:
        return rs.latest_capture_per_url(self.inputs.captures)

    def _kept_attempt_captures(self, step: str) -> DataFrame:
        """Captures of a step from each run's kept attempt, the latest per URL."""
        return (
            self.latest_captures.where(F.col("step") == step)
            .join(self.runs.select("run_id", "attempt"), ["run_id", "attempt"], "left_semi")
            .select("run_id", "attempt", "visited_url", "capture_id")
        )

    # ---- captured responses --------------------------------------------------

    @cached_property
    def targets(self) -> DataFrame:
        return materialize(
            rs.target_responses(self.inputs.network_log, self.inputs.captures, self.site_root), "targets")

    def target_urls(self, kind: str) -> DataFrame:
        return rs.filter_target_urls(self.targets, kind)

    @cached_property
    def selected(self) -> DataFrame:
        return rs.select_responses(self.targets)

    @cached_property
    def winning_responses(self) -> DataFrame:
        return materialize(rs.winning_responses(self.selected, self.inputs.response_bodies), "winning_responses")

    @cached_property
    def first_responses(self) -> DataFrame:
        return rs.fetch_bodies(self.winning_responses, self.inputs.response_bodies)

    def pages(self, kind: str) -> DataFrame:
        """Winning responses of one kind, with their raw body."""
        return self.first_responses.where(F.col("kind") == kind)

    def _parse(self, winners: DataFrame, name: str) -> DataFrame:
        """Winning pages reduced to their extracted parts."""
        return materialize(pg.parse_pages(rs.fetch_bodies(winners, self.inputs.response_bodies)), name)

    @cached_property
    def parsed_pages(self) -> DataFrame:
        """Every winning season page and feed, parsed in one pass."""
        kinds = {SEASON_PAGE, FEED} if self.page_kinds is None else self.page_kinds - {LIVE}
        return self._parse(self.winning_responses.where(F.col("kind").isin(*sorted(kinds))), "parsed_pages")

    @cached_property
    def parsed_live_pages(self) -> DataFrame:
        """Every winning live page, whether or not a run has use for it (see ``visited_documents``)."""
        return self._parse(self.winning_responses.where(F.col("kind") == LIVE), "parsed_live_pages")

    def parsed(self, kind: str) -> DataFrame:
        if self.page_kinds is not None and kind not in self.page_kinds:
            raise ValueError(f"page kind {kind!r} was not requested for this replay")
        return self.parsed_live_pages if kind == LIVE else self.parsed_pages.where(F.col("kind") == kind)

    # ---- seasons -------------------------------------------------------------

    @cached_property
    def season_options(self) -> DataFrame:
        return sp.extract_season_options(self.parsed(SEASON_PAGE).select("capture_id", "options"))

    @cached_property
    def parsed_options(self) -> DataFrame:
        return sp.parse_season_options(self.season_options, self.min_year)

    @cached_property
    def built_seasons(self) -> DataFrame:
        return sp.build_seasons(self.parsed_options, self.capture_runs)

    @cached_property
    def extracted_seasons(self) -> DataFrame:
        """Seasons each run extracts from its kept attempt's latest season page."""
        page = (
            self.latest_captures.where(F.col("step") == "seasons")
            .join(self.runs.select("run_id", "attempt"), ["run_id", "attempt"])
            .groupBy("run_id").agg(F.max("capture_id").alias("capture_id"))
        )
        return (
            page.join(self.built_seasons.drop("tournament_name"), "capture_id")
            .join(self.runs.select("run_id", "run_key", "as_of", "tournament_name", "force_seasons"), "run_id")
        )

    @cached_property
    def season_first(self) -> DataFrame:
        return first_key(self._with_stored(self.extracted_seasons, "seasons", ["tournament_name", "id", "run_key"]),
                         ["tournament_name", "id"], "first_key")

    @cached_property
    def seasons_step(self) -> DataFrame:
        """Season rows each run stores: new to the tournament, or all when forced."""
        return materialize(
            self.extracted_seasons.join(self.season_first, ["tournament_name", "id"], "left")
            .where(F.col("force_seasons") | F.coalesce(F.col("first_key") >= F.col("run_key"), F.lit(True)))
            .select("id", "url", "season_prefix", "tournament_prefix", "tournament_name", "start_year",
                    F.col("as_of").alias("created_ts"), "run_id", "run_key"),
            "seasons_step")

    def new_seasons(self) -> DataFrame:
        """Seasons to store per run under each of the three storage modes."""
        e = self.extracted_seasons.join(self.season_first, ["tournament_name", "id"])
        tournament_first = first_key(self.extracted_seasons, ["tournament_name"], "t_first")
        e = e.join(tournament_first, "tournament_name")
        earlier = F.col("first_key") < F.col("run_key")
        modes = [
            ("incremental", ~earlier),
            ("skip_if_present", ~(F.col("t_first") < F.col("run_key"))),
            ("force", F.lit(True)),
        ]
        return _by_mode(e, modes, ["run_id", "tournament_name", "id"])

    @cached_property
    def season_versions(self) -> DataFrame:
        """Every stored row of each season, and from when to when it is the newest."""
        stored = self._with_stored(self.seasons_step, "seasons",
                                   ["tournament_name", "id", "url", "season_prefix", "start_year", "run_key"])
        return with_validity(stored, ["tournament_name", "id"])

    @cached_property
    def select_seasons(self) -> DataFrame:
        """Per run, its tournament's stored seasons as of the run, newest row per id."""
        versions = self.season_versions.alias("v")
        runs = self.runs.alias("r")
        cond = (
            (F.col("r.tournament_name") == F.col("v.tournament_name"))
            & valid_at(F.col("v.run_key"), F.col("v.valid_to"), F.col("r.run_key"))
            & (F.col("r.season").isNull() | (F.col("v.id") == F.col("r.season")))
        )
        return runs.join(versions, cond).select(*SELECTED_SEASON)

    def flag_current_season(self) -> DataFrame:
        """The selected season with the numerically largest id is current."""
        numeric = F.col("id").try_cast("bigint")
        top = self.select_seasons.groupBy("run_id").agg(F.max(numeric).alias("_top"))
        return (
            self.select_seasons.join(top, "run_id")
            .select("run_id", "id", F.coalesce(numeric == F.col("_top"), F.lit(False)).alias("is_current"))
        )

    # ---- matches -------------------------------------------------------------

    @cached_property
    def month_keys(self) -> DataFrame:
        return ff.extract_month_key(self.target_urls(FEED), self.inputs.captures)

    @cached_property
    def month_feeds(self) -> DataFrame:
        return ff.dedupe_month_feeds(self.month_keys, self.capture_runs)

    @cached_property
    def fixtures(self) -> DataFrame:
        feeds = self.month_feeds.join(
            self.parsed(FEED).select("capture_id", "url", "matches"), ["capture_id", "url"])
        # Feeds list many matches each, so tasks take few of them.
        with task_sizes(self.inputs.spark, least=LIST_TASK_SIZE):
            return materialize(ff.explode_fixtures(feeds.select("capture_id", "date", "season_id", "matches")),
                               "fixtures")

    @cached_property
    def season_matches_all(self) -> DataFrame:
        return ff.build_season_matches(self.fixtures, self.month_feeds, self.site_root)

    @cached_property
    def found_months(self) -> DataFrame:
        """Months each run finds for its selected seasons, from the season's capture."""
        return self.season_visits.join(self.month_feeds, "capture_id")

    @cached_property
    def season_visits(self) -> DataFrame:
        """The capture of each selected season that a run visited."""
        visits = self._kept_attempt_captures("matches").withColumnRenamed("visited_url", "url")
        return self.select_seasons.join(visits, ["run_id", "attempt", "url"]).select(
            "run_id", "run_key", "as_of", "force_matches", "capture_id")

    @cached_property
    def productive_first(self) -> DataFrame:
        """Per (season, month), the first run whose found feed lists a match."""
        listed = self.season_matches_all.select("capture_id", "date").distinct()
        found = self.found_months.join(listed, ["capture_id", "date"], "left_semi")
        return first_key(self._with_stored(found, "season_matches", ["season_id", "date", "run_key"]),
                         ["season_id", "date"], "first_key")

    @cached_property
    def kept_months(self) -> DataFrame:
        earlier = F.col("first_key") < F.col("run_key")
        return materialize(
            self.found_months.join(self.productive_first, ["season_id", "date"], "left")
            .where(F.col("force_matches") | F.coalesce(~earlier, F.lit(True))),
            "kept_months")

    def new_months(self) -> DataFrame:
        season_first = first_key(self.productive_first.withColumnRenamed("first_key", "run_key"),
                                 ["season_id"], "s_first")
        f = (self.found_months.join(self.productive_first, ["season_id", "date"], "left")
             .join(season_first, "season_id", "left"))
        modes = [
            ("incremental", F.coalesce(~(F.col("first_key") < F.col("run_key")), F.lit(True))),
            ("skip_if_present", F.coalesce(~(F.col("s_first") < F.col("run_key")), F.lit(True))),
            ("force", F.lit(True)),
        ]
        return _by_mode(f, modes, ["run_id", "season_id", "date"])

    @cached_property
    def matches_step(self) -> DataFrame:
        """Season-match rows each run stores for its kept months."""
        return (
            self.kept_months.select("run_id", "run_key", "as_of", "capture_id", "date")
            .join(self.season_matches_all, ["capture_id", "date"])
            .select("match_id", "match_path", "match_url", "date", "season_id",
                    F.col("as_of").alias("created_ts"), "run_id", "run_key")
        )

    def monthly_matches_step(self, columns: dict[str, ff.FeedColumn] | None = None) -> DataFrame:
        """Monthly fixture rows each run stores for its kept months."""
        if columns is None:
            columns = ff.monthly_columns(ff.feed_key_inventory(self.fixtures))
        monthly = ff.build_monthly_matches(self.fixtures, columns)
        return (
            self.kept_months.select("run_id", "as_of", "capture_id", "date")
            .join(monthly, ["capture_id", "date"])
            .withColumn("created_ts", F.col("as_of")).drop("as_of")
        )

    @cached_property
    def stored_fixtures(self) -> DataFrame:
        """(id, starttime, date, season_id) rows stored by each run, ids non-null."""
        fx = self.fixtures.where(F.col("id").isNotNull())
        starttime = F.element_at(F.map_values(F.map_filter(
            F.from_json("fixture", "map<string,string>"), lambda k, v: F.lower(k) == "starttime")), 1)
        return (
            self.kept_months.select("run_id", "run_key", "as_of", "capture_id", "date")
            .join(fx.select("capture_id", "date", "id", "season_id", starttime.alias("starttime")),
                  ["capture_id", "date"])
        )

    # ---- events --------------------------------------------------------------

    @cached_property
    def match_first(self) -> DataFrame:
        """Each stored season match with the first run that stored it."""
        return first_key(self._with_stored(self.matches_step, "season_matches", [*WORKLIST_COLUMNS, "run_key"]),
                         WORKLIST_COLUMNS, "sm_key")

    @cached_property
    def available_matches(self) -> DataFrame:
        """Each stored season match with its tournament and the first run that sees it."""
        seasons = self.season_first.withColumnRenamed("id", "season_id")
        return materialize(self.match_first.join(seasons, "season_id").select(
            "tournament_name", *WORKLIST_COLUMNS, F.greatest("sm_key", "first_key").alias("avail_key")), "available")

    def _sees_match(self) -> Column:
        """Whether a run (r) finds an available match (a) in the stored tables."""
        return (F.col("r.tournament_name") == F.col("a.tournament_name")) & (F.col("a.avail_key") <= F.col("r.run_key"))

    def _worklist(self, scope_filter: Column | None) -> DataFrame:
        r, a = self.runs.alias("r"), self.available_matches.alias("a")
        cond = self._sees_match()
        if scope_filter is not None:
            cond = cond & scope_filter
        return r.join(a, cond).select(*WORKLIST_ROW)

    @cached_property
    def match_worklist(self) -> DataFrame:
        return self._worklist(None)

    def worklist_for(self, scope: str) -> DataFrame:
        return self._worklist((F.col("r.scope") == scope) & _scope_condition(scope))

    @cached_property
    def scoped_worklist(self) -> DataFrame:
        """One join per scope, so that a run for one season or match meets no other rows."""
        parts = [self.worklist_for(scope) for scope in SCOPES]
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def kickoff_versions(self) -> DataFrame:
        """Every stored kick-off text of each match, and from when to when it is the newest."""
        per_run = (
            self._with_stored(self.stored_fixtures, "monthly_matches", ["id", "starttime", "run_key"])
            .groupBy("id", "run_key")
            .agg(F.max("starttime").alias("starttime"))
        )
        return with_validity(per_run, ["id"])

    def attach_start_time(self, worklist: DataFrame) -> DataFrame:
        """Kick-off text of each work-list match, from the newest stored fixture row."""
        versions = self.kickoff_versions.alias("v")
        w = worklist.alias("w")
        cond = (F.col("w.match_id") == F.col("v.id")) & valid_at(
            F.col("v.run_key"), F.col("v.valid_to"), F.col("w.run_key"))
        return w.join(versions, cond, "left").select("w.*", "v.starttime")

    @cached_property
    def played_scoped(self) -> DataFrame:
        """Scoped work list with kick-off, the malformed flag and the played flag."""
        return with_played(self.attach_start_time(self.scoped_worklist))

    @cached_property
    def stored_listing(self) -> DataFrame:
        return list_stored_documents(self.inputs.object_listing)

    @cached_property
    def live_documents(self) -> DataFrame:
        """Document and reason per (capture, live URL) with a body, parsed once."""
        return self.parsed(LIVE).select("capture_id", "url", "doc", "reason")

    @cached_property
    def visited_matches(self) -> DataFrame:
        """Scoped work-list rows whose match the run has visited, with the visit that counts.

        These start from the visits, so their number follows the captures. The work lists grow with runs times matches.
        """
        visits = self._kept_attempt_captures("events").select("run_id", "capture_id", F.col("visited_url").alias("match_url"))
        r, a = self.runs.join(visits, "run_id").alias("r"), self.available_matches.alias("a")
        in_scope = reduce(Column.__or__, ((F.col("r.scope") == scope) & _scope_condition(scope) for scope in SCOPES))
        rows = r.join(a, self._sees_match() & (F.col("r.match_url") == F.col("a.match_url")) & in_scope)
        return materialize(rows.select(*WORKLIST_ROW, "r.capture_id"), "visited_matches")

    @cached_property
    def visited_documents(self) -> DataFrame:
        """``live_documents`` of the pages that count for ``visited_matches``.

        Live pages are the bulk of the bodies and take longest to parse. Those of other visits, and those
        that a visit saw before its last one, can't become a run's document.
        """
        visits = self.visited_matches.select("capture_id").distinct()
        wanted = lp.last_live_pages(self.target_urls(LIVE).join(visits, "capture_id", "left_semi"))
        winners = self.winning_responses.where(F.col("kind") == LIVE).join(wanted, ["capture_id", "url"], "left_semi")
        return self._parse(winners, "visited_pages").select("capture_id", "url", "doc", "reason")

    @cached_property
    def visit_outcomes(self) -> DataFrame:
        """The live page of each visit in ``visited_matches``, and why it is unusable, if it is."""
        visits = self.visited_matches.select("run_id", "match_url", "capture_id").distinct()
        outcomes = lp.live_page_outcomes(visits, self.target_urls(LIVE), self.visited_documents.drop("doc"))
        return materialize(outcomes.select("run_id", "match_url", "capture_id", "url", "reason"), "visit_outcomes")

    @cached_property
    def usable_visits(self) -> DataFrame:
        """Played scoped rows whose visit found a usable page: all that a run could save."""
        usable = self.visit_outcomes.where(F.col("reason").isNull()).select("run_id", "match_url", "url")
        rows = self.visited_matches.join(usable, ["run_id", "match_url"])
        return materialize(with_played(self.attach_start_time(rows)).where("played"), "usable_visits")

    @cached_property
    def first_saved(self) -> DataFrame:
        """Per match path, the first run that could save its document."""
        return first_key(self._with_stored(self.usable_visits, "saved_documents", ["match_path", "run_key"]), ["match_path"], "saved_key")

    def _with_stored_flag(self, rows: DataFrame) -> DataFrame:
        """Add whether a run finds the row's document stored and leaves it as it is (``scraped``)."""
        listed = self.stored_listing.select("match_path", F.lit(True).alias("listed")).distinct()
        stored = F.coalesce("listed", F.lit(False)) | F.coalesce(F.col("saved_key") < F.col("run_key"), F.lit(False))
        return (rows.join(listed, "match_path", "left").join(self.first_saved, "match_path", "left")
                .withColumn("scraped", ~F.col("force_events") & stored).drop("listed", "saved_key"))

    @cached_property
    def saved(self) -> DataFrame:
        """The rows of ``classified`` whose document is saved, found without the rest of the work lists."""
        return materialize(self._with_stored_flag(self.usable_visits).where(~F.col("scraped")), "saved")

    @cached_property
    def classified(self) -> DataFrame:
        """Exactly one outcome per scoped work-list row of every run."""
        rows = self._with_stored_flag(self.played_scoped.join(self.visit_outcomes, ["run_id", "match_url"], "left"))
        page = F.coalesce("reason", F.when(F.col("capture_id").isNull(), F.lit("no_response")))
        status = (
            F.when(F.col("bad"), "failed").when(~F.col("played") | F.col("scraped"), "skipped")
            .when(page.isNotNull(), "failed").otherwise("saved")
        )
        reason = (
            F.when(F.col("bad"), "bad_starttime").when(~F.col("played"), "not_yet_played")
            .when(F.col("scraped"), "already_scraped").otherwise(page)
        )
        return materialize(rows.withColumns({"status": status, "reason": reason}).drop("scraped"), "classified")

    def pending_matches(self) -> DataFrame:
        """Played, scoped matches with no stored document (or forced)."""
        c = self.classified
        return c.where(F.col("played") & ~((F.col("status") == "skipped")))

    def events_step(self) -> DataFrame:
        """Saved match documents per run."""
        return self.saved.join(self.visited_documents.select("capture_id", "url", "doc"), ["capture_id", "url"]) \
            .select("run_id", "match_path", "match_id", "capture_id", "url", F.to_json("doc").alias("document"),
                    F.col("as_of").alias("created_ts"), "run_key")


def _by_mode(df: DataFrame, modes: list[tuple[str, Column]], columns: list[str]) -> DataFrame:
    """One copy of each row per storage mode whose keep-condition holds."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in modes])
    return (
        df.select(*columns, F.explode(arr).alias("mode"))
        .where(F.col("mode").isNotNull())
        .select("run_id", "mode", *[c for c in columns if c != "run_id"])
        .distinct()
    )


def _scope_condition(scope: str) -> Column:
    if scope == "range":
        return F.col("a.date").between(F.col("r.range_from"), F.col("r.range_to"))
    if scope == "season":
        return F.col("a.season_id") == F.col("r.season")
    if scope == "match":
        return F.col("a.match_id") == F.col("r.match").try_cast("bigint")
    return F.lit(True)


def with_played(rows: DataFrame) -> DataFrame:
    """Add the kick-off as an instant, whether its text is malformed, and whether the run's clock is past it."""
    kickoff = parse_kickoff(F.col("starttime"))
    missing = F.col("starttime").isNull() | (F.col("starttime") == "")
    bad = kickoff_is_bad(F.col("starttime"))
    played = F.when(bad, F.lit(None).cast("boolean")).when(missing, F.lit(True)).otherwise(kickoff < F.col("as_of"))
    return rows.withColumn("kickoff", kickoff).withColumn("bad", bad).withColumn("played", played)
