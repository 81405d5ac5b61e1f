"""Results derived from the replay: history views, audits, coverage and quality reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import FEED, SEASON_PAGE, kickoff_is_bad, parse_kickoff
from pitchside.operators.history import global_rank
from pitchside.plans.replay import Replay, with_played

# Months captured for a season without an override: August to May.
DEFAULT_MONTHS = (8, 9, 10, 11, 12, 1, 2, 3, 4, 5)
REJECT_COLUMNS = ["reason", "capture_id", "step", "url", "pos", "detail"]
# End of the captured period, the clock of the coverage report.
COVERAGE_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def run_entry_point(r: Replay) -> DataFrame:
    """Resolved runs with their 1-based order by (as_of, run_id)."""
    ranked = global_rank(r.runs.drop("run_key"), ["as_of", "run_id"], "run_order")
    return ranked.select("run_id", "attempt", "as_of", "tournament_name", "tournament_url", "known",
                         "scope", "range_from", "range_to", "season", "match",
                         "force_seasons", "force_matches", "force_events",
                         F.col("run_order").cast("int").alias("run_order"))


def latest_seasons(r: Replay) -> DataFrame:
    """One current row per (tournament, season id): the newest storing run wins."""
    return (
        r.seasons_step.groupBy("tournament_name", "id")
        .agg(F.max_by(F.struct("url", "season_prefix", "tournament_prefix", "start_year",
                               "created_ts", "run_id"), "run_key").alias("w"),
             F.count_distinct("run_id").alias("runs_seen"))
        .select("id", "w.url", "w.season_prefix", "w.tournament_prefix", "tournament_name",
                "w.start_year", "w.created_ts", "w.run_id", "runs_seen")
    )


def season_month_plan(r: Replay, default_months=DEFAULT_MONTHS) -> DataFrame:
    """Months whose fixture feeds should be captured, per known season.

    The override table is a fixed, small configuration table and is broadcast.
    """
    overrides = F.broadcast(r.inputs.month_overrides.select(F.col("season_id").alias("id"), "months"))
    months = F.coalesce("months", F.array(*[F.lit(m) for m in default_months]))
    plan = (
        latest_seasons(r).join(overrides, "id", "left")
        .select("tournament_name", F.col("id").alias("season_id"), "start_year",
                F.posexplode(months).alias("ord", "month"))
    )
    year = F.when(F.col("month") >= 8, F.col("start_year")).otherwise(F.col("start_year") + 1)
    return plan.select(
        "tournament_name", "season_id", F.col("month").cast("int").alias("month"), "start_year",
        F.col("ord").cast("int").alias("ord"),
        F.format_string("%04d%02d", year, F.col("month")).alias("date"),
    )


def missing_month_feeds(r: Replay) -> DataFrame:
    """Planned season months no captured fixture feed covers yet."""
    plan = season_month_plan(r)
    found = r.month_feeds.select("season_id", "date").distinct()
    captured = (
        r.inputs.captures.where(F.col("step") == "matches")
        .select(F.substring_index("visited_url", "/", -1).alias("season_id")).distinct()
        .withColumn("captured_season", F.lit(True))
    )
    return (
        plan.join(found, ["season_id", "date"], "left_anti")
        .join(captured, "season_id", "left")
        .select("tournament_name", "season_id", "date", "start_year",
                F.coalesce("captured_season", F.lit(False)).alias("captured_season"))
    )


def latest_fixtures(r: Replay) -> DataFrame:
    """One current fixture row per match id, as the kick-off lookup sees it."""
    return (
        r.stored_fixtures.groupBy("id")
        .agg(F.max_by(F.struct("starttime", "date", "season_id", "run_id", "as_of"),
                      F.struct("run_key", "starttime", "date")).alias("w"),
             F.count("*").alias("versions"))
        .select("id", "w.starttime", "w.date", "w.season_id", "w.run_id",
                F.col("w.as_of").alias("created_ts"), "versions")
    )


def kickoff_changes(r: Replay) -> DataFrame:
    """Stored matches whose kick-off text changed from one stored row to the next."""
    w = Window.partitionBy("id").orderBy(F.col("as_of"), F.col("run_id"), F.col("starttime").asc_nulls_first())
    rows = r.stored_fixtures.withColumn("old_starttime", F.lag("starttime").over(w)) \
        .withColumn("_n", F.row_number().over(w))
    return (
        rows.where((F.col("_n") > 1) & ~F.col("old_starttime").eqNullSafe(F.col("starttime")))
        .select("id", "run_id", F.col("as_of").alias("created_ts"), "old_starttime",
                F.col("starttime").alias("new_starttime"))
    )


def filter_played_matches(r: Replay) -> DataFrame:
    """Whether each work-list match was played by the run's clock."""
    rows = with_played(r.attach_start_time(r.match_worklist))
    return rows.select("run_id", "match_path", "match_id", "starttime", "kickoff", "bad", "played")


def match_documents(r: Replay) -> DataFrame:
    """Each pending match with the live page used and its document or failure reason."""
    pending = r.pending_matches()
    docs = r.visited_documents.select("capture_id", "url", "doc")
    return (
        pending.join(docs, ["capture_id", "url"], "left")
        .select("run_id", "match_path", "capture_id", "url",
                F.when(F.col("status") == "saved", F.to_json("doc")).alias("document"),
                F.when(F.col("status") == "failed", F.col("reason")).alias("reason"))
    )


def scrape_runs_audit(r: Replay) -> DataFrame:
    """One audit row per scoped work-list match per run (the scrape_runs table)."""
    return r.classified.select(
        F.col("run_id").alias("scrape_run_id"), F.col("tournament_name").alias("tournaments"),
        "season_id", "date", "match_id", "match_path",
        (F.col("status") == "saved").alias("is_scrapped"), "status", "reason",
        F.col("as_of").alias("created_ts"),
    )


def final_documents(r: Replay) -> DataFrame:
    """The document folder after all runs: the last saving run's document per path.

    The last run is chosen before any document is read.
    """
    return saved_documents(r).select("match_path", F.to_json("doc").alias("document"), "run_id", "created_ts")


def saved_documents(r: Replay) -> DataFrame:
    """As ``final_documents``, each document as a variant (``doc``) that jobs can read by path."""
    last = _last_saved(r).select("match_path", "w.*")
    return (last.join(r.visited_documents.select("capture_id", "url", "doc"), ["capture_id", "url"])
            .select("match_path", "run_id", "created_ts", "doc"))


def _last_saved(r: Replay) -> DataFrame:
    """Per match path, the last run that saved it (``w``)."""
    return r.saved.groupBy("match_path").agg(F.max_by(
        F.struct("run_id", F.col("as_of").alias("created_ts"), "capture_id", "url"), "run_key").alias("w"))


def document_index(r: Replay) -> DataFrame:
    """Every match path holding a document after all runs, with its origin."""
    saved = _last_saved(r).select("match_path", "w.run_id", "w.created_ts")
    listed = r.stored_listing.select("match_path").distinct().withColumn("pre_existing", F.lit(True))
    segment = F.substring_index("match_path", "/", -1)
    return (
        saved.join(listed, "match_path", "full")
        .select("match_path",
                F.when(segment.rlike(r"^\d+$"), segment.try_cast("bigint")).alias("match_id"),
                F.when(F.col("run_id").isNotNull(), "run").otherwise("listing").alias("source"),
                "run_id", "created_ts",
                F.coalesce("pre_existing", F.lit(False)).alias("pre_existing"))
    )


def season_coverage(r: Replay, as_of: dt.datetime = COVERAGE_AS_OF) -> DataFrame:
    """Per stored season: matches stored, pending, not yet played or unreadable."""
    seasons = latest_seasons(r).select("tournament_name", F.col("id").alias("season_id"))
    fixtures = latest_fixtures(r).select("id", "season_id", "starttime")
    docs = document_index(r).select("match_path")
    stored_ids = (
        r.matches_step.select("match_id", "match_path").join(docs, "match_path", "left_semi")
        .select(F.col("match_id").alias("id")).distinct().withColumn("stored", F.lit(True))
    )
    kickoff = parse_kickoff(F.col("starttime"))
    clock = F.lit(as_of).cast("timestamp")
    rows = fixtures.join(stored_ids, "id", "left").select(
        "season_id",
        F.coalesce("stored", F.lit(False)).alias("stored"),
        kickoff_is_bad(F.col("starttime")).alias("bad"),
        (kickoff >= clock).alias("later"),
    )
    counts = rows.groupBy("season_id").agg(
        F.count("*").alias("matches"),
        F.count_if("stored").alias("stored"),
        F.count_if(~F.col("stored") & F.col("bad")).alias("bad_starttime"),
        F.count_if(~F.col("stored") & ~F.col("bad") & F.coalesce("later", F.lit(False))).alias("not_played"),
    )
    return (
        seasons.join(counts, "season_id", "left")
        .select("tournament_name", "season_id",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matches", "stored")],
                (F.coalesce("matches", F.lit(0)) - F.coalesce("stored", F.lit(0))
                 - F.coalesce("bad_starttime", F.lit(0)) - F.coalesce("not_played", F.lit(0))).cast("bigint").alias("pending"),
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("not_played", "bad_starttime")])
    )


def run_summary(r: Replay) -> DataFrame:
    """Items found, saved, skipped and failed per run and step."""
    seasons = (
        r.extracted_seasons.groupBy("run_id").agg(F.count("*").alias("total"))
        .join(r.seasons_step.groupBy("run_id").agg(F.count("*").alias("saved")), "run_id", "full")
        .select("run_id", F.lit("seasons").alias("step"), "total", "saved",
                F.lit(None).cast("bigint").alias("failed"), F.lit(None).cast("bigint").alias("duplicates_dropped"))
    )
    # All visited seasons count, also those whose feeds name no month.
    feed_urls = (
        r.month_keys.join(r.season_visits.select("run_id", "capture_id").distinct(), "capture_id")
        .groupBy("run_id").agg(F.count("*").alias("_urls"))
    )
    months = (
        feed_urls.join(r.found_months.groupBy("run_id").agg(F.count("*").alias("total")), "run_id", "left")
        .join(r.kept_months.groupBy("run_id").agg(F.count("*").alias("saved")), "run_id", "left")
        .select("run_id", F.lit("matches").alias("step"), "total", "saved",
                F.lit(None).cast("bigint").alias("failed"),
                (F.col("_urls") - F.coalesce("total", F.lit(0))).alias("duplicates_dropped"))
    )
    events = (
        r.classified.groupBy("run_id").agg(
            F.count("*").alias("total"), F.count_if(F.col("status") == "saved").alias("saved"),
            F.count_if(F.col("status") == "failed").alias("failed"))
        .select("run_id", F.lit("events").alias("step"), "total", "saved", "failed",
                F.lit(None).cast("bigint").alias("duplicates_dropped"))
    )
    grid = r.runs.select("run_id", F.explode(F.array(*[F.lit(s) for s in ("seasons", "matches", "events")])).alias("step"))
    counted = seasons.unionByName(months).unionByName(events)
    zero = F.lit(0).cast("bigint")
    total = F.coalesce("total", zero)
    saved = F.coalesce("saved", zero)
    failed = F.coalesce("failed", zero)
    return (
        grid.join(counted, ["run_id", "step"], "left")
        .select("run_id", "step", total.alias("total"), saved.alias("saved"),
                (total - saved - failed).alias("skipped"), failed.alias("failed"),
                F.when(F.col("step") == "matches", F.coalesce("duplicates_dropped", zero)).alias("duplicates_dropped"))
    )


def next_visits(r: Replay, unusable: DataFrame, as_of: dt.datetime = COVERAGE_AS_OF) -> DataFrame:
    """Pages that the next capture should visit, each with the first reason that holds.

    These are tournaments without stored seasons, seasons that lack months, played
    matches without a document, and matches whose document is of no use
    (``unusable``: match_path, match_id, match_url), which only a forced run replaces.
    ``failures`` tells how often a match has failed so far.
    """
    seasons = latest_seasons(r).select(F.col("tournament_name").alias("of"), "id", "url")
    tournaments = r.inputs.tournaments.select("tournament_name", F.col("tournament_url").alias("url")).distinct()
    no_seasons = tournaments.join(seasons, F.col("tournament_name") == F.col("of"), "left_anti")
    missing = missing_month_feeds(r).groupBy("tournament_name", "season_id").agg(F.sort_array(F.collect_set("date")).alias("months"))
    no_months = seasons.join(missing, F.col("of").eqNullSafe(F.col("tournament_name")) & (F.col("id") == F.col("season_id")))

    matches = r.matches_step.select("match_id", "match_path", "match_url").distinct()
    stored = matches.join(document_index(r).select("match_path"), "match_path", "left_semi").select("match_id")
    kickoffs = latest_fixtures(r).select(F.col("id").alias("match_id"), "starttime", F.lit(as_of).cast("timestamp").alias("as_of"))
    no_document = matches.join(stored, "match_id", "left_anti").join(with_played(kickoffs).where("played"), "match_id")
    failures = scrape_runs_audit(r).where("status = 'failed'").groupBy("match_id").agg(F.count("*").alias("failures"))
    tournament = F.nullif(F.regexp_extract("match_path", "(?s)^(.*)/[^/]*/[^/]*/[^/]*$", 1), F.lit(""))

    def visits(rows: DataFrame, order: int, step: str, reason: str) -> DataFrame:
        months = F.col("months") if "months" in rows.columns else F.lit(None).cast("array<string>")
        failed = F.lit(None).cast("bigint")
        if step == "events":
            rows = (rows.where("match_url is not null").join(failures, "match_id", "left")
                    .withColumns({"tournament_name": tournament, "url": F.col("match_url")}))
            failed = F.coalesce("failures", F.lit(0)).cast("bigint")
        why = F.struct(F.lit(step).alias("step"), F.lit(reason).alias("reason"), months.alias("months"), failed.alias("failures"))
        return rows.select("tournament_name", "url", F.lit(order).alias("order"), why.alias("why"))

    found = [visits(no_seasons, 1, "seasons", "no_seasons"), visits(no_months, 2, "matches", "missing_months"),
             visits(no_document, 3, "events", "no_document"), visits(unusable, 4, "events", "unusable_document")]
    return (reduce(DataFrame.unionByName, found).groupBy("tournament_name", "url").agg(F.min_by("why", "order").alias("why"))
            .select("tournament_name", "url", "why.*"))


def rejected_rows(r: Replay, steps: tuple[str, ...] = ("seasons", "matches")) -> DataFrame:
    """Captured items that the extraction of the given steps cannot use, each with a reason."""
    parts = {"seasons": _rejected_seasons, "matches": _rejected_fixtures}
    return reduce(DataFrame.unionByName, (rows for step in steps for rows in parts[step](r))).select(*REJECT_COLUMNS)


def _rejects(rows: DataFrame, reason: str, url: str | None = "url", pos: str | None = None, detail: str | None = None) -> DataFrame:
    column = lambda name, kind: (F.lit(None) if name is None else F.col(name)).cast(kind)
    return rows.select(F.lit(reason).alias("reason"), "capture_id", "step", column(url, "string").alias("url"),
                       column(pos, "int").alias("pos"), column(detail, "string").alias("detail"))


def _rejected_seasons(r: Replay) -> list[DataFrame]:
    """Visits without a season page, pages without the dropdown, and options that can't be read."""
    captures, pages = r.inputs.captures.select("capture_id", "step"), r.parsed(SEASON_PAGE)
    bad_options = r.parsed_options.where(F.col("reason") == "bad_option").join(pages.select("capture_id", "url"), "capture_id")
    return [
        _rejects(captures.where(F.col("step") == "seasons").join(pages, "capture_id", "left_anti"), "no_season_page", url=None),
        _rejects(pages.where(~F.col("has_dropdown")).join(captures, "capture_id"), "no_dropdown"),
        _rejects(bad_options.join(captures, "capture_id"), "bad_option", pos="pos", detail="label"),
    ]


def _rejected_fixtures(r: Replay) -> list[DataFrame]:
    """Feeds that name no month or hold no valid JSON, and fixtures without an id."""
    captures = r.inputs.captures.select("capture_id", "step")
    without_id = r.fixtures.where(F.col("id").isNull()).join(r.month_feeds.select("capture_id", "date", "url"), ["capture_id", "date"])
    return [
        _rejects(r.month_keys.where(F.col("date").isNull()).join(captures, "capture_id"), "no_month"),
        _rejects(r.parsed(FEED).where(~F.col("feed_ok")).join(captures, "capture_id"), "bad_feed"),
        _rejects(without_id.join(captures, "capture_id"), "null_match_id", pos="pos", detail="fixture"),
    ]


def restart_run(r: Replay) -> DataFrame:
    """Runs restarted under the same id: the attempt kept and the captures it replaces."""
    attempts = (
        r.inputs.run_requests.select("run_id", "attempt").distinct()
        .groupBy("run_id").agg(F.count("*").alias("attempts"), F.max("attempt").alias("kept_attempt"))
        .where(F.col("attempts") > 1)
    )
    caps = r.inputs.captures.select("run_id", "attempt")
    return (
        attempts.join(caps, "run_id", "left")
        .groupBy("run_id", "attempts", "kept_attempt")
        .agg(F.count_if(F.col("attempt") == F.col("kept_attempt")).alias("kept_captures"),
             F.count_if(F.col("attempt") < F.col("kept_attempt")).alias("dropped_captures"))
        .select("run_id", F.col("attempts").cast("int").alias("attempts"), "kept_attempt",
                "kept_captures", "dropped_captures")
    )


def approx_distinct_urls(r: Replay, rsd: float = 0.01) -> DataFrame:
    """Distinct response URLs per tournament and step, by HyperLogLog++ sketches.

    Sketches merge map-side, so the hot beacon URL and the hot tournament never
    meet in one task as raw rows.
    """
    from pitchside.operators.network_log import response_urls
    urls = response_urls(r.inputs.network_log).select("capture_id", "url")
    caps = r.capture_runs.where(F.col("tournament_name").isNotNull()).select("capture_id", "step", "tournament_name")
    return (
        urls.join(caps, "capture_id")
        .groupBy("tournament_name", "step")
        .agg(F.approx_count_distinct("url", rsd).cast("double").alias("urls"),
             F.count("*").alias("responses"))
    )


def approx_body_size_quantiles(r: Replay, accuracy: int = 10000) -> DataFrame:
    """Body-length percentiles per step and response kind (rank error 1/accuracy)."""
    sizes = r.first_responses.select("capture_id", "kind", F.length("body").alias("length"))
    return (
        sizes.join(r.inputs.captures.select("capture_id", "step"), "capture_id")
        .groupBy("step", "kind")
        .agg(F.count("*").alias("bodies"), F.max("length").alias("max_length"),
             F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q"))
        .select("step", "kind", "bodies", "max_length",
                *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )
