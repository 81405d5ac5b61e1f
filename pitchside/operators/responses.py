"""From response URLs to the captured pages the extraction steps read.

A target response is one whose URL fits its visit's step (season page, fixture
feed or live page). Bodies are the bulk of the data, so they are touched twice
at most: once as narrow (capture_id, request_id) keys to learn which responses
have a body, and once to fetch the bodies of the winning responses only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import SEASON_PAGE, url_kind
from pitchside.operators.network_log import response_urls

RESPONSE_METHOD = "Network.responseReceived"
BODY_KEY = ["capture_id", "request_id"]


def target_responses(log: DataFrame, captures: DataFrame, site_root: str) -> DataFrame:
    """Response URL rows tagged with the target kind of their visit's step.

    Messages are screened as text before they are parsed, and the URL-prefix
    test runs before the join to ``captures``, so the hot beacon URL and other
    noise are never parsed and never reach the shuffle.
    """
    root = site_root.rstrip("/")
    host = root.split("://", 1)[-1].split("/", 1)[0]
    # Cheap text tests before any JSON parsing: a response whose URL is on the
    # site holds the host name and a "response" key in its message text, unless
    # the message writes some of their letters as JSON escapes.
    message = F.col("message")
    candidates = log.where((message.contains(host) & message.contains('"response"')) | message.contains("\\u"))
    urls = response_urls(candidates).where(
        F.col("url").startswith(f"{root}/regions/")
        | F.col("url").startswith(f"{root}/tournaments/")
        | F.col("url").startswith(f"{root}/matches/")
    )
    return (
        urls.join(captures.select("capture_id", "step"), "capture_id")
        .withColumn("kind", url_kind(F.col("step"), F.col("url"), site_root))
        .where(F.col("kind").isNotNull())
    )


def filter_target_urls(targets: DataFrame, kind: str) -> DataFrame:
    """Distinct (capture_id, url) of one kind, with first seq and response count."""
    return (
        targets.where(F.col("kind") == kind)
        .groupBy("capture_id", "url")
        .agg(F.min("seq").alias("first_seq"), F.count("*").alias("responses"))
    )


def select_responses(targets: DataFrame, method: str = RESPONSE_METHOD) -> DataFrame:
    """Target responses of one method; URLs match their visit's target exactly."""
    return (
        targets.where(F.col("method") == method)
        .select("capture_id", "seq", "request_id", "url", "kind")
    )


def usable_bodies(bodies: DataFrame) -> DataFrame:
    """Bodies that are present and non-empty, one per (capture_id, request_id)."""
    return bodies.where(F.col("body").isNotNull() & (F.col("body") != ""))


def body_keys(bodies: DataFrame) -> DataFrame:
    """Narrow key set of usable bodies (no body text is shuffled)."""
    return usable_bodies(bodies).select(*BODY_KEY).distinct()


def attach_response_bodies(selected: DataFrame, bodies: DataFrame) -> DataFrame:
    """Selected responses with their body; a response whose body is gone is dropped.

    Request ids recur across captures, so both keys must match. Exact repeated
    body rows are removed after the join on a key that includes the join key,
    so a shuffled join's partitioning serves the de-duplication too.
    """
    return (
        selected.join(usable_bodies(bodies), BODY_KEY)
        .dropDuplicates([*BODY_KEY, "seq"])
        .select("capture_id", "seq", "request_id", "url", "kind", "body")
    )


def first_response(selected: DataFrame, bodies: DataFrame) -> DataFrame:
    """The earliest selected response that has a body.

    One per capture for season pages (over all of its season-page URLs), one per
    (capture_id, url) for feeds and live pages. The winner is chosen on narrow
    rows, then only winners fetch their body.
    """
    return fetch_bodies(winning_responses(selected, bodies), bodies)


def winning_responses(selected: DataFrame, bodies: DataFrame) -> DataFrame:
    """The rows of ``first_response``, without their bodies."""
    with_body = selected.join(body_keys(bodies), BODY_KEY, "left_semi")
    group_url = F.when(F.col("kind") != SEASON_PAGE, F.col("url"))
    return (
        with_body.withColumn("_group", group_url)
        .groupBy("capture_id", "kind", "_group")
        .agg(F.min(F.struct("seq", "request_id", "url")).alias("_w"))
        .select("capture_id", "kind", "_w.url", "_w.seq", "_w.request_id")
    )


def fetch_bodies(winners: DataFrame, bodies: DataFrame) -> DataFrame:
    """Winning responses with their body."""
    return (
        winners.join(usable_bodies(bodies), BODY_KEY)
        .dropDuplicates([*BODY_KEY, "kind", "url"])
        .select("capture_id", "kind", "url", "seq", "request_id", "body")
    )


def latest_capture_per_url(captures: DataFrame) -> DataFrame:
    """The capture that counts per (run_id, attempt, step, visited_url).

    The highest capture_id wins (the later upload), whatever captured_at says.
    """
    return (
        captures.groupBy("run_id", "attempt", "step", "visited_url")
        .agg(F.count("*").alias("visits"),
             F.max_by(F.struct("capture_id", "captured_at"), "capture_id").alias("_w"))
        .select("run_id", "attempt", "step", "visited_url", "_w.capture_id", "visits", "_w.captured_at")
    )
