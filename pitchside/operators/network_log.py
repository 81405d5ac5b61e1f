"""Browser network log: parse, quality checks and response URLs.

The log is the largest input. Every job here parses each message once
(to a variant, which is null exactly when the text is not valid JSON), projects the few fields it needs, and only then removes repeated
entries, so the de-duplication shuffle carries narrow rows instead of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.columns import parse_json
from pitchside.operators.history import global_rank

ENTRY_KEY = ["capture_id", "seq"]
PARAMS_AS_TEXT = "struct<message: struct<params: map<string,string>>>"


def _parsed(log: DataFrame) -> DataFrame:
    return log.withColumn("_v", parse_json(F.col("message")))


def _get(path: str, type_: str = "string"):
    return F.try_variant_get("_v", path, type_)


def _params_text():
    """Every params key with its value as text.

    Scalars come from the variant (numbers keep their written digits);
    objects and arrays come from a text reading of the same message, so they
    keep their original key order as compact JSON.
    """
    scalars = _get("$.message.params", "map<string,string>")
    texts = F.from_json("message", PARAMS_AS_TEXT)["message"]["params"]
    return F.when(F.col("_v").isNotNull(), F.map_zip_with(
        scalars, texts,
        lambda _, scalar, text: (
            F.when(text.startswith("{") | text.startswith("["), text)
            # A number written with a fraction keeps it even when it is zero (1.0).
            .when(text.rlike("^-?[0-9.]+[eE.][0-9+-]*$") & scalar.rlike("^-?[0-9]+$"), F.concat(scalar, F.lit(".0")))
            .otherwise(scalar))))


def flatten_network_log(log: DataFrame) -> DataFrame:
    """One typed row per distinct (capture_id, seq).

    ``method`` and ``webview`` are read inside the inner ``message`` object (the
    browser puts ``webview`` outside it, so it is null for these logs); the
    request id, response URL and status are lifted, and ``params`` keeps every
    parameter as text, with objects and arrays as JSON. A message that is not
    valid JSON keeps its row with every parsed column null.
    """
    return (
        _parsed(log)
        .select(
            "capture_id", "seq",
            F.col("timestamp").alias("event_timestamp"), "level", "message",
            _get("$.message.method").alias("method"),
            _get("$.message.webview").alias("webview"),
            _get("$.message.params.requestId").alias("request_id"),
            _get("$.message.params.response.url").alias("response_url"),
            _get("$.message.params.response.status", "bigint").alias("response_status"),
            _params_text().alias("params"),
        )
        .dropDuplicates(ENTRY_KEY)
    )


def response_urls(log: DataFrame) -> DataFrame:
    """Log entries whose params carry a response object with a URL.

    WebSocket frames have a response but no URL and are left out, as are
    unparseable messages. Filter and projection run before the de-duplication.
    """
    return each_response_url(log).dropDuplicates(ENTRY_KEY)


def each_response_url(log: DataFrame) -> DataFrame:
    """As :func:`response_urls`, repeated entries included. A stream needs no state for this."""
    return (
        _parsed(log)
        .select(
            "capture_id", "seq",
            _get("$.message.method").alias("method"),
            _get("$.message.params.requestId").alias("request_id"),
            _get("$.message.params.response.url").alias("url"),
        )
        .where(F.col("url").isNotNull())
    )


def request_ids(log: DataFrame) -> DataFrame:
    """Distinct (capture_id, request_id) asked for by parseable log entries."""
    return (
        _parsed(log)
        .select("capture_id", _get("$.message.params.requestId").alias("request_id"))
        .where(F.col("request_id").isNotNull())
        .distinct()
    )


def validate_network_log(log: DataFrame, captures: DataFrame) -> DataFrame:
    """Per-capture health of the log before other jobs rely on it.

    Repeated entries, unparseable messages, timestamps that go backwards in
    ``seq`` order, and entries of captures that do not exist. The previous
    entry of each entry is found through a global rank by (capture_id, seq),
    computed with range partitioning, and an equi-join on rank - 1: one very
    large capture is spread over many tasks instead of one window.
    """
    entries = (
        log.select("capture_id", "seq", "timestamp",
                   parse_json(F.col("message")).isNull().alias("bad"))
        .groupBy(*ENTRY_KEY)
        .agg(F.count("*").alias("copies"), F.first("timestamp").alias("timestamp"),
             F.max("bad").alias("bad"))
    )
    ranked = global_rank(entries, ENTRY_KEY, "_rank")
    previous = ranked.select((F.col("_rank") + 1).alias("_rank"), F.col("capture_id").alias("_prev_capture"),
                             F.col("timestamp").alias("_prev_ts"))
    entries = ranked.join(previous, "_rank", "left").withColumn(
        "_prev_ts", F.when(F.col("_prev_capture") == F.col("capture_id"), F.col("_prev_ts")))
    per_capture = entries.groupBy("capture_id").agg(
        F.sum("copies").alias("entries"),
        F.count("*").alias("distinct_entries"),
        F.count_if("bad").alias("unparseable"),
        F.count_if(F.col("timestamp") < F.col("_prev_ts")).alias("out_of_order"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    known = captures.select("capture_id", F.lit(True).alias("known"))
    return (
        per_capture.join(known, "capture_id", "left")
        .select(
            "capture_id", "entries", "distinct_entries",
            (F.col("entries") - F.col("distinct_entries")).alias("repeated"),
            "unparseable", "out_of_order", "first_ts", "last_ts",
            F.coalesce("known", F.lit(False)).alias("known"),
        )
    )


def unparseable_entries(log: DataFrame) -> DataFrame:
    """Quarantine of log entries whose message is not valid JSON."""
    return (
        log.where(parse_json(F.col("message")).isNull())
        .select("capture_id", "seq", "message")
        .dropDuplicates(ENTRY_KEY)
    )


def orphan_response_bodies(bodies: DataFrame, log: DataFrame, captures: DataFrame) -> DataFrame:
    """Fetched bodies no log entry of their capture asked for, or of unknown captures."""
    pairs = bodies.groupBy("capture_id", "request_id").agg(F.count("*").alias("rows"))
    asked = request_ids(log).withColumn("_asked", F.lit(True))
    known = captures.select("capture_id", F.lit(True).alias("known_capture"))
    return (
        pairs.join(asked, ["capture_id", "request_id"], "left")
        .join(known, "capture_id", "left")
        .withColumn("known_capture", F.coalesce("known_capture", F.lit(False)))
        .where(F.col("_asked").isNull() | ~F.col("known_capture"))
        .select("capture_id", "request_id", "rows", "known_capture")
    )


def capture_diagnostics(captures: DataFrame, log: DataFrame, targets: DataFrame,
                        limits: dict[str, int] | None = None) -> DataFrame:
    """Why a visit has no usable page: log size, responses and the first response URLs.

    ``targets`` holds the (capture_id) of visits that did find their target URL.
    Only 'seasons' and 'events' visits are reported (20 and 10 URLs by default).
    """
    limits = limits or {"seasons": 20, "events": 10}
    visits = (
        captures.where(F.col("step").isin(list(limits)))
        .join(targets.select("capture_id").distinct(), "capture_id", "left_anti")
        .select("capture_id", "step", "visited_url")
    )
    limit = F.lit(None).cast("int")
    for step, n in limits.items():
        limit = F.when(F.col("step") == step, F.lit(n)).otherwise(limit)
    visits = visits.withColumn("_limit", limit)

    events = log.select(*ENTRY_KEY).distinct().groupBy("capture_id").agg(F.count("*").alias("events"))
    urls = response_urls(log).join(visits.select("capture_id"), "capture_id", "left_semi")
    counts = urls.groupBy("capture_id").agg(F.count("*").alias("responses"))
    # A row_number filter with a constant bound lets Spark keep only the first
    # rows of each capture in every partition before the shuffle.
    most = max(limits.values())
    first = (
        urls.withColumn("_rn", F.row_number().over(Window.partitionBy("capture_id").orderBy("seq")))
        .where(F.col("_rn") <= most)
        .join(visits.select("capture_id", "_limit"), "capture_id")
        .where(F.col("_rn") <= F.col("_limit"))
        .groupBy("capture_id")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "url"))).alias("_first"))
    )
    return (
        visits.join(events, "capture_id", "left")
        .join(counts, "capture_id", "left")
        .join(first, "capture_id", "left")
        .select(
            "capture_id", "step", "visited_url",
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
            F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
            F.coalesce(F.transform("_first", lambda s: s["url"]),
                       F.array().cast("array<string>")).alias("first_urls"),
        )
    )


def visit_traffic(log: DataFrame, captures: DataFrame) -> DataFrame:
    """What each host costs page visits, by step: requests, failures, bytes and seconds of waiting.

    A request is known by its id within a visit. Its last sending entry counts
    (redirects send again under the same id), and its last end. Repeated log
    entries change nothing. Requests are summed up by visit and host before they
    meet others, so a host that every page asks for is no hot key.
    """
    sent, finished, failed = "Network.requestWillBeSent", "Network.loadingFinished", "Network.loadingFailed"
    entries = _parsed(log).select(
        "capture_id", "seq", _get("$.message.method").alias("method"), _get("$.message.params.requestId").alias("request_id"),
        _get("$.message.params.request.url").alias("url"), _get("$.message.params.timestamp", "double").alias("at"),
        _get("$.message.params.encodedDataLength", "double").cast("bigint").alias("length"))
    is_sent = F.col("method") == sent
    last = lambda of, *columns: F.max_by(F.struct(*columns), F.when(of, F.col("seq")))
    requests = (entries.where(F.col("method").isin(sent, finished, failed) & F.col("request_id").isNotNull())
                .groupBy("capture_id", "request_id")
                .agg(last(is_sent, "method", "url", "at").alias("sent"), last(~is_sent, "method", "at", "length").alias("end"))
                .where("sent is not null"))
    host = F.when(F.col("sent.url").contains("://"), F.lower(F.regexp_extract("sent.url", "(?s)^.*?://([^/:?#]*)", 1)))
    by_visit = requests.groupBy("capture_id", host.alias("host")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("end.method") == failed).alias("failed"), F.count_if(F.col("end").isNull()).alias("unended"),
        F.sum(F.when(F.col("end.method") == finished, F.col("end.length"))).alias("bytes"), F.sum(F.col("end.at") - F.col("sent.at")).alias("seconds"))
    totals = [F.sum(c).alias(c) for c in ("requests", "failed", "unended")]
    return (by_visit.join(captures.select("capture_id", "step").distinct(), "capture_id").groupBy("step", "host")
            .agg(F.count("*").alias("visits"), *totals, *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bytes", "seconds"))))
