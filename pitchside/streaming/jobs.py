"""Structured Streaming jobs over captured traffic as it arrives.

Each job reads its inputs with ``readStream`` (new files in the input folders
are picked up as they land), processes every micro-batch with
``foreachBatch`` into exactly-once, batch-partitioned output tables (see
:mod:`pitchside.streaming.batches`), and keeps its progress in a checkpoint
folder, so a stopped job restarted on the same folders resumes without losing
or repeating output. ``run_available`` drains what is there now and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pitchside import DEFAULT_SITE_ROOT
from pitchside.functions.columns import digits_id
from pitchside.operators import live_pages as lp
from pitchside.operators import network_log as nl
from pitchside.session import allow_repeated_keys
from pitchside.streaming.batches import append_new, overwrite_batch, read_all, stored_batches

ENTRY_KEY = ["capture_id", "seq"]
BEACON_URL = "https://beacon.tally-demo.test/v2/collect"
WINDOW_MS = 10 * 60 * 1000

FLAT_SCHEMA = ("capture_id bigint, seq bigint, event_timestamp bigint, level string, message string, "
               "method string, webview string, request_id string, response_url string, "
               "response_status bigint, params map<string,string>")
COUNT_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("step", StringType()),
                           StructField("responses", LongType()), StructField("beacons", LongType())])
OUTCOME_SCHEMA = "capture_id bigint, visited_url string, match_id bigint, outcome string"


def stream_of(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``source`` (a folder or a glob)."""
    allow_repeated_keys(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---- flattened log ------------------------------------------------------------

def flatten_log_stream(log_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append each newly seen log entry, flattened, to the table at ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(nl.flatten_network_log(batch), batch_id, out, ENTRY_KEY)

    run_available(log_stream, handle, checkpoint)


def flattened_log(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, out, FLAT_SCHEMA)


# ---- responses per ten-minute window ----------------------------------------------

def response_counts_stream(log_stream: DataFrame, captures: DataFrame, out: str, checkpoint: str) -> None:
    """Count newly seen responses per (window, step) of every micro-batch.

    Accepted response keys are stored under ``out/responses`` (the
    de-duplication state); the per-batch partial counts under ``out/counts``.
    Late entries land in their own event-time window whenever they arrive.
    """
    steps = captures.select("capture_id", "step")

    def handle(batch: DataFrame, batch_id: int) -> None:
        responses = (
            nl.response_urls(batch.select("capture_id", "seq", "message"))
            .join(batch.select("capture_id", "seq", "timestamp").dropDuplicates(ENTRY_KEY), ENTRY_KEY)
            .join(steps, "capture_id")
            .select("capture_id", "seq", "step",
                    F.timestamp_millis(F.floor(F.col("timestamp") / WINDOW_MS) * WINDOW_MS).alias("window_start"),
                    (F.col("url") == BEACON_URL).alias("beacon"))
        )
        new = append_new(responses, batch_id, f"{out}/responses", ENTRY_KEY)
        partial = new.groupBy("window_start", "step").agg(
            F.count("*").alias("responses"), F.count_if("beacon").alias("beacons"))
        overwrite_batch(partial, batch_id, f"{out}/counts")

    run_available(log_stream, handle, checkpoint)


def response_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts: the partial counts of all batches summed per (window, step)."""
    return (
        read_all(spark, f"{out}/counts", COUNT_SCHEMA)
        .groupBy("window_start", "step")
        .agg(F.sum("responses").cast("bigint").alias("responses"),
             F.sum("beacons").cast("bigint").alias("beacons"))
    )


# ---- live-page outcome per match visit -----------------------------------------

_ENVELOPE = ["src", "capture_id", "seq", "method", "request_id", "url", "visited_url", "reason"]


def _envelope(df: DataFrame, src: str, **cols) -> DataFrame:
    exprs = {c: F.lit(None) for c in _ENVELOPE}
    exprs.update(cols)
    types = {"capture_id": "bigint", "seq": "bigint"}
    return df.select(F.lit(src).alias("src"), *[
        exprs[c].cast(types.get(c, "string")).alias(c) for c in _ENVELOPE[1:]])


def live_outcome_inputs(captures: DataFrame, log: DataFrame, bodies: DataFrame,
                        site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """The three input streams reduced to narrow rows of one shape, ready to union.

    Visits: match ('events') captures. Responses: log responses with a live-page
    URL. Bodies: each fetched body's live-page reading (no_script, bad_json or
    null when it holds a match document); only the narrow result travels on.
    """
    root = site_root.rstrip("/")
    visits = _envelope(captures.where(F.col("step") == "events"), "visit",
                       capture_id=F.col("capture_id"), visited_url=F.col("visited_url"))
    urls = nl.each_response_url(log.select("capture_id", "seq", "message"))  # storing a batch removes repeats
    responses = _envelope(
        urls.where(F.col("url").startswith(f"{root}/matches/") & F.col("url").endswith("/live")),
        "response", capture_id=F.col("capture_id"), seq=F.col("seq"), method=F.col("method"),
        request_id=F.col("request_id"), url=F.col("url"))
    body = F.col("body")
    script = lp.marker_script(body)
    doc = lp.lenient_document(lp.payload_of(script))
    reason = (F.when(~body.contains(lp.MARKER) | script.isNull(), F.lit("no_script"))
              .when(doc.isNull(), F.lit("bad_json")))
    read = _envelope(bodies.where(body.isNotNull() & (body != "")), "body",
                     capture_id=F.col("capture_id"), request_id=F.col("request_id"), reason=reason)
    return visits.unionByName(responses).unionByName(read)


def outcomes_for(visits: DataFrame, responses: DataFrame, bodies: DataFrame) -> DataFrame:
    """Live-page outcome of each visit from everything stored for it so far.

    The live URL seen last in the visit wins (highest first seq); its earliest
    'Network.responseReceived' entry that has a body gives the page.
    """
    first_seq = responses.groupBy("capture_id", "url").agg(F.min("seq").alias("first_seq"))
    winner = first_seq.groupBy("capture_id").agg(F.max_by("url", "first_seq").alias("url"))
    with_body = (
        responses.where(F.col("method") == "Network.responseReceived")
        .join(bodies.select("capture_id", "request_id", "reason"), ["capture_id", "request_id"])
        .groupBy("capture_id", "url")
        .agg(F.min_by("reason", "seq").alias("reason"), F.lit(True).alias("has_body"))
    )
    outcome = (F.when(F.col("url").isNull(), F.lit("no_response"))
               .when(F.col("has_body").isNull(), F.lit("no_body"))
               .otherwise(F.coalesce("reason", F.lit("ok"))))
    return (
        visits.join(winner, "capture_id", "left")
        .join(with_body, ["capture_id", "url"], "left")
        .select("capture_id", "visited_url", digits_id(F.col("visited_url")).alias("match_id"),
                outcome.alias("outcome"))
    )


_STAGED = {
    "visits": "capture_id bigint, visited_url string",
    "responses": "capture_id bigint, seq bigint, method string, request_id string, url string",
    "bodies": "capture_id bigint, request_id string, reason string",
}


def live_outcomes_stream(inputs: DataFrame, out: str, checkpoint: str) -> None:
    """Store the narrow inputs exactly once, then re-classify every visit they touch.

    Log entries and bodies may arrive before or after their visit: each batch
    recomputes the outcome of every capture it touches from all stored rows
    and appends it as that capture's newest version.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_new(batch.where(F.col("src") == "visit").select("capture_id", "visited_url"),
                            batch_id, f"{out}/visits", ["capture_id"])
        append_new(batch.where(F.col("src") == "response")
                   .select("capture_id", "seq", "method", "request_id", "url"),
                   batch_id, f"{out}/responses", ENTRY_KEY)
        append_new(batch.where(F.col("src") == "body").select("capture_id", "request_id", "reason"),
                   batch_id, f"{out}/bodies", ["capture_id", "request_id"])
        touched = batch.select("capture_id").distinct()
        spark = batch.sparkSession
        stored = {
            name: read_all(spark, f"{out}/{name}", schema).join(touched, "capture_id", "left_semi")
            for name, schema in _STAGED.items()
        }
        result = outcomes_for(stored["visits"], stored["responses"], stored["bodies"])
        overwrite_batch(result, batch_id, f"{out}/outcomes")
        batch.unpersist()

    run_available(inputs, handle, checkpoint)


def live_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The newest outcome of every visit seen so far."""
    versions = stored_batches(spark, f"{out}/outcomes", StructType.fromDDL(OUTCOME_SCHEMA))
    if versions is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return (
        versions.groupBy("capture_id")
        .agg(F.max_by(F.struct("visited_url", "match_id", "outcome"), "batch_id").alias("v"))
        .select("capture_id", "v.visited_url", "v.match_id", "v.outcome")
    )
