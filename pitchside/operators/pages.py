"""What the steps need from the fetched bodies of captured target pages.

Bodies are the bulk of the captured data (live pages average about 60 KB).
Every extraction step reads them through this single projection: per winning
response (``first_response``) it keeps only what later steps need, computed
inside the JVM with built-in expressions:

* season pages: whether the seasons dropdown exists, and its raw option tags;
* fixture feeds: whether the body is valid JSON, and the match elements of its
  first tournament, each as its own JSON text;
* live pages: the parsed match document (a variant; rendered as JSON text only
  where a document is output) and, when there is none, why.

The result is a fraction of the size of the bodies and is written once. A job
scans the bodies for season pages and feeds, and again for the live pages that
these lead to, whatever number of steps read pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import FEED, LIVE, SEASON_PAGE, parse_json
from pitchside.operators import fixture_feeds as ff
from pitchside.operators import live_pages as lp
from pitchside.operators import season_pages as sp


def parse_pages(first_responses: DataFrame) -> DataFrame:
    """Per (capture_id, kind, url): body length and the per-kind extracted parts.

    ``first_responses`` holds (capture_id, kind, url, seq, request_id, body).
    Columns that do not apply to a row's kind are null.
    """
    kind, body = F.col("kind"), F.col("body")
    return (
        first_responses
        # A column of its own, so that each page is searched for its script once.
        .withColumn("_text", F.when(kind == LIVE, lp.assigned_text(body)))
        .select(
            "capture_id", "kind", "url", "seq", "request_id",
            F.length(body).cast("bigint").alias("length"),
            F.when(kind == SEASON_PAGE, sp.dropdown_options(body)).alias("options"),
            F.when(kind == FEED, parse_json(body).isNotNull()).alias("feed_ok"),
            F.when(kind == FEED, ff.feed_matches(body)).alias("matches"),
            F.when(kind == LIVE, lp.lenient_document(lp.assigned_payload(F.col("_text")))).alias("_doc"),
            F.col("_text").isNotNull().alias("_script"),
        )
        .select(
            "capture_id", "kind", "url", "seq", "request_id", "length",
            F.when(kind == SEASON_PAGE, F.col("options").isNotNull()).alias("has_dropdown"), "options", "feed_ok", "matches",
            F.col("_doc").alias("doc"),
            F.try_variant_get("_doc", "$.matchId", "bigint").alias("doc_match_id"),
            F.when(kind == LIVE,
                   F.when(~F.col("_script"), F.lit("no_script"))
                   .when(F.col("_doc").isNull(), F.lit("bad_json"))).alias("reason"),
        )
    )
