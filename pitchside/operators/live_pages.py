"""Live match pages: the embedded match payload and the match document.

The payload is a JavaScript object literal assigned in a page script. It is
read as lenient JSON (unquoted keys, single-quoted strings) straight into a
variant, so apostrophes inside double-quoted names survive without any list of
patched names, and a cut-off payload fails only its own match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import END_MARK, END_OF_VALUE, digits_id

MARKER = 'require.config.params["args"]'
# A comment or a script, whichever starts first: neither counts inside the other.
# Possessive parts step over whole stretches without '<', since pages hold up to megabytes of script.
SCRIPT = r"(?is)<!--.*?-->|<script\b[^>]*>((?:[^<]++|<(?!/script\s*>))*+)</script\s*>"
# The text after the assignment, without white space at its ends and one trailing ';'. The end is looked for backwards.
PAYLOAD = (r'(?s)require\.config\.params\["args"\][^=]*=\s*+(.*)'
           r"(?:;|(?<![;\s\x{85}\x{2028}\x{2029}]))[\s\x{85}\x{2028}\x{2029}]*+\z")
WHITESPACE = r"(?U)\s+"
LENIENT_JSON = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"}


def marker_script(body: Column) -> Column:
    """Content of the first ``<script>`` holding the payload assignment, or null."""
    scripts = F.regexp_extract_all(body, F.lit(SCRIPT), 1)
    return F.get(F.filter(scripts, lambda s: s.contains(MARKER)), 0)


def payload_of(script: Column) -> Column:
    """Text after the assignment's '=', trimmed and without one trailing ';'."""
    return F.regexp_extract(script, PAYLOAD, 1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _cut(text: Column, start: Column, length: Column | None = None) -> Column:
    """Text from byte ``start``, counted from 0. Unlike characters, bytes needn't be counted through the whole text."""
    return F.substring(text.cast("binary"), start + 1, F.octet_length(text) if length is None else length).cast("string")


def assigned_text(body: Column) -> Column:
    """What follows the mark of the payload assignment in its script (see ``marker_script``), or null without such a script.

    Pages hold up to megabytes of payload, so the search for the script sees only the text before the first mark. Where
    that is in an open script, the payload goes on to the next end tag. Pages written otherwise are searched whole.
    """
    end_tag = "</script>"
    after_mark = lambda text: _cut(text, F.octet_length(F.substring_index(text, MARKER, 1)) + len(MARKER))
    up_to_end_tag = lambda after: _with(F.substring_index(after, "</", 1), lambda text: F.when(
        _cut(after, F.octet_length(text), F.lit(len(end_tag))) == end_tag, text))
    # The page as if it ended after the mark. An open comment would take in the script's end.
    start = F.concat(F.substring_index(body, MARKER, 1), F.lit(f"{MARKER}{end_tag}-->"))
    nothing = F.lit(None).cast("string")

    def search(text: Column) -> Column:
        in_script = lambda page: _with(marker_script(page["html"]), lambda script: F.when(
            script.isNotNull(), F.coalesce(page["text"], after_mark(script))))
        pages = F.array(F.struct(F.when(text.isNotNull(), start).alias("html"), text.alias("text")),
                        F.struct(body.alias("html"), nothing.alias("text")))
        return F.aggregate(pages, nothing, lambda found, page: F.coalesce(found, in_script(page)))

    return F.when(body.contains(MARKER), _with(_with(after_mark(body), up_to_end_tag), search))


def assigned_payload(text: Column) -> Column:
    """``payload_of`` the script that ``assigned_text`` was taken from, but white space at the ends may be left."""
    def without_semicolon(value: Column) -> Column:
        return _with(F.substring_index(value, ";", -1), lambda end: F.when(
            (F.octet_length(end) < F.octet_length(value)) & end.rlike(r"\A[\s\x{85}\x{2028}\x{2029}]*+\z"),
            _cut(value, F.lit(0), F.octet_length(value) - F.octet_length(end) - 1)).otherwise(value))

    value = _cut(text, F.octet_length(F.substring_index(text, "=", 1)) + 1)
    return F.when(text.contains("="), _with(value, without_semicolon)).otherwise(F.when(text.isNotNull(), F.lit("")))


def lenient_document(payload: Column) -> Column:
    """The payload read as a lenient JSON object literal (variant), null when unreadable.

    Whitespace runs, Unicode spaces and those inside strings included, become
    one space first. Nothing may follow the literal.
    """
    literal = F.regexp_replace(payload, WHITESPACE, " ")
    # Read as a list of variants: taking the document out of one variant would copy it value by value.
    read = F.from_json(F.concat(F.lit("["), literal, F.lit(END_OF_VALUE)), "array<variant>", LENIENT_JSON)
    ends = lambda values: F.try_variant_get(F.get(values, F.lit(1)), "$", "string") == END_MARK
    return F.get(F.get(F.filter(F.array(read), ends), 0), F.lit(0))


def extract_embedded_script(pages: DataFrame) -> DataFrame:
    """Payload of the first script holding the match assignment, per live page.

    ``pages`` holds (capture_id, url, body). No such script gives reason
    ``no_script``.
    """
    return (
        pages.select("capture_id", "url", marker_script(F.col("body")).alias("_script"))
        .select("capture_id", "url", digits_id(F.col("url")).alias("match_id"),
                payload_of(F.col("_script")).alias("payload"),
                F.when(F.col("_script").isNull(), F.lit("no_script")).alias("reason"))
    )


def parse_embedded_json(scripts: DataFrame) -> DataFrame:
    """Match document (JSON text) from each extracted payload; ``bad_json`` when unreadable."""
    parsed = scripts.where(F.col("payload").isNotNull()).select(
        "capture_id", "url", lenient_document(F.col("payload")).alias("_doc"))
    return parsed.select(
        "capture_id", "url",
        F.to_json("_doc").alias("document"),
        F.try_variant_get("_doc", "$.matchId", "bigint").alias("doc_match_id"),
        F.when(F.col("_doc").isNull(), F.lit("bad_json")).alias("reason"),
    )


def last_live_pages(live_urls: DataFrame) -> DataFrame:
    """The live URL that each visit (capture_id) saw last."""
    return live_urls.groupBy("capture_id").agg(F.max_by("url", "first_seq").alias("url"))


def live_page_outcomes(visits: DataFrame, live_urls: DataFrame, documents: DataFrame) -> DataFrame:
    """Per match visit, the live page that counts and why it is unusable, if it is.

    ``visits``: (capture_id, ...); ``live_urls``: filter_live_pages rows;
    ``documents``: per (capture_id, url) document and reason, for live pages
    that have a body. The URL seen last in the visit wins, even another match's
    page. Reasons: no_response, no_body, no_script, bad_json; null when usable.
    """
    return (
        visits.join(last_live_pages(live_urls), "capture_id", "left")
        .join(documents.withColumn("_has_body", F.lit(True)), ["capture_id", "url"], "left")
        .withColumn("reason",
                    F.when(F.col("url").isNull(), F.lit("no_response"))
                    .when(F.col("_has_body").isNull(), F.lit("no_body"))
                    .otherwise(F.col("reason")))
        .drop("_has_body")
    )
