"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage codegen; none needs a Python worker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of captured responses the extraction steps read.
SEASON_PAGE, FEED, LIVE = "season_page", "feed", "live"

# Kick-off text is ISO local time without zone, taken as UTC, every field padded.
KICKOFF_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"

# Put behind a JSON value to tell whether it ends where its text ends.
END_MARK = "~end of value~"
END_OF_VALUE = f',"{END_MARK}"]'


def url_kind(step: Column, url: Column, site_root: str) -> Column:
    """Which target response a URL is for its capture's step, or null.

    Season pages sit under the lower-case ``/regions/`` path and are longer than
    100 characters; fixture feeds are ``/tournaments/…&isAggregate=false``;
    live pages are ``/matches/<id>/live``. Matching is exact and case-sensitive.
    """
    root = site_root.rstrip("/")
    return (
        F.when((step == "seasons") & url.startswith(f"{root}/regions/") & (F.length(url) > 100),
               F.lit(SEASON_PAGE))
        .when((step == "matches") & url.startswith(f"{root}/tournaments/")
              & url.endswith("&isAggregate=false"), F.lit(FEED))
        .when((step == "events") & url.startswith(f"{root}/matches/") & url.endswith("/live"),
              F.lit(LIVE))
    )


def last_segment(path: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(path, "/", -1)


def month_key(url: Column) -> Column:
    """Six digits right after a ``d=`` that directly follows ``?`` or ``&``, else null."""
    return F.nullif(F.regexp_extract(url, r"[?&]d=(\d{6})", 1), F.lit(""))


def digits_id(text: Column) -> Column:
    """The first run of digits in ``text`` as a number (match id of a URL)."""
    return F.nullif(F.regexp_extract(text, r"(\d+)", 1), F.lit("")).try_cast("bigint")


def whole_value(read: Column) -> Column:
    """The value of a text that was read between '[' and END_OF_VALUE, or null if the text was more or less than one value.

    JSON readers stop where a value ends. The mark behind it shows that nothing came after the value.
    """
    complete = F.get(F.filter(F.array(read), lambda r: F.try_variant_get(r, "$[1]", "string") == END_MARK), 0)
    return F.try_variant_get(complete, "$[0]", "variant")


def parse_json(text: Column) -> Column:
    """JSON text as a variant; null unless the whole text is one valid value. Of repeated keys the last one counts."""
    return whole_value(F.try_parse_json(F.concat(F.lit("["), text, F.lit(END_OF_VALUE))))


def blank_to_null(text: Column) -> Column:
    """Text without white space at its ends, with nothing left as null."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def parse_kickoff(starttime: Column) -> Column:
    """Kick-off text ``yyyy-MM-ddTHH:mm:ss`` as a UTC instant; null when malformed.

    The explicit ``Z`` makes the result independent of the session time zone.
    """
    return F.when(
        starttime.rlike(KICKOFF_SHAPE),
        F.try_to_timestamp(F.concat(starttime, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def kickoff_is_bad(starttime: Column) -> Column:
    """Non-empty kick-off text that does not parse."""
    return F.coalesce((starttime != "") & parse_kickoff(starttime).isNull(), F.lit(False))


def run_key(as_of: Column, run_id: Column) -> Column:
    """Total order of runs: by clock, then id. Runs compare by this everywhere."""
    return F.struct(as_of.alias("as_of"), run_id.alias("run_id"))
