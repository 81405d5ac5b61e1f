"""Season pages: the seasons dropdown, its options, and season records.

HTML is read with Java regular expressions inside Spark expressions, so a
page never leaves the JVM. Tag and attribute names are case-insensitive;
entities are not decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First <select> whose id attribute is "seasons" (double-, single- or unquoted).
# Only the names of tags and attributes ignore letter case.
SEASONS_SELECT = (r"""<(?i:select)\b[^>]*?\s(?i:id)\s*=\s*(?:"seasons"|'seasons'|seasons(?=[\s/>]))[^>]*>"""
                  r"""(.*?)</(?i:select)\s*>""")
COMMENT = r"<!--.*?-->"
# Comments and scripts are matched as a whole, so that a dropdown inside them isn't found.
DROPDOWN = rf"(?s){COMMENT}|<(?i:script)\b.*?</(?i:script)\s*>|{SEASONS_SELECT}"
# An <option ...> start tag and the text up to the next tag.
OPTION = r"(?is)<option\b[^>]*>[^<]*"
OPTION_VALUE = r"""(?is)^<option\b[^>]*?\svalue\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
OPTION_TEXT = r"(?s)>([^<]*)$"
# Leading and trailing whitespace, Unicode spaces included.
EDGE_SPACE = r"(?U)^\s+|\s+$"

MIN_START_YEAR = 2013


def dropdown_options(body: Column) -> Column:
    """The raw ``<option ...>text`` pieces of the first seasons dropdown, in page order; null without a dropdown."""
    found = F.regexp_extract_all(body, F.lit(DROPDOWN), 0)
    dropdown = F.get(F.filter(found, lambda element: element.rlike("^<(?i:select)")), 0)
    return F.regexp_extract_all(F.regexp_replace(dropdown, f"(?s){COMMENT}", ""), F.lit(OPTION), 0)


def extract_season_options(pages: DataFrame) -> DataFrame:
    """One row per <option> of the first seasons dropdown of each season page.

    ``pages`` holds (capture_id, options) as made by :func:`dropdown_options`;
    pages without the dropdown (null options) give no rows. ``value`` is the
    value attribute as written and ``label`` the text with its edge whitespace
    removed.
    """
    return (
        pages.where(F.col("options").isNotNull())
        .select("capture_id", F.posexplode("options").alias("pos", "_opt"))
        .select(
            "capture_id", F.col("pos").cast("int").alias("pos"),
            F.coalesce(
                F.nullif(F.regexp_extract("_opt", OPTION_VALUE, 1), F.lit("")),
                F.nullif(F.regexp_extract("_opt", OPTION_VALUE, 2), F.lit("")),
                F.nullif(F.regexp_extract("_opt", OPTION_VALUE, 3), F.lit("")),
                F.when(F.col("_opt").rlike(OPTION_VALUE), F.lit("")),
            ).alias("value"),
            F.regexp_replace(F.regexp_extract("_opt", OPTION_TEXT, 1), EDGE_SPACE, "").alias("label"),
        )
    )


def parse_season_options(options: DataFrame, min_year: int = MIN_START_YEAR) -> DataFrame:
    """Season id from the option value and start year from the label.

    Id: the text after the first ``Seasons/`` (case-sensitive) up to the next
    '/'. Start year: the label up to its first '/'. An option missing either is
    a ``bad_option``; kept options start in ``min_year`` or later.
    """
    at = F.instr("value", "Seasons/")
    season_id = F.when(at > 0, F.substring_index(F.expr("substring(value, instr(value, 'Seasons/') + 8)"), "/", 1))
    start_year = F.substring_index("label", "/", 1).try_cast("int")
    parsed = options.select("capture_id", "pos", "label",
                            season_id.alias("season_id"), start_year.alias("start_year"))
    reason = F.when(F.col("season_id").isNull() | F.col("start_year").isNull(), F.lit("bad_option"))
    return parsed.select(
        "capture_id", "pos", "season_id", "start_year",
        F.coalesce(reason.isNull() & (F.col("start_year") >= min_year), F.lit(False)).alias("kept"),
        reason.alias("reason"), "label",
    )


def build_seasons(parsed: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Season records from kept options and the visit's tournament.

    ``capture_runs`` maps capture_id to tournament_name and tournament_url. An
    id listed twice on a page keeps its first position.
    """
    kept = (
        parsed.where("kept")
        .groupBy("capture_id", "season_id")
        .agg(F.min_by("start_year", "pos").alias("start_year"))
    )
    return (
        kept.join(capture_runs.select("capture_id", "tournament_name", "tournament_url"), "capture_id")
        .select(
            "capture_id",
            F.col("season_id").alias("id"),
            F.concat("tournament_url", F.lit("/Seasons/"), "season_id").alias("url"),
            F.concat("tournament_name", F.lit("/"), "season_id", F.lit("/")).alias("season_prefix"),
            F.concat("tournament_name", F.lit("/")).alias("tournament_prefix"),
            "tournament_name", "start_year",
        )
    )
