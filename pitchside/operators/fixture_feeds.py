"""Monthly fixture feeds: month keys, de-duplication, and one row per listed match.

Feeds are JSON. ``from_json`` to ``array<string>`` keeps each fixture element
as its own JSON text (number spelling included), so the per-element work runs
on small strings and the body is parsed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import last_segment, month_key

FEED_SHAPE = "struct<tournaments: array<struct<matches: array<string>>>>"
# Keys of a fixture element that the monthly table leaves out.
DROPPED_KEYS = ("incidents", "bets")
# Columns that the monthly table has whatever the feeds hold.
FIXED_COLUMNS = frozenset({"id", "starttime", "capture_id", "date", "season_id", "pos", "run_id", "created_ts"})
JSON_TYPES = ("null", "boolean", "integer", "float", "string", "array", "object")


def extract_month_key(feed_urls: DataFrame, captures: DataFrame) -> DataFrame:
    """Month key and season id of each captured feed URL.

    The season id is the last path segment of the visited season URL; the month
    is six digits after ``?d=`` or ``&d=`` (never inside ``id=``), else null.
    """
    return (
        feed_urls.join(captures.select("capture_id", "visited_url"), "capture_id")
        .select("capture_id", "url", "first_seq",
                last_segment(F.col("visited_url")).alias("season_id"),
                month_key(F.col("url")).alias("date"))
    )


def dedupe_month_feeds(month_keys: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """The first feed URL seen per (capture, month) and the month's storage path."""
    per_month = (
        month_keys.where(F.col("date").isNotNull())
        .groupBy("capture_id", "date")
        .agg(F.min_by(F.struct("url", "season_id"), "first_seq").alias("_w"),
             F.count("*").alias("feeds"))
    )
    return (
        per_month.join(capture_runs.select("capture_id", "tournament_name"), "capture_id", "left")
        .select("capture_id", "date", F.col("_w.season_id").alias("season_id"),
                F.col("_w.url").alias("url"), "feeds",
                F.concat_ws("/", "tournament_name", "_w.season_id", "date").alias("month_path"))
    )


def feed_matches(body):
    """Elements of ``tournaments[0].matches`` of a feed body, each as JSON text.

    Later tournaments are ignored; an empty list, a missing list or a body that
    is not JSON gives null.
    """
    return F.get(F.from_json(body, FEED_SHAPE)["tournaments"], 0)["matches"]


def _element_kind(var_type):
    return (
        F.when(var_type == "VOID", "null")
        .when(var_type == "BOOLEAN", "boolean")
        .when(var_type == "STRING", "string")
        .when(var_type.startswith("ARRAY"), "array")
        .when(var_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def json_type(value_variant, value_text):
    """JSON type of a value: null, boolean, string, array, object, integer or float.

    A number is a float when its text has a fraction or exponent (``1.0`` is a
    float), which the variant alone cannot tell.
    """
    kind = _element_kind(F.schema_of_variant(value_variant))
    return F.when(kind == "number",
                  F.when(value_text.rlike(r"[.eE]"), "float").otherwise("integer")).otherwise(kind)


def explode_fixtures(feeds: DataFrame) -> DataFrame:
    """One row per element of ``tournaments[0].matches`` of each chosen feed body.

    ``feeds`` holds (capture_id, date, season_id, matches) with ``matches`` as
    made by :func:`feed_matches`. Later tournaments, an empty list or an
    unparseable body give no rows. ``id`` is the element's
    numeric id when integral, else null; ``fixture`` is the element's JSON.
    """
    rows = feeds.select("capture_id", "date", "season_id",
                        F.posexplode("matches").alias("pos", "fixture"))
    id_text = F.from_json("fixture", "map<string,string>")["id"]
    id_var = F.try_variant_get(F.try_parse_json("fixture"), "$.id", "variant")
    id_num = id_text.try_cast("decimal(38,6)")
    numeric = json_type(id_var, id_text).isin("integer", "float")
    id_value = F.when(numeric & (id_num == F.floor(id_num)), id_num.try_cast("bigint"))
    return rows.select("capture_id", "date", F.col("pos").cast("int").alias("pos"),
                       "season_id", id_value.alias("id"), "fixture")


def fixture_keys(fixtures: DataFrame) -> DataFrame:
    """One row per top-level key of each fixture element, with its JSON type and text."""
    kv = fixtures.select(
        "capture_id", "date", "pos",
        F.from_json("fixture", "map<string,string>").alias("_text"),
        F.try_variant_get(F.try_parse_json("fixture"), "$", "map<string,variant>").alias("_var"),
    )
    return (
        kv.select("capture_id", "date", "pos", "_text", F.explode("_var").alias("key", "_v"))
        .select("capture_id", "date", "pos", "key",
                json_type(F.col("_v"), F.col("_text")[F.col("key")]).alias("json_type"),
                F.col("_text")[F.col("key")].alias("text"))
    )


def feed_key_inventory(fixtures: DataFrame) -> DataFrame:
    """Keys and value types of fixture elements across all feeds (schema drift check)."""
    return (
        fixture_keys(fixtures)
        .groupBy("key", "json_type")
        .agg(F.count("*").alias("elements"),
             F.count_distinct("capture_id", "date").alias("feeds"))
    )


def _column_type(types: set[str]) -> str:
    types = types - {"null"}
    if not types:
        return "string"
    if types <= {"integer"}:
        return "bigint"
    if types <= {"integer", "float"}:
        return "double"
    if types == {"boolean"}:
        return "boolean"
    return "string"


@dataclass(frozen=True)
class FeedColumn:
    """A column of the monthly table: its type, and the feed keys whose values it takes."""

    type: str
    keys: tuple[str, ...]


def monthly_columns(inventory: DataFrame) -> dict[str, FeedColumn]:
    """The feed columns of the monthly table by name, from the key inventory.

    Collects one row per distinct key and type (the feed schema, not data).
    Column names ignore letter case, so keys that differ only in case share a
    column. A key that would hide a fixed column gets the prefix ``feed_``.
    """
    seen: dict[str, dict[str, set[str]]] = {}
    for row in inventory.select("key", "json_type").distinct().collect():
        if row.key not in DROPPED_KEYS and row.key != "id" and row.key.lower() != "starttime":
            seen.setdefault(row.key.lower(), {}).setdefault(row.key, set()).add(row.json_type)
    columns: dict[str, FeedColumn] = {}
    for lowered in sorted(seen, key=lambda k: (k in FIXED_COLUMNS, k)):
        keys = tuple(sorted(seen[lowered]))
        name, taken = keys[0], FIXED_COLUMNS | {c.lower() for c in columns}
        while name.lower() in taken:
            name = f"feed_{name}"
        columns[name] = FeedColumn(_column_type(set().union(*seen[lowered].values())), keys)
    return columns


def build_monthly_matches(fixtures: DataFrame, columns: dict[str, FeedColumn]) -> DataFrame:
    """The monthly fixture table: every feed key but incidents and bets as a column.

    Rows are never de-duplicated: a match in two feeds gives two rows.
    ``starttime`` is the ``startTime`` key in any letter case, as text unchanged.
    """
    text = F.from_json("fixture", "map<string,string>")
    var = F.try_variant_get(F.try_parse_json("fixture"), "$", "map<string,variant>")
    base = fixtures.select("capture_id", "date", "pos", "id", "season_id",
                           text.alias("_text"), var.alias("_var"))
    starttime = F.element_at(
        F.map_values(F.map_filter("_text", lambda k, v: F.lower(k) == "starttime")), 1)
    extra = []
    for name, column in columns.items():
        value = F.coalesce(*(F.col("_text")[F.lit(key)] for key in column.keys))
        # Strings keep their text; objects and arrays keep their JSON.
        extra.append((value if column.type == "string" else value.try_cast(column.type)).alias(name))
    return base.select("capture_id", "date", "pos", "id",
                       F.when(F.size(F.map_filter("_text", lambda k, v: F.lower(k) == "starttime")) > 0,
                              starttime).alias("starttime"),
                       "season_id", *extra)


def build_season_matches(fixtures: DataFrame, months: DataFrame, site_root: str) -> DataFrame:
    """Route each listed match to its storage path, live-page URL, month and season.

    ``date`` is the feed's month, not the kick-off's. Null ids are left out.
    """
    root = site_root.rstrip("/")
    return (
        fixtures.where(F.col("id").isNotNull())
        .join(months.select("capture_id", "date", "month_path"), ["capture_id", "date"])
        .select(
            "capture_id", "date", "pos",
            F.col("id").alias("match_id"),
            F.concat("month_path", F.lit("/"), F.col("id").cast("string")).alias("match_path"),
            F.concat(F.lit(f"{root}/matches/"), F.col("id").cast("string"), F.lit("/live")).alias("match_url"),
            "season_id",
        )
    )


def rescheduled_matches(season_matches: DataFrame) -> DataFrame:
    """Matches listed under more than one month (one storage path per month)."""
    return (
        season_matches.groupBy("match_id")
        .agg(F.sort_array(F.collect_set("date")).alias("dates"),
             F.count_distinct("match_path").alias("paths"),
             F.min("season_id").alias("season_id"))
        .where(F.size("dates") > 1)
    )
