"""Match analysis over a table of saved documents: events, shots, passes, players, and documents that are wrong.

All functions take ``documents``, one row per match path: match_path, run_id,
created_ts and doc, the document as a variant. An ingest stores such a table
(:func:`pitchside.plans.ingest.stored_documents`), so nothing here needs the
captured pages again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside import DEFAULT_SITE_ROOT
from pitchside.functions.columns import last_segment, parse_kickoff
from pitchside.session import materialize

SHOTS = ("Goal", "SavedShot", "MissedShots", "ShotOnPost")
# Metres. Event positions are percentages of the pitch; the goal attacked is centred at x = 100, y = 50.
PITCH_LENGTH, PITCH_WIDTH, GOAL_WIDTH = 105.0, 68.0, 7.32
# Equal parts of the pitch by x and by y.
ZONES_X, ZONES_Y = 16, 12


def _events(documents: DataFrame) -> DataFrame:
    """Each document with its list of events; null if it has no such list."""
    return documents.select(
        "match_path", "run_id", F.try_variant_get("doc", "$.matchCentreData.events", "array<variant>").alias("events"))


def match_events(documents: DataFrame) -> DataFrame:
    """One row per event of every saved match document, with typed columns."""
    rows = _events(documents).select("match_path", "run_id", F.posexplode("events").alias("pos", "e"))
    value = lambda path, kind, name: F.try_variant_get("e", f"$.{path}", kind).alias(name)
    return rows.select(
        "match_path", F.col("pos").cast("int").alias("pos"), "run_id",
        F.substring_index("match_path", "/", -1).try_cast("bigint").alias("match_id"),
        value("eventId", "bigint", "event_id"), value("minute", "int", "minute"), value("second", "int", "second"),
        value("teamId", "bigint", "team_id"), value("playerId", "bigint", "player_id"),
        value("x", "double", "x"), value("y", "double", "y"),
        value("period.displayName", "string", "period"), value("type.displayName", "string", "event_type"),
        value("outcomeType.displayName", "string", "outcome"), value("isTouch", "boolean", "is_touch"),
        F.to_json(F.try_variant_get("e", "$.qualifiers", "variant")).alias("qualifiers"))


def document_event_counts(documents: DataFrame) -> DataFrame:
    """Per saved match document: its number of events, those without a type, and the others by type."""
    names = F.transform("events", lambda e: F.try_variant_get(e, "$.type.displayName", "string"))
    rows = _events(documents).withColumn("names", names).withColumn("kinds", F.array_distinct(F.filter("names", lambda n: n.isNotNull())))
    times = lambda kind: F.size(F.filter("names", lambda n: n == kind)).cast("bigint")
    has_list = F.col("events").isNotNull()
    return rows.select(
        "match_path", "run_id", F.when(has_list, F.size("events")).cast("bigint").alias("events"),
        F.when(has_list, F.size(F.filter("names", lambda n: n.isNull()))).cast("bigint").alias("untyped"),
        F.map_from_entries(F.transform("kinds", lambda kind: F.struct(kind, times(kind)))).alias("counts"))


def documents_to_refetch(index: DataFrame, listing: DataFrame, documents: DataFrame, site_root: str = DEFAULT_SITE_ROOT) -> DataFrame:
    """Stored documents that are of no use, and the page to fetch again.

    A stored match is never fetched again unless a run forces it, so these stay
    as they are until someone acts. ``index`` is the document index and
    ``listing`` the store's listing (match_path, size). Documents that were there
    before all runs are known by their size only: empty ones are reported. A
    document that a run saved is of no use if it belongs to another match
    (wrong_match) or has no events (no_events).
    """
    own_id = F.try_variant_get("doc", "$.matchId", "bigint")
    n_events = F.size(F.try_variant_get("doc", "$.matchCentreData.events", "array<variant>"))
    saved = documents.select("match_path", own_id.alias("own_id"), F.coalesce(n_events, F.lit(0)).alias("n_events"))
    sizes = listing.groupBy("match_path").agg(F.max("size").alias("size"))
    reason = (F.when(F.col("source") == "listing", F.when(F.col("size") == 0, "empty"))
              .when(~F.col("own_id").eqNullSafe(F.col("match_id")) | F.col("own_id").isNull(), "wrong_match")
              .when(F.col("n_events") <= 0, "no_events"))
    return (index.join(saved, "match_path", "left").join(sizes, "match_path", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("match_path", "match_id", "source", "run_id", "reason",
                    F.concat(F.lit(f"{site_root.rstrip('/')}/matches/"), F.col("match_id").cast("string"), F.lit("/live")).alias("match_url")))


def newest_fixtures(monthly: DataFrame) -> DataFrame:
    """Of stored monthly fixtures, the newest row of each match id."""
    order = F.struct("created_ts", "run_id", "starttime", "date", "capture_id", "pos")
    columns = ["starttime", "homeTeamId", "awayTeamId", "homeScore", "awayScore"]
    return monthly.where("id is not null").groupBy("id").agg(F.max_by(F.struct(*columns), order).alias("f")).select("id", "f.*")


def document_mismatches(documents: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Where a saved document disagrees with the fixture of its match: one row per match path and field.

    ``fixtures`` has one row per match id (:func:`newest_fixtures`). Numbers are
    compared as whole numbers, kick-offs as times. A value that is missing or
    can't be read disagrees with nothing.
    """
    def whole(text: Column) -> Column:
        number = text.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number).try_cast("bigint").cast("string")

    def kickoff(text: Column) -> Column:
        return F.when(parse_kickoff(text).isNotNull(), text)  # only one text stands for each time

    in_doc = lambda path: F.try_variant_get("doc", f"$.{path}", "string")
    goals = lambda side: F.nullif(F.regexp_extract(in_doc("matchCentreData.score"), r"^\s*(\d+)\s*:\s*(\d+)\s*$", side), F.lit(""))
    read = documents.select("match_path", "run_id", whole(last_segment(F.col("match_path"))).alias("path_id"), F.struct(
        whole(in_doc("matchId")).alias("match_id"), whole(in_doc("matchCentreData.home.teamId")).alias("home_team"),
        whole(in_doc("matchCentreData.away.teamId")).alias("away_team"), kickoff(in_doc("matchCentreData.startTime")).alias("kickoff"),
        whole(goals(1)).alias("home_score"), whole(goals(2)).alias("away_score")).alias("own"))
    stored = fixtures.select(F.col("id").cast("string").alias("path_id"), F.struct(
        whole(F.col("homeTeamId")).alias("home_team"), whole(F.col("awayTeamId")).alias("away_team"), kickoff(F.col("starttime")).alias("kickoff"),
        whole(F.col("homeScore")).alias("home_score"), whole(F.col("awayScore")).alias("away_score")).alias("stored"))
    fields = ["home_team", "away_team", "kickoff", "home_score", "away_score"]
    pairs = [("match_id", F.col("path_id"), F.col("own.match_id")), *((f, F.col(f"stored.{f}"), F.col(f"own.{f}")) for f in fields)]
    compared = F.array(*(F.struct(F.lit(name).alias("field"), a.alias("fixture_value"), b.alias("document_value")) for name, a, b in pairs))
    return (read.join(stored, "path_id", "left").select("match_path", "run_id", F.inline(compared))
            .where(F.col("fixture_value") != F.col("document_value"))  # also false if one is null
            .select("match_path", "field", "run_id", "fixture_value", "document_value"))


# ---- expected goals ---------------------------------------------------------------

def shots(events: DataFrame, *keep: str) -> DataFrame:
    """Every shot with a position: its distance from the goal in metres, and the angle in radians that the goal fills.

    ``keep`` names further columns of the events to keep.
    """
    ahead, aside = (100 - F.col("x")) / 100 * PITCH_LENGTH, (F.col("y") - 50) / 100 * PITCH_WIDTH
    # The angle between the lines to both posts, from their cross and dot products.
    angle = F.atan2(F.abs(ahead) * GOAL_WIDTH, ahead * ahead + aside * aside - (GOAL_WIDTH / 2) ** 2)
    return (events.where(F.col("event_type").isin(*SHOTS) & F.col("x").isNotNull() & F.col("y").isNotNull())
            .select("match_path", "pos", *keep, F.hypot(ahead, aside).alias("distance"), angle.alias("angle"),
                    (F.col("event_type") == "Goal").alias("is_goal")))


def _goal_chance(constant, distance, angle) -> Column:
    return 1 / (1 + F.exp(-(constant + distance * F.col("distance") + angle * F.col("angle"))))


def learn_goal_chances(taken: DataFrame, most_steps: int = 40) -> DataFrame:
    """Logistic regression of goals on distance and angle, by maximum likelihood: one row (constant, distance, angle).

    Each of Newton's steps is one aggregation over all shots; nine sums of it reach
    the driver. Where no finite maximum exists, the steps end once they gain next to nothing.
    """
    spark, names = taken.sparkSession, ("constant", "distance", "angle")
    rows = materialize(taken.select(F.lit(1.0).alias("constant"), "distance", "angle", F.col("is_goal").cast("double").alias("goal")), "shots")
    weights, step, before = np.zeros(3), np.zeros(3), -np.inf
    for _ in range(most_steps):
        now = weights + step
        score = sum((float(w) * F.col(n) for w, n in zip(now, names)), F.lit(0.0))
        # log(1 + e^s), without overflow for large s
        fit = F.col("goal") * F.col("score") - F.greatest("score", F.lit(0.0)) - F.log1p(F.exp(-F.abs("score")))
        spread = F.col("p") * (1 - F.col("p"))
        sums = (rows.withColumn("score", score).withColumn("p", 1 / (1 + F.exp(-F.col("score")))).agg(
            F.sum(fit), *(F.sum((F.col("goal") - F.col("p")) * F.col(n)) for n in names),
            *(F.sum(spread * F.col(a) * F.col(b)) for a in names for b in names)).first())
        if sums[0] is None:  # no shots
            break
        likelihood, slope, curve = sums[0], np.array(sums[1:4]), np.array(sums[4:]).reshape(3, 3)
        if not np.isfinite([likelihood, *slope, *curve.flat]).all() or likelihood < before - 1e-9:
            step = step / 2  # went too far
            continue
        gained, weights, before = likelihood - before, now, likelihood
        if gained < 1e-8:
            break
        step = np.linalg.lstsq(curve, slope, rcond=1e-12)[0]
    return spark.createDataFrame([tuple(map(float, weights))], "constant double, distance double, angle double")


def add_goal_chances(taken: DataFrame, learned: DataFrame) -> DataFrame:
    """Score shots by learned parameters, as stored: each shot's chance of becoming a goal (``xg``)."""
    w = learned.first()
    return taken.withColumn("xg", _goal_chance(w.constant, w.distance, w.angle))


def player_season_stats(documents: DataFrame, unusable: DataFrame, learned: DataFrame) -> DataFrame:
    """Each player's season: matches, passes, shots, goals and expected goals.

    Match paths end in season, month and match id. A match saved under several
    months counts once, by its newest document. Documents listed in ``unusable``
    (match_path) don't count. ``learned`` holds the parameters of
    :func:`learn_goal_chances`.
    """
    segment = lambda at: F.try_element_at(F.split("match_path", "/"), F.lit(at))
    age = F.struct("created_ts", "run_id", "match_path")
    usable = documents.join(unusable.select("match_path"), "match_path", "left_anti").withColumn("season_id", segment(-3))
    # The newest document of each match is chosen before any is read.
    newest = usable.groupBy("season_id", segment(-1).alias("match")).agg(F.max(age).alias("age")).select("season_id", "age", "age.match_path")
    counted = usable.drop("season_id").join(newest, "match_path")

    events = match_events(counted).where("player_id is not null")
    times = lambda condition, name: F.count_if(condition).alias(name)
    is_pass = F.col("event_type") == "Pass"
    played = events.groupBy("match_path", "player_id").agg(
        times(is_pass, "passes"), times(is_pass & (F.col("outcome") == "Successful"), "passes_completed"),
        times(F.col("event_type").isin(*SHOTS), "shots"), times(F.col("event_type") == "Goal", "goals"))
    chances = add_goal_chances(shots(events, "player_id"), learned).groupBy("match_path", "player_id").agg(F.sum("xg").alias("xg"))
    sums = (played.join(chances, ["match_path", "player_id"], "left").join(newest.select("match_path", "season_id"), "match_path")
            .groupBy("season_id", "player_id")
            .agg(F.count("*").alias("matches"), *(F.sum(c).alias(c) for c in ("passes", "passes_completed", "shots", "goals")),
                 F.coalesce(F.sum("xg"), F.lit(0.0)).alias("xg")))

    names = F.try_variant_get("doc", "$.matchCentreData.playerIdNameDictionary", "map<string,string>")
    named = (counted.select("season_id", "age", F.explode(names).alias("player", "name")).where("name is not null")
             .groupBy("season_id", "player").agg(F.max_by("name", "age").alias("player_name")))
    same = sums.season_id.eqNullSafe(named.season_id) & (sums.player_id.cast("string") == named.player)
    return sums.join(named, same, "left").select(
        sums.season_id, "player_id", "player_name", "matches", "passes", "passes_completed", "shots", "goals", "xg")


# ---- expected threat --------------------------------------------------------------

def _zone(x: Column, y: Column) -> Column:
    part = lambda value, n: F.least(F.greatest(F.floor(value * n / 100), F.lit(0)), F.lit(n - 1))
    return (part(x, ZONES_X) * ZONES_Y + part(y, ZONES_Y)).cast("int")


def moves(events: DataFrame) -> DataFrame:
    """Every pass and shot with a position: its zone, and the zone where a completed pass ends.

    A completed pass ends where the next event of the match happens. The other
    team's events are seen from its own side, so they are mirrored.
    """
    following = events.select("match_path", (F.col("pos") - 1).alias("pos"), F.col("x").alias("next_x"),
                              F.col("y").alias("next_y"), F.col("team_id").alias("next_team"))
    same = F.coalesce(F.col("team_id") == F.col("next_team"), F.lit(False))
    seen = lambda value: F.when(same, F.col(value)).otherwise(100 - F.col(value))
    is_pass = F.col("event_type") == "Pass"
    completed = is_pass & (F.col("outcome") == "Successful") & F.col("next_x").isNotNull() & F.col("next_y").isNotNull()
    return (events.where(F.col("event_type").isin("Pass", *SHOTS) & F.col("x").isNotNull() & F.col("y").isNotNull())
            .join(following, ["match_path", "pos"], "left")
            .select("match_path", "pos", is_pass.alias("is_pass"), (F.col("event_type") == "Goal").alias("is_goal"),
                    _zone(F.col("x"), F.col("y")).alias("zone"), F.when(completed, _zone(seen("next_x"), seen("next_y"))).alias("end_zone")))


def learn_zone_values(made: DataFrame) -> DataFrame:
    """How likely play from each zone leads to a goal, by shots there or by passes to other zones: (zone, value).

    Only counts by pair of zones reach the driver, whatever the number of matches.
    """
    counted = made.groupBy("zone", "end_zone").agg(F.count("*").alias("n"), F.count_if("is_goal").alias("goals")).collect()
    size = ZONES_X * ZONES_Y
    actions, goals, passes = np.zeros(size), np.zeros(size), np.zeros((size, size))
    for row in counted:
        actions[row.zone] += row.n
        goals[row.zone] += row.goals
        if row.end_zone is not None:
            passes[row.zone, row.end_zone] += row.n
    share = np.maximum(actions, 1)
    leads = goals > 0  # zones from which some chain of passes reaches a goal; all others are worth nothing
    while (more := leads | (passes[:, leads].sum(1) > 0)).sum() > leads.sum():
        leads = more
    values, inside = np.zeros(size), np.flatnonzero(leads)
    values[inside] = np.linalg.solve(np.eye(len(inside)) - (passes / share[:, None])[np.ix_(inside, inside)], (goals / share)[inside])
    return made.sparkSession.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "zone int, value double")


def value_passes(made: DataFrame, values: DataFrame) -> DataFrame:
    """Each pass with the value of its zone and, if it was completed, of the zone where it ended."""
    at = lambda zone, value: F.broadcast(values.select(F.col("zone").alias(zone), F.col("value").alias(value)))  # one row per zone
    return (made.where("is_pass").join(at("zone", "value_before"), "zone").join(at("end_zone", "value_after"), "end_zone", "left")
            .select("match_path", "pos", "value_before", "value_after"))
