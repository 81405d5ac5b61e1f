"""League tables from the stored monthly fixtures, whose feed columns hold teams and scores."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

from pitchside.plans.ingest import MONTHLY_MATCHES

#: The stored columns that league tables need; feeds that lack one leave it null.
MONTHLY_WITH_SCORES = StructType([*MONTHLY_MATCHES.fields, *(
    StructField(name, StringType()) for name in ("homeTeamId", "homeTeamName", "homeScore", "awayTeamId", "awayTeamName", "awayScore"))])

#: Per match the newest stored row; each match with a whole-number result counts for both sides.
SEASON_STANDINGS = """
WITH newest AS (
  SELECT max_by(struct(season_id, homeTeamId, homeTeamName, homeScore, awayTeamId, awayTeamName, awayScore),
                struct(created_ts, run_id, starttime, date, capture_id, pos)) AS m
  FROM monthly_matches WHERE id IS NOT NULL GROUP BY id
), results AS (
  SELECT m.*, try_cast(m.homeScore AS double) AS home, try_cast(m.awayScore AS double) AS away FROM newest
), sides AS (
  SELECT season_id, explode(array(
    struct(try_cast(homeTeamId AS bigint) AS team_id, homeTeamName AS team_name, home AS own, away AS other),
    struct(try_cast(awayTeamId AS bigint) AS team_id, awayTeamName AS team_name, away AS own, home AS other))) AS s
  FROM results
  WHERE homeTeamId IS NOT NULL AND awayTeamId IS NOT NULL AND home = floor(home) AND away = floor(away)
)
SELECT season_id, s.team_id, max(s.team_name) AS team_name, count(*) AS played,
       count_if(s.own > s.other) AS won, count_if(s.own = s.other) AS drawn, count_if(s.own < s.other) AS lost,
       cast(sum(s.own) AS bigint) AS goals_for, cast(sum(s.other) AS bigint) AS goals_against,
       3 * count_if(s.own > s.other) + count_if(s.own = s.other) AS points
FROM sides GROUP BY season_id, s.team_id
"""
