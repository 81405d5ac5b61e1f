-- Each run's kept attempt, clock, scope and force cascade, in run order.
WITH d AS (SELECT DISTINCT * FROM run_requests),
k AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt DESC) = 1),
x AS (
  SELECT k.*,
         nullif(trim(season), '') AS s, nullif(trim(match), '') AS m,
         nullif(trim(start_date), '') AS sd, nullif(trim(end_date), '') AS ed
  FROM k
)
SELECT run_id, attempt, started_at AS as_of, tournament_name, tournament_url,
       tournament_name IN (SELECT tournament_name FROM tournaments) AS known,
       CASE WHEN sd IS NOT NULL AND ed IS NOT NULL THEN 'range'
            WHEN s IS NOT NULL THEN 'season'
            WHEN m IS NOT NULL THEN 'match' ELSE 'all' END AS scope,
       CASE WHEN sd IS NOT NULL AND ed IS NOT NULL THEN left(replace(sd, '-', ''), 6) END AS range_from,
       CASE WHEN sd IS NOT NULL AND ed IS NOT NULL THEN left(replace(ed, '-', ''), 6) END AS range_to,
       s AS season, m AS match,
       force_refresh_seasons AS force_seasons,
       force_refresh_seasons OR force_refresh_matches AS force_matches,
       force_refresh_seasons OR force_refresh_matches OR force_refresh_events AS force_events,
       row_number() OVER (ORDER BY started_at, run_id)::INTEGER AS run_order
FROM x
