-- First feed URL per (capture, month), with the month's storage path.
WITH r AS (
  SELECT DISTINCT capture_id, seq,
         json_extract_string(message, '$.message.method') AS method,
         json_extract_string(message, '$.message.params.requestId') AS request_id,
         json_extract_string(message, '$.message.params.response.url') AS url
  FROM network_log
  WHERE json_valid(message)
    AND json_extract_string(message, '$.message.params.response.url') IS NOT NULL
),
feeds AS (
  SELECT r.capture_id, r.url, min(r.seq) AS first_seq
  FROM r JOIN captures c ON c.capture_id = r.capture_id
  WHERE c.step = 'matches'
    AND starts_with(r.url, 'https://www.matchcentre-demo.test/tournaments/')
    AND ends_with(r.url, '&isAggregate=false')
  GROUP BY r.capture_id, r.url
),
keyed AS (
  SELECT f.capture_id, f.url, f.first_seq, c.run_id,
         regexp_extract(c.visited_url, '[^/]*$') AS season_id,
         nullif(regexp_extract(f.url, '[?&]d=([0-9]{6})', 1), '') AS date
  FROM feeds f JOIN captures c ON c.capture_id = f.capture_id
),
names AS (SELECT run_id, any_value(tournament_name) AS tournament_name FROM run_requests GROUP BY run_id)
SELECT k.capture_id, k.date, any_value(k.season_id) AS season_id,
       arg_min(k.url, k.first_seq) AS url, count(*)::BIGINT AS feeds,
       any_value(n.tournament_name) || '/' || any_value(k.season_id) || '/' || k.date AS month_path
FROM keyed k LEFT JOIN names n ON n.run_id = k.run_id
WHERE k.date IS NOT NULL
GROUP BY k.capture_id, k.date
