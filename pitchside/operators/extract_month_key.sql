-- Month key and season id of each captured fixture-feed URL.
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
)
SELECT f.capture_id, f.url, f.first_seq,
       regexp_extract(c.visited_url, '[^/]*$') AS season_id,
       nullif(regexp_extract(f.url, '[?&]d=([0-9]{6})', 1), '') AS date
FROM feeds f JOIN captures c ON c.capture_id = f.capture_id
