-- Selected responses with their non-empty body, matched on capture and request id.
WITH r AS (
  SELECT DISTINCT capture_id, seq,
         json_extract_string(message, '$.message.method') AS method,
         json_extract_string(message, '$.message.params.requestId') AS request_id,
         json_extract_string(message, '$.message.params.response.url') AS url
  FROM network_log
  WHERE json_valid(message)
    AND json_extract_string(message, '$.message.params.response.url') IS NOT NULL
),
wanted AS (
  SELECT r.capture_id, r.url,
         CASE c.step WHEN 'seasons' THEN 'season_page' WHEN 'matches' THEN 'feed' ELSE 'live' END AS kind
  FROM r JOIN captures c ON c.capture_id = r.capture_id
  WHERE (c.step = 'seasons' AND starts_with(r.url, 'https://www.matchcentre-demo.test/regions/')
         AND length(r.url) > 100)
     OR (c.step = 'matches' AND starts_with(r.url, 'https://www.matchcentre-demo.test/tournaments/')
         AND ends_with(r.url, '&isAggregate=false'))
     OR (c.step = 'events' AND starts_with(r.url, 'https://www.matchcentre-demo.test/matches/')
         AND ends_with(r.url, '/live'))
  GROUP BY ALL
),
selected AS (
  SELECT r.capture_id, r.seq, r.request_id, r.url, w.kind
  FROM r JOIN wanted w ON w.capture_id = r.capture_id AND w.url = r.url
  WHERE r.method = 'Network.responseReceived'
),
attached AS (
  SELECT s.capture_id, s.seq, s.request_id, s.url, s.kind, b.body
  FROM selected s
  JOIN (SELECT DISTINCT capture_id, request_id, body FROM response_bodies
        WHERE body IS NOT NULL AND body <> '') b
    ON b.capture_id = s.capture_id AND b.request_id = s.request_id
)
SELECT capture_id, seq, request_id, url, kind, body FROM attached
