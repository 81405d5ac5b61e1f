-- Fetched bodies no parseable log entry of their capture asked for, or of unknown captures.
WITH asked AS (
  SELECT DISTINCT capture_id, json_extract_string(message, '$.message.params.requestId') AS request_id
  FROM network_log WHERE json_valid(message)
),
pairs AS (SELECT capture_id, request_id, count(*) AS n FROM response_bodies GROUP BY capture_id, request_id)
SELECT p.capture_id, p.request_id, p.n::BIGINT AS rows,
       p.capture_id IN (SELECT capture_id FROM captures) AS known_capture
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM asked a WHERE a.capture_id = p.capture_id AND a.request_id = p.request_id)
   OR p.capture_id NOT IN (SELECT capture_id FROM captures)
