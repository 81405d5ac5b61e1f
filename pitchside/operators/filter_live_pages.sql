-- Live match-page URLs of match visits.
WITH r AS (
  SELECT DISTINCT capture_id, seq,
         json_extract_string(message, '$.message.method') AS method,
         json_extract_string(message, '$.message.params.requestId') AS request_id,
         json_extract_string(message, '$.message.params.response.url') AS url
  FROM network_log
  WHERE json_valid(message)
    AND json_extract_string(message, '$.message.params.response.url') IS NOT NULL
)
SELECT r.capture_id, r.url, min(r.seq) AS first_seq, count(*) AS responses
FROM r JOIN captures c ON c.capture_id = r.capture_id
WHERE c.step = 'events'
  AND starts_with(r.url, 'https://www.matchcentre-demo.test/matches/')
  AND ends_with(r.url, '/live')
GROUP BY r.capture_id, r.url
