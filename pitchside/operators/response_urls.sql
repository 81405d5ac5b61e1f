-- Log entries carrying a response URL, one per distinct (capture_id, seq).
WITH r AS (
  SELECT DISTINCT capture_id, seq,
         json_extract_string(message, '$.message.method') AS method,
         json_extract_string(message, '$.message.params.requestId') AS request_id,
         json_extract_string(message, '$.message.params.response.url') AS url
  FROM network_log
  WHERE json_valid(message)
    AND json_extract_string(message, '$.message.params.response.url') IS NOT NULL
)
SELECT capture_id, seq, method, request_id, url FROM r
