-- Distinct responses per ten-minute event-time window and step, and how many hit the beacon.
WITH r AS (
  SELECT capture_id, seq, any_value(timestamp) AS ts,
         any_value(json_extract_string(message, '$.message.params.response.url')) AS url
  FROM network_log
  WHERE json_valid(message)
    AND json_extract_string(message, '$.message.params.response.url') IS NOT NULL
  GROUP BY capture_id, seq
)
SELECT make_timestamp((r.ts // 600000) * 600000 * 1000) AS window_start, c.step,
       count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE r.url = 'https://beacon.tally-demo.test/v2/collect')::BIGINT AS beacons
FROM r JOIN captures c ON c.capture_id = r.capture_id
GROUP BY ALL
