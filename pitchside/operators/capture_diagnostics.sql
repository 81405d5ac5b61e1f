-- Season and match visits without a target URL: log size, responses and first response URLs.
WITH r AS (
  SELECT DISTINCT capture_id, seq,
         json_extract_string(message, '$.message.method') AS method,
         json_extract_string(message, '$.message.params.requestId') AS request_id,
         json_extract_string(message, '$.message.params.response.url') AS url
  FROM network_log
  WHERE json_valid(message)
    AND json_extract_string(message, '$.message.params.response.url') IS NOT NULL
),
hit AS (
  SELECT DISTINCT r.capture_id
  FROM r JOIN captures c ON c.capture_id = r.capture_id
  WHERE (c.step = 'seasons' AND starts_with(r.url, 'https://www.matchcentre-demo.test/regions/')
         AND length(r.url) > 100)
     OR (c.step = 'events' AND starts_with(r.url, 'https://www.matchcentre-demo.test/matches/')
         AND ends_with(r.url, '/live'))
),
visits AS (
  SELECT capture_id, step, visited_url FROM captures
  WHERE step IN ('seasons', 'events') AND capture_id NOT IN (SELECT capture_id FROM hit)
),
entries AS (SELECT capture_id, count(DISTINCT seq) AS events FROM network_log GROUP BY capture_id),
ranked AS (SELECT capture_id, seq, url, row_number() OVER (PARTITION BY capture_id ORDER BY seq) AS rn FROM r),
per_capture AS (
  SELECT k.capture_id, count(*) AS responses,
         list(k.url ORDER BY k.seq) FILTER (WHERE k.rn <= CASE v.step WHEN 'seasons' THEN 20 ELSE 10 END) AS first_urls
  FROM ranked k JOIN visits v ON v.capture_id = k.capture_id
  GROUP BY k.capture_id
)
SELECT v.capture_id, v.step, v.visited_url,
       coalesce(e.events, 0)::BIGINT AS events,
       coalesce(p.responses, 0)::BIGINT AS responses,
       coalesce(p.first_urls, []::VARCHAR[]) AS first_urls
FROM visits v
LEFT JOIN entries e ON e.capture_id = v.capture_id
LEFT JOIN per_capture p ON p.capture_id = v.capture_id
