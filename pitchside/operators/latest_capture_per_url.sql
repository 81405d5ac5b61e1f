-- The capture that counts per run attempt, step and visited URL: the highest capture_id.
SELECT run_id, attempt, step, visited_url,
       max(capture_id) AS capture_id, count(*)::BIGINT AS visits,
       arg_max(captured_at, capture_id) AS captured_at
FROM captures
GROUP BY run_id, attempt, step, visited_url
