-- Runs submitted with more than one attempt: the attempt kept and the captures it replaces.
WITH a AS (
  SELECT run_id, count(DISTINCT attempt) AS attempts, max(attempt) AS kept
  FROM run_requests GROUP BY run_id HAVING count(DISTINCT attempt) > 1
)
SELECT a.run_id, a.attempts::INTEGER AS attempts, a.kept AS kept_attempt,
       (SELECT count(*) FROM captures c WHERE c.run_id = a.run_id AND c.attempt = a.kept)::BIGINT AS kept_captures,
       (SELECT count(*) FROM captures c WHERE c.run_id = a.run_id AND c.attempt < a.kept)::BIGINT AS dropped_captures
FROM a
