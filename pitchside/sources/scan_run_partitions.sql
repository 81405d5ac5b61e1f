-- Every capture once, read back from its run partition with run_id as text.
SELECT capture_id, run_id, attempt, step, visited_url, captured_at FROM captures
