-- Per capture: repeated entries, unparseable messages, backwards timestamps, unknown captures.
WITH d AS (
  SELECT capture_id, seq, any_value(timestamp) AS ts, bool_or(NOT json_valid(message)) AS bad,
         count(*) AS copies
  FROM network_log GROUP BY capture_id, seq
),
o AS (SELECT *, lag(ts) OVER (PARTITION BY capture_id ORDER BY seq) AS prev FROM d)
SELECT capture_id,
       sum(copies)::BIGINT AS entries,
       count(*)::BIGINT AS distinct_entries,
       (sum(copies) - count(*))::BIGINT AS repeated,
       count(*) FILTER (WHERE bad)::BIGINT AS unparseable,
       count(*) FILTER (WHERE ts < prev)::BIGINT AS out_of_order,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       capture_id IN (SELECT capture_id FROM captures) AS known
FROM o GROUP BY capture_id
