-- Stored documents: keys ending exactly in /events.json, whatever their size.
WITH d AS (
  SELECT left(key, length(key) - length('/events.json')) AS match_path, size, last_modified
  FROM object_listing WHERE ends_with(key, '/events.json')
)
SELECT match_path,
       CASE WHEN regexp_full_match(regexp_extract(match_path, '[^/]*$'), '[0-9]+')
            THEN TRY_CAST(regexp_extract(match_path, '[^/]*$') AS BIGINT) END AS match_id,
       size, last_modified
FROM d
