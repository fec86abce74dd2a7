SELECT unnest(['stream', 'select']) AS reader, *
FROM (
    SELECT related_app_id, floor(mtime / 3600)::BIGINT * 3600 AS hour_start,
           count(*) AS errors, max(level) AS max_level
    FROM error_log
    WHERE log_name = 'app_error' AND related_app_id IS NOT NULL AND mtime IS NOT NULL
    GROUP BY ALL)
