SELECT related_app_id, level, count(*) AS alarm_keys,
       sum(IF(readable, TRY_CAST(cnt AS BIGINT), 0))::BIGINT AS total,
       count(*) FILTER (readable IS NOT TRUE) AS unreadable, max(mtime) AS newest_mtime
FROM (SELECT *, regexp_full_match(cnt, '[0-9]{1,9}') AS readable FROM stored_error_alarms)
GROUP BY ALL
