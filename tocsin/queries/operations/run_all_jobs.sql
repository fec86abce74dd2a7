SELECT 'app_error_alarm' AS job_name, count(*) AS stored_rows,
       coalesce(sum(cnt::BIGINT), 0)::BIGINT AS total_count, max(mtime)::BIGINT AS newest_mtime
FROM latest_error_minutes
UNION ALL
SELECT 'ban_alarm', count(DISTINCT start), count(ban_key), max(start)
FROM (SELECT *, floor(mtime / 1800)::BIGINT * 1800 AS start FROM ban_log WHERE mtime IS NOT NULL)
